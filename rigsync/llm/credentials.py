"""Find secrets in whole texts and tell live-looking ones from copied examples.

Candidates are matched with built-in expressions only. Each candidate value is then looked
up in the whole corpus: how many repositories and how many owners hold it. A value that
many owners share is a documentation example or boilerplate; one that a single owner uses
looks like a credential in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLE_OWNERS = 3  # a value held by at least so many owners is an example
MASK = "[SECRET]"

# Kinds in the order in which spans at the same place are listed: name, pattern, the group
# that is the secret, and the characters that group needs.
BASE_KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
_KEY_END = "-----END [A-Z ]*PRIVATE KEY-----"
_BREAK = r"(?:\s|\\[nr])"  # line breaks also stand escaped, in quoted keys
# All up to the END line; where that is missing, header lines, long runs of key characters and a shorter last line.
_KEY_BODY = (rf"[^-]*+(?:-(?!----)[^-]*+)*+(?={_KEY_END})"
             rf"|(?:{_BREAK}*+[A-Za-z-]+:\x20[^\n]*+)*+(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}++[A-Za-z0-9+/]++={{0,2}}+(?=\s*+(?:\n|\z)))?+|")
# Published token formats: private keys, code hosting, chat, web tokens and bearer headers.
MORE_KINDS = (
    ("private", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----({_KEY_BODY})(?:{_KEY_END})?", 1, 0),
    ("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}", 0, 1),
    ("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 1),
    ("web", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
    ("bearer", r"Bearer\x20+([A-Za-z0-9._~+/=-]{20,})", 1, 1),
)
KINDS = (*BASE_KINDS, *MORE_KINDS)


def spans_of(text: Column, number: int) -> Column:
    """Places of one kind: array of (start, kind, end, value), in code points, end exclusive.

    The text between the matches and the matches themselves are two lists that interleave,
    so the places are running sums of their lengths.
    """
    name, pattern, group, least = KINDS[number]
    if pattern.endswith("+") and pattern.count("[") == 1:
        # A run of one class: asking for the least length skips short runs and finds the same long ones.
        pattern = f"{pattern[:-1]}{{{least - (4 if pattern.startswith('AKIA') else 0)},}}"
    regex = F.lit(pattern)
    value = lambda found: found if group == 0 else F.regexp_extract(found, pattern, group)
    # The same key counts as one however its lines are broken.
    held = lambda found: F.regexp_replace(value(found), _BREAK, "") if name == "private" else value(found)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    walk = F.reduce(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, regex, 0).alias("found")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["found"]), F.lit(0))).alias("at"),
            F.when(F.length(value(x["found"])) >= least, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"), F.lit(number).alias("kind"),
                (done["at"] + F.length(x["gap"]) + F.length(x["found"])).alias("end"),
                held(x["found"]).alias("value"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return F.when(F.regexp_like(text, regex), walk).otherwise(none)


def _judged(docs: DataFrame, owner: str, repository: str, example_owners: int, *kept: str) -> DataFrame:
    """``row``, the kept columns of each row, with its ``secrets``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        F.struct(*kept).alias("row"), F.xxhash64("doc_id", text).alias("key"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.array_sort(F.concat(*[spans_of(text, i) for i in range(len(KINDS))])).alias("spans"),
    ).withColumn("spans", F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("value"))))

    # Each step keeps one row per key and task before it shuffles, so a value found everywhere stays small.
    held = found.select("owner", "repository", F.explode(F.array_distinct("spans.value")).alias("value")).distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count("*").alias("n"))
    shared = by_owner.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    facts = (found.select("key", F.explode(F.array_distinct("spans.value")).alias("value")).distinct()
             .join(shared.select(F.struct("value").alias("of"), "repositories", "owners"), F.struct("value") == F.col("of"))
             .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("value", F.struct("repositories", "owners")))).alias("facts")))

    fact = lambda s, name: F.col("facts")[s["value"]][name]
    return found.join(facts.select(F.struct("key").alias("of"), "facts"), F.struct("key") == F.col("of"), "left").select(
        "row", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value_sha256"),
            fact(s, "repositories").alias("repositories"), fact(s, "owners").alias("owners"),
            (fact(s, "owners") >= example_owners).alias("example"))).alias("secrets"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """doc_id and ``secrets``, one row per row of ``docs``.

    ``secrets`` is an array of (start, kind, end, value_sha256, repositories, owners,
    example), ordered by place and kind. repositories and owners count those that hold the
    value anywhere in the table; null ones count as one more. ``example`` is true where at
    least ``example_owners`` owners hold it. A null or empty text has no secrets; repeated
    rows are answered once each. The secret values themselves are never returned.
    """
    return _judged(docs, owner, repository, example_owners, "doc_id").select("row.doc_id", "secrets")


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """The rows of ``docs`` with their columns, live-looking secrets in ``text`` replaced by MASK.

    Values that count as examples stay, and so does every text without secrets.
    """
    live = F.filter("secrets", lambda s: ~s["example"])
    text = F.col("row.text")
    masked = F.reduce(
        live, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK)))
            .otherwise(done["out"]).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return _judged(docs, owner, repository, example_owners, *docs.columns).select(
        *[F.when(F.size(live) > 0, masked).otherwise(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, and how many look live."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    of_kind = lambda i: F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *[of_kind(i).alias(f"n_{k[0]}") for i, k in enumerate(BASE_KINDS)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: s["example"])).cast("long").alias("n_example"))
