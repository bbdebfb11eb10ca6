"""Tell the language of web pages from their text, their markup and their address.

Four kinds of evidence are combined by Bayes' rule: how likely the page's letters are in
each language, the language that its markup declares, and how the other pages of the same
host, domain and address suffix look. Host shares are smoothed towards those of their
domain, these towards the suffix and these towards all pages, so a host with few pages says
little by itself. All shares come from grouped sums over the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.llm.text import bound_batches, text_buffer

BUCKETS = 1 << 16
SMOOTHING = 5.0  # pages that a wider group counts as in a narrower one
EVIDENCE = 0.1  # weight of one letter triple, since neighbouring ones overlap

_UNSEEN = re.compile(r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def letter_triples(data: np.ndarray) -> np.ndarray:
    """Bucket of every three neighbouring bytes, ASCII capitals as small letters."""
    small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(small) < 3:
        return np.zeros(0, np.int64)
    return (((small[:-2] << 16 | small[1:-1] << 8 | small[2:]) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each letter triple in them.

    ``texts`` has text and lang; all rows with both count. What reaches the driver is one
    number per language and bucket.
    """
    bound_batches(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offset = text_buffer(batch.column(0))
            for i, lang in enumerate(batch.column(1).to_pylist()):
                triples = letter_triples(data[offset[i]:offset[i + 1]])
                total.setdefault(lang, np.zeros(BUCKETS, np.int64))
                if len(triples) > 20_000:
                    total[lang] += np.bincount(triples, minlength=BUCKETS)
                else:
                    np.add.at(total[lang], triples, 1)
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], names=["lang", "triple", "n"])

    rows = (texts.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
            .mapInArrow(run, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((len(names), BUCKETS), 0.5)
    counts[[names.index(x) for x in rows["lang"].to_pylist()], rows["triple"].to_numpy()] += rows["n"].to_numpy()
    return names, np.log(counts / counts.sum(1, keepdims=True))


def visible_text(html: str | None) -> str:
    return unescape(_UNSEEN.sub(" ", html or ""))


def identify_languages(pages: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """page_id, lang, probability, text_lang and declared for each row of ``pages`` (page_id, url, html).

    lang is the likeliest language given all evidence, text_lang by the text alone, declared
    what the markup says (null if nothing). A page without text is judged by the rest of the
    evidence, one without an address counts as of the nameless host, and with neither it gets
    the commonest language. Ties go to the first name. A model without languages gives
    nulls. Repeated rows are answered once each; other columns are not read.
    """
    bound_batches(pages.sparkSession)
    names, chances = model
    if not names:
        null = F.lit(None).cast("string")
        return pages.select("page_id", null.alias("lang"), F.lit(None).cast("double").alias("probability"), null.alias("text_lang"), null.alias("declared"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch.column(3):
                data = np.frombuffer(" ".join(visible_text(html.as_py()).split()).encode("utf-8", "replace"), np.uint8)
                score = chances[:, letter_triples(data)].sum(1) * EVIDENCE
                share = np.exp(score - score.max())
                rows.append((share / share.sum()).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, pa.list_(pa.float64()))], names=["page_id", "host", "declared", "text"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*?\slang\s*=\s*["']?([A-Za-z]+)""", 1))
    id_type = pages.schema["page_id"].dataType.simpleString()
    read = (pages.select("page_id", host.alias("host"), declared.alias("declared"), "html")
            .mapInArrow(run, f"page_id {id_type}, host string, declared string, text array<double>")
            .withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)})).checkpoint()

    each = range(len(names))
    sums = [F.sum(F.col("text")[i]).alias(f"s{i}") for i in each]
    total = lambda key: read.groupBy(key).agg(F.array(*[F.sum(F.col("text")[i]) for i in each]).alias(f"{key}_sum"))
    everywhere = read.agg(*sums).first()
    whole = sum(x or 0 for x in everywhere) or 1.0
    overall = F.array(*[F.lit(((x or 0) + 1 / len(names)) / (whole + 1)) for x in everywhere])

    def smoothed(counts: Column, own: Column, wider: Column) -> Column:
        """Shares in a group without the page itself, mixed with those of the wider group."""
        rest = F.zip_with(counts, own, lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.reduce(rest, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(rest, wider, lambda n, p: (n + p * SMOOTHING) / (size + SMOOTHING))

    judged = read
    for key in ("host", "domain", "suffix", "declared"):
        sizes = total(key).select(F.struct(key).alias(f"of_{key}"), f"{key}_sum")
        judged = judged.join(sizes, F.struct(key) == F.col(f"of_{key}"), "left").drop(f"of_{key}")
    judged = judged.withColumn("suffix_share", smoothed(F.col("suffix_sum"), F.col("text"), overall))
    judged = judged.withColumn("domain_share", smoothed(F.col("domain_sum"), F.col("text"), F.col("suffix_share")))
    judged = judged.withColumn("host_share", smoothed(F.col("host_sum"), F.col("text"), F.col("domain_share")))
    # What a declaration says beyond the overall shares: P(lang | declared) / P(lang).
    judged = judged.withColumn("declared_share", F.zip_with(smoothed(F.col("declared_sum"), F.col("text"), overall), overall, lambda a, b: a / b))
    weight = F.zip_with(F.zip_with("text", "host_share", lambda a, b: a * b), "declared_share", lambda a, b: a * b)
    judged = judged.withColumn("weight", weight)
    language = F.array(*[F.lit(n) for n in names])
    best = lambda x: language[(F.array_position(x, F.array_max(x)) - 1).cast("int")]
    return judged.select("page_id", best(F.col("weight")).alias("lang"),
                         (F.array_max("weight") / F.reduce("weight", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
                         best(F.col("text")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, with letters learnt from all documents."""
    model = learn_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{sf_dir}/pages.parquet"), model)
