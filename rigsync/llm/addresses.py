"""Judge web addresses by allow and block rules that also reach their aliases.

A blocked page often stays reachable under another address that redirects to it, or that
names the same canonical address. Such addresses form connected components, and a block
reaches every address of its component for which no rule speaks. An address that a rule
allows stays allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsync.llm.links import components
from rigsync.session import written

_QUOTED = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _address(url: Column) -> Column:
    """One form for the ways to write an address: no scheme, no fragment, and ``/`` for an empty path."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host_of(url) == "", url).otherwise(F.concat(host_of(url), path, query))


def _key(url: Column) -> Column:
    return F.unhex(F.md5(_address(url)))


def _attribute(tag: Column, name: str) -> Column:
    """An attribute of an HTML tag, in whichever quotes it stands."""
    return F.concat(*[F.regexp_extract(tag, rf"(?i)\s{name}{_QUOTED}", i) for i in (1, 2, 3)])


def declared_links(html: Column, url: Column) -> Column:
    """Addresses that a page names as its canonical one or sends readers on to, in full."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), F.lit(0))
    named = F.transform(tags, lambda t: F.when(F.lower(_attribute(t, "rel")) == "canonical", _attribute(t, "href")).when(
        F.lower(_attribute(t, "http-equiv")) == "refresh", F.regexp_extract(_attribute(t, "content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1)))
    base = F.concat(F.lit("http://"), host_of(url))
    folder = F.regexp_replace(path_of(url), r"[^/]*+$", "")

    def full(link: Column) -> Column:
        return (F.when(F.contains(link, F.lit("://")), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
                .when(host_of(url) == "", F.lit(None)).when(link.startswith("/"), F.concat(base, link))
                .when(link.startswith("?"), F.concat(base, path_of(url), link))
                .otherwise(F.concat(base, F.when(folder == "", "/").otherwise(folder), link)))

    plain = F.transform(named, lambda link: F.trim(F.replace(link, F.lit("&amp;"), F.lit("&"))))
    return F.coalesce(F.array_compact(F.transform(F.filter(plain, lambda link: (link != "") & ~link.startswith("#")), full)), F.array().cast("array<string>"))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """place, rule and verdict of the longest rule that fits each of ``places`` (host, path); none where none fits.

    Rules meet places by host, so a long list of rules costs a join and not a search.
    """
    labels = rules.select(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parts = F.slice(F.split("host", r"\."), -F.least(F.size(F.split("host", r"\.")), F.lit(labels)), labels)
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, n, labels), "."))
    met = places.where("host != ''").select(F.struct("host", "path").alias("place"), F.explode(ends).alias("end"))
    rule = rules.select(F.struct(F.lower("host")).alias("of"), F.col("path").alias("begin"), "verdict")
    fits = met.join(rule, (F.struct("end") == F.col("of")) & F.startswith(F.col("place.path"), F.col("begin")))
    best = F.struct((F.length("end") + F.length("begin")).alias("length"), (F.col("verdict") == "allow").alias("allows"),
                    F.concat("end", "begin").alias("rule"), "verdict")
    return fits.groupBy("place").agg(F.max(best).alias("best")).select("place", "best.rule", "best.verdict")


def judge_addresses(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and reason for each row of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its host and all
    subdomains where the path starts with the rule's path. The longest fitting rule decides;
    of equally long ones an allowing one. Where none fits, a page is blocked if an alias of it
    is (reason ``alias``), and allowed otherwise. Aliases are linked, over any number of steps, by
    ``redirects`` (source and target address) and by the canonical links and refresh tags in
    ``html``; they need not be in ``pages`` themselves.

    A null address, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows are answered once each; other columns are not read.
    """
    seen = written(pages.select("page_id", "url", declared_links(F.col("html"), F.col("url")).alias("links")))
    links = seen.where("url is not null").select(F.col("url").alias("source"), F.explode("links").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target").dropna())
    address = lambda url: [_key(F.col(url)).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")]
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).select(*address("url"))
    seen = seen.select("page_id", *address("url"))
    judged = written(fitting_rules(seen.select("host", "path").union(ends.select("host", "path")), rules.select("host", "path", "verdict")))
    groups = components(links.select(_key(F.col("source")).alias("source"), _key(F.col("target")).alias("target")), written)
    group = F.coalesce("component", "key").alias("group")
    barred = ends.join(judged.where("verdict = 'block'").select("place"), F.struct("host", "path") == F.col("place"), "left_semi").select("key").distinct()
    blocked = barred.join(groups, F.col("key") == F.col("node"), "left").select(F.struct(group).alias("blocked")).distinct()
    return (seen.join(judged.withColumnRenamed("verdict", "ruled"), F.struct("host", "path") == F.col("place"), "left")
            .join(groups.select(F.struct("node").alias("of"), "component"), F.struct("key") == F.col("of"), "left")
            .join(blocked, F.struct(group) == F.col("blocked"), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("blocked").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
                    F.when(F.col("ruled").isNotNull(), "rule").when(F.col("blocked").isNotNull(), "alias").otherwise("default").alias("reason")))
