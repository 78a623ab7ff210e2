"""URL filtering against a list of host and path rules.

A rule names a host and the beginning of a path, such as ``example.com`` and
``/en/``, and holds for that host and all its subdomains. Checking every URL
against every rule would be a cross join. Instead each URL is expanded into
the host-suffix and path-prefix expressions that a rule could consist of, and
these are equi-joined with the rules on the first four bytes of their SHA-256
digest. The full digests confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_HEX = 8  # hex digits of the digest that the join compares: four bytes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPLIT = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Host, beginning of the path, verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, SPLIT, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, SPLIT, 2), F.lit(""))


def rules_frame(spark: SparkSession, rules=SITE_RULES) -> DataFrame:
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits if
    the URL's host is the rule's host or a subdomain of it and the URL's path
    starts with the rule's path. Of several, the one with the longest host plus
    path wins; if one rule is listed with two verdicts, ``block`` wins. Without a
    fitting rule, ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule. Rules with a null part are ignored. Repeated rows are kept. Columns of
    ``pages`` with the names of the added columns are replaced.
    """
    rules = (
        rules.dropna(subset=["host", "path", "verdict"])
        .select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .where("host <> ''")
        .select(
            F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"),
            F.concat("host", "path").alias("rule"), "verdict",
        )
    )
    # One entry for each number of labels and path length that any rule has: a handful, however many rules there are.
    shapes = rules.select("labels", "path_length").distinct().collect()
    added = ("host", "path", "rule", "verdict")
    kept = pages.drop(*[c for c in added if c != url])
    if not shapes:
        judged = kept.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
        return _with_parts(judged, url)

    host, path = url_host(F.col("u")), url_path(F.col("u"))
    expressions = F.array(*[
        F.when(
            (F.size(F.split("h", r"\.")) >= s.labels) & (F.length("p") >= s.path_length),
            F.concat(F.substring_index("h", ".", -s.labels), F.substring("p", 1, s.path_length)),
        )
        for s in shapes
    ])
    expanded = (
        pages.select(F.col(url).alias("u")).where(F.col("u").isNotNull()).distinct()
        .select("u", host.alias("h"), path.alias("p"))
        .select("u", F.explode(F.array_compact(expressions)).alias("expression"))
        .select("u", F.sha2("expression", 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))
    )
    listed = rules.select("rule", "verdict", F.sha2("rule", 256).alias("rule_digest")).withColumn(
        "rule_prefix", F.substring("rule_digest", 1, PREFIX_HEX))
    best = (
        expanded.join(listed, (F.col("prefix") == F.col("rule_prefix")) & (F.col("digest") == F.col("rule_digest")))
        .groupBy("u")
        .agg(F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best"))
        .select("u", "best.rule", "best.verdict")
    )
    judged = (
        kept.join(best, kept[url] == best["u"], "left")
        .select(*[kept[c] for c in kept.columns], best["rule"], F.coalesce(best["verdict"], F.lit(default)).alias("verdict"))
    )
    return _with_parts(judged, url)


def _with_parts(judged: DataFrame, url: str) -> DataFrame:
    own = [c for c in judged.columns if c not in ("rule", "verdict")]
    return judged.select(*own, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every crawled page by the site rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules_frame(spark)).select("page_id", "host", "path", "rule", "verdict")
