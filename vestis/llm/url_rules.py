"""URL allow and block rules over host suffixes and path prefixes.

A rule names a host and a path. It fits every URL on that host or one of its
subdomains whose path starts with the rule's path; the longest fitting rule
decides. URLs are expanded only into the (host suffix, path prefix) shapes
that the rule list has, so the rows made per URL depend on the rules alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, ``host/path``) as a table of verdict, host and path (with its leading slash)."""
    rows = [(verdict, *rule.partition("/")[::2]) for verdict, rule in rules]
    return spark.createDataFrame([(v, h.lower(), "/" + p) for v, h, p in rows],
                                 "verdict string, rule_host string, rule_path string")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``, as written; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (replacing any of these names).

    Each distinct address is expanded, joined with the rules on the first
    ``PREFIX_DIGITS`` digits of the expression's SHA-256, and confirmed by the
    whole digest. Among rules of equal length a block wins. ``rule`` is null
    and the verdict is ``default`` where no rule fits; a null URL has an empty
    host and path. Repeated rows stay repeated.
    """
    pages = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    pages = pages.drop("rule", "verdict")
    ruled = rules.select(
        "verdict", F.concat("rule_host", "rule_path").alias("rule"),
        F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("path_length"),
    ).withColumn("digest", F.sha2("rule", 256))
    # The shapes are bounded by the labels of a host name and the length of a rule's path.
    shapes = sorted(tuple(r) for r in ruled.select("labels", "path_length").distinct().collect())
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    forms = [
        F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
               F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in shapes
    ]
    expanded = (
        pages.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_compact(F.array(*forms))).alias("expression"))
        .withColumn("url_digest", F.sha2("expression", 256))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    fitting = (
        expanded.withColumn("short", short("url_digest"))
        .join(ruled.withColumn("short", short("digest")), "short")
        .where(F.col("url_digest") == F.col("digest"))
    )
    rank = F.struct(F.length("rule"), F.col("verdict") == "block", "rule", "verdict")
    decided = fitting.groupBy("host", "path").agg(F.max(rank).alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    judged = pages.join(decided, ["host", "path"], "left")
    kept = [c for c in pages.columns if c not in ("host", "path")]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
