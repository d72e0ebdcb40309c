"""Rule evaluation: counts and sample values for many rules in one pass.

A check is a condition over the rows of one table. All checks of a table are
counted in a single aggregate. Samples (up to five distinct offending values,
the smallest as text) are reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.functions.samples import offending, totals_and_samples

AUDIT_COLUMNS = ["layer_name", "table_name", "rule_name", "status", "issue_count", "sample_values", "severity"]


@dataclass
class Check:
    """One audit rule: rows where ``fails`` is true are counted (weighted)."""

    layer: str
    table: str
    rule: str
    fails: Column
    sample: Column | None = None
    severity: str = "Warning"
    order: tuple[int, int] | None = None


def status_of(count: Column, severity: Column) -> Column:
    """PASS at zero, else INFO for Info, FAIL for Critical and WARN otherwise."""
    return (F.when(count == 0, "PASS").when(severity == "Info", "INFO")
            .when(severity == "Critical", "FAIL").otherwise("WARN"))


def evaluate(df: DataFrame, checks: list[Check], weight: Column | None = None,
             seq_base: int = 0) -> DataFrame:
    """One audit row per check, with ``part`` and ``seq`` giving the checks' order.

    A check's ``order`` sets (part, seq) explicitly, so checks of one table
    that belong to different audit parts can share a single pass.
    """
    w = weight if weight is not None else F.lit(1)
    counts = df.agg(*[F.coalesce(F.sum(F.when(c.fails, w)), F.lit(0)).cast("bigint").alias(f"c{i}")
                      for i, c in enumerate(checks)])
    counted = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("r"), F.col(f"c{i}").alias("issue_count")) for i in range(len(checks))
    ])).alias("x")).select("x.r", "x.issue_count")
    orders = [c.order or (0, i + seq_base) for i, c in enumerate(checks)]
    meta = df.sparkSession.createDataFrame(
        [(i, c.layer, c.table, c.rule, c.severity, orders[i][0], orders[i][1]) for i, c in enumerate(checks)],
        "r int, layer_name string, table_name string, rule_name string, severity string, part int, seq int")
    out = counted.join(F.broadcast(meta), "r")
    sampled = [(i, c) for i, c in enumerate(checks) if c.sample is not None]
    if sampled:
        samples = totals_and_samples(offending(df, [(i, c.fails, c.sample) for i, c in sampled]))
        out = out.join(samples.select("r", "sample_values"), "r", "left")
    else:
        out = out.withColumn("sample_values", F.lit(None).cast("string"))
    out = out.withColumn("sample_values", F.coalesce("sample_values", F.lit("")))
    out = out.withColumn("status", status_of(F.col("issue_count"), F.col("severity")))
    return out.select("part", "seq", *AUDIT_COLUMNS)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
