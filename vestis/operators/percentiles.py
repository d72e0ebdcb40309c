"""Exact percentiles without gathering a group's values in one task.

Values are counted first, so that only distinct ones are sorted, and those are
sorted over all tasks. Running sums of the counts then tell which values stand
at the wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.operators.keys import running_sum


def percentiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """``keys`` and an array ``percentiles`` with the interpolated percentile of ``value`` for each share.

    Nulls do not count; groups without any other value are left out. The keys
    must tell apart a few groups only, such as measures or clusters, and be
    filled.
    """
    counts = (df.select(*keys, F.col(value).cast("double").alias("__value")).where("__value is not null")
              .groupBy(*keys, "__value").agg(F.count(F.lit(1)).alias("__n")))
    placed = running_sum(counts, "__n", "__upto", [*keys, "__value"])
    groups = placed.groupBy(*keys).agg(F.min(F.col("__upto") - F.col("__n")).alias("__before"),
                                       F.sum("__n").alias("__size"))
    placed = placed.join(F.broadcast(groups), list(keys))
    last = F.col("__upto") - F.col("__before") - 1
    first = last - F.col("__n") + 1

    def value_at(position: Column) -> Column:
        return F.max(F.when(position.between(first, last), F.col("__value")))

    ends = []
    for i, share in enumerate(shares):
        position = (F.col("__size") - 1) * F.lit(float(share))
        ends += [value_at(F.floor(position)).alias(f"__low{i}"), value_at(F.ceil(position)).alias(f"__high{i}")]
    found = placed.groupBy(*keys).agg(F.first("__size").alias("__size"), *ends)

    def between(i: int, share: float) -> Column:
        position, low, high = (F.col("__size") - 1) * F.lit(float(share)), F.col(f"__low{i}"), F.col(f"__high{i}")
        mixed = (F.ceil(position) - position) * low + (position - F.floor(position)) * high
        return F.when(low == high, low).otherwise(mixed)

    return found.select(*keys, F.array(*(between(i, s) for i, s in enumerate(shares))).alias("percentiles"))


def medians(df: DataFrame, **columns: str) -> DataFrame:
    """One row with the median of each of ``columns`` (new name=column); null where a column has no value."""
    values = F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).cast("double").alias("value"))
                       for name, c in columns.items()))
    found = percentiles(df.select(F.explode(values).alias("v")).select("v.*"), ["name"], "value", [0.5])
    return found.agg(*(F.max(F.when(F.col("name") == name, F.col("percentiles")[0])).alias(name) for name in columns))
