"""Issue totals with a few example values, for any number of rules in one pass.

Each task reduces its offending rows to one total and a handful of distinct
values per rule; only those are shuffled, however many values offend.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_LIMIT = 5
_FIELDS = "r int, v string, n long"


def offending(df: DataFrame, rules: list[tuple[int, Column, Column]]) -> DataFrame:
    """A row (rule ``r``, value ``v`` as text, ``n`` = 1) for each rule (index, condition, value) that a row breaks."""
    broken = F.array(*(F.when(fails, F.struct(F.lit(i).alias("r"), value.cast("string").alias("v")))
                       for i, fails, value in rules))
    return df.select(F.explode(broken).alias("s")).where("s is not null").select(
        "s.r", "s.v", F.lit(1).cast("long").alias("n"))


def totals_and_samples(rows: DataFrame, limit: int = SAMPLE_LIMIT) -> DataFrame:
    """Per rule ``r``: ``issue_count``, the sum of ``n``, and ``sample_values``.

    The samples are the ``limit`` smallest distinct values, joined by ', '.
    Nulls count, but are never samples; a rule without rows has no result.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pd.Series(dtype="int64")
        kept = pd.DataFrame({"r": pd.Series(dtype="int32"), "v": pd.Series(dtype="object")})
        for batch in batches:
            part = batch.to_pandas()
            totals = totals.add(part.groupby("r")["n"].sum(), fill_value=0).astype("int64")
            values = pd.concat([kept, part.loc[part["v"].notna(), ["r", "v"]]]).drop_duplicates()
            kept = values.sort_values(["r", "v"]).groupby("r").head(limit)
        out = pd.concat([pd.DataFrame({"r": totals.index, "v": None, "n": totals.to_numpy()}), kept.assign(n=0)])
        schema = pa.schema([("r", pa.int32()), ("v", pa.string()), ("n", pa.int64())])
        yield pa.RecordBatch.from_pandas(out, schema=schema, preserve_index=False)

    few = rows.select("r", "v", "n").mapInArrow(reduce, _FIELDS).groupBy("r", "v").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("r").orderBy(F.col("v").asc_nulls_last()))
    values = F.collect_list(F.when(F.col("place") <= limit, F.col("v")))
    return few.withColumn("place", place).groupBy("r").agg(
        F.sum("n").alias("issue_count"), F.array_join(F.array_sort(values), ", ").alias("sample_values"))
