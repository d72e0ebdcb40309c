"""Dense keys, first records, global running sums and mid-ranks.

A window without ``partitionBy`` moves every row into one task, so global
numbering works on written files instead: rows are written once, in order where
an order is asked for, and a row's number is its place in its file plus the
rows of the files before it. Files keep their rows when an executor is lost, so
numbers never change, and nothing has to stay in memory. The table of files has
one row per written task, so broadcasting it is always safe.

The files lie in a new folder beside the session's checkpoints and stay there
as long as those do, because results read them.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestis.session import TABLE_OPTIONS, checkpoint_dir

_FILE = "__file"
_PLACE = "__place"


def _order_cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _written(df: DataFrame, order: Sequence | None, partitions: int | None) -> DataFrame:
    """The rows read back from files, with the name of their file and their place in it from 0."""
    if order:
        cols = _order_cols(order)
        df = (df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols))
        df = df.sortWithinPartitions(*cols)
    path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid4()}"
    df.write.options(**TABLE_OPTIONS).parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    return rows.select("*", F.col("_metadata.file_name").alias(_FILE), F.col("_metadata.row_index").alias(_PLACE))


def _before(rows: DataFrame, total: Column) -> DataFrame:
    """Per file, ``total`` summed over all files before it, in the order in which tasks wrote them."""
    task = F.regexp_extract(_FILE, r"^part-(\d+)", 1).cast("int")
    earlier = Window.orderBy(task, _FILE).rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(_FILE).agg(total.alias("__total"))
    return files.select(_FILE, F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))


def dense_index(df: DataFrame, name: str, order: Sequence | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering all rows 1..N.

    With ``order`` (a total order) the numbers follow it; without it the
    numbering is an arbitrary but dense and unique one, computed without a
    shuffle of the rows.
    """
    rows = _written(df, order, partitions)
    out = rows.join(F.broadcast(_before(rows, F.count(F.lit(1)))), _FILE)
    number = (F.col("__offset") + F.col(_PLACE) + 1).cast("bigint")
    return out.select(*(c for c in df.columns if c != name), number.alias(name))


def running_sum(df: DataFrame, value: str, name: str, order: Sequence, partitions: int | None = None) -> DataFrame:
    """Add ``name``, the running sum of ``value`` in ``order`` (a total order)."""
    rows = _written(df, order, partitions)
    inside = Window.partitionBy(_FILE).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("__local", F.sum(value).over(inside))
    out = local.join(F.broadcast(_before(rows, F.sum(value))), _FILE)
    total = F.coalesce("__local", F.lit(0)) + F.col("__offset")
    return out.withColumn(name, total.cast(df.schema[value].dataType)).drop(_FILE, _PLACE, "__local", "__offset")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value.

    Done as an aggregate (``min_by`` of a struct), so hot keys are reduced
    map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min_by(packed, F.col(order)).alias("__first"))
    return agg.select(*keys, *[F.col("__first")[c].alias(c) for c in others])


def mid_ranks(df: DataFrame, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``, the rank of ``value`` among all rows, ties sharing the mean rank.

    Rows are first counted per distinct value; the rank of a value is the
    number of rows below it plus (ties + 1) / 2. Only the distinct values are
    ordered globally; the rows are joined back on the value.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__ties"))
    cum = running_sum(counts, "__ties", "__upto", [value], partitions)
    ranks = cum.select(value, "__ties", ((F.col("__upto") - F.col("__ties")) + (F.col("__ties") + 1) / 2.0).alias(name))
    return df.join(ranks.drop("__ties"), value)


def tie_groups(df: DataFrame, value: str) -> DataFrame:
    """Distinct values of ``value`` with their number of rows (``ties``)."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias("ties"))
