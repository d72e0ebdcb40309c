"""Reading the seven source tables of the shop.

Each table is one Parquet file ``<name>.parquet`` (or a folder of files) in a
source folder. Reads keep a ``_pos`` column, the row's position in the source
(file path, row index), because "first record" and campaign precedence follow
source row order. ``_pos`` is deterministic whatever the partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions.parse import profile_value

# The seven source tables, in load order.
SOURCE_TABLES = [
    "store_customers",
    "store_products",
    "store_orders",
    "store_order_lines",
    "store_stock",
    "store_campaigns",
    "store_channels",
]

POS = "_pos"


class MissingSourceError(FileNotFoundError):
    """Raised once, naming every missing source table."""


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def check_sources(source_dir: str, names: Iterable[str] = SOURCE_TABLES) -> None:
    """Fail once, naming every missing source table."""
    missing = [n for n in names if not exists(source_path(source_dir, n))]
    if missing:
        raise MissingSourceError(f"missing source tables in {source_dir}: {', '.join(missing)}")


def _located(path: str):
    """The file system that Spark would read a path from, and the path there."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(path: str) -> bool:
    files, place = _located(path)
    return files.exists(place)


def is_folder(path: str) -> bool:
    files, place = _located(path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def full_path(path: str) -> str:
    """A path with its file system, the same from every working directory unless it is relative."""
    files, place = _located(path)
    return files.makeQualified(place).toString()


def read_source(spark: SparkSession, source_dir: str, name: str, with_position: bool = True) -> DataFrame:
    """One source table, optionally with its ``_pos`` source position."""
    df = spark.read.parquet(source_path(source_dir, name))
    if with_position:
        pos = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        df = df.select(*[F.col(c) for c in df.columns], pos.alias(POS))
    return df


def read_sources(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """All named source tables, after checking that every one exists."""
    names = list(names)
    check_sources(source_dir, names)
    return {n: read_source(spark, source_dir, n) for n in names}


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(POS) if POS in df.columns else df


def csv_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.csv")


def read_csv_text(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES,
                  with_position: bool = True) -> dict[str, DataFrame]:
    """CSV extracts with a header, every column read as text.

    Empty fields stay empty strings and ``NA``-like tokens stay literal, so
    staging sees exactly what was typed. Quoted fields may hold commas, doubled
    quotes and line breaks, so a file is read by one task: land large tables as
    folders of many files. The header decides the columns. Fails once, naming
    every missing file. The position is (file, split offset,
    row within the split), which follows the file's row order.
    """
    names = list(names)
    missing = [n for n in names if not exists(csv_path(source_dir, n))]
    if missing:
        raise MissingSourceError(f"missing source files in {source_dir}: {', '.join(missing)}")
    out = {}
    for n in names:
        path = csv_path(source_dir, n)
        header = spark.read.option("header", True).option("escape", '"').csv(path).columns
        schema = ", ".join(f"`{c}` string" for c in header)
        df = (spark.read.option("header", True).option("nullValue", None).option("emptyValue", "")
              .option("escape", '"').option("multiLine", True).schema(schema).csv(path))
        df = df.fillna("")
        if with_position:
            pos = F.struct(F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.file_block_start").alias("block"),
                           F.monotonically_increasing_id().alias("row"))
            df = df.select(*[F.col(f"`{c}`") for c in df.columns], pos.alias(POS))
        out[n] = df
    return out


def read_csv_inferred(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """CSV extracts with column types inferred and the usual missing-value tokens as NULL (for profiling)."""
    names = list(names)
    missing = [n for n in names if not exists(csv_path(source_dir, n))]
    if missing:
        raise MissingSourceError(f"missing source files in {source_dir}: {', '.join(missing)}")
    texts = {n: df.select(*[profile_value(F.col(f"`{c}`")).alias(c) for c in df.columns])
             for n, df in read_csv_text(spark, source_dir, names, with_position=False).items()}
    return {n: df.select(*[F.trim(F.col(f"`{r.column_name}`")).cast(r.data_type).alias(r.column_name) if r.data_type != "string"
                           else F.col(f"`{r.column_name}`") for r in column_types(df).orderBy("position").collect()])
            for n, df in texts.items()}


def column_types(df: DataFrame) -> DataFrame:
    """Per text column: its position, its type by all values that are not NULL, and its missing values.

    A column is ``bigint`` if each value is an integer of 64 bits, ``double``
    if each is a plain number, else ``string``; white space around a value
    does not count.
    """
    def kind(value):
        whole = F.coalesce(value.rlike("^-?[0-9]+$") & value.try_cast("bigint").isNotNull(), F.lit(False))
        number = value.rlike(r"^-?[0-9]+(\.[0-9]+)?$")
        return F.when(value.isNull(), 0).when(whole, 1).when(number, 2).otherwise(3)

    values = {c: F.regexp_replace(F.col(f"`{c}`"), r"^\s+|\s+$", "") for c in df.columns}
    found = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).cast("int").alias("position"),
                              F.coalesce(F.max(kind(v)), F.lit(0)).alias("kind"),
                              F.count_if(v.isNull()).alias("missing_count")).alias(f"c{i}")
                     for i, (c, v) in enumerate(values.items(), start=1)])
    rows = found.select(F.inline(F.array(*found.columns)))
    return rows.select("column_name", "position",
                       F.when(F.col("kind") == 1, "bigint").when(F.col("kind") == 2, "double").otherwise("string").alias("data_type"),
                       "missing_count")
