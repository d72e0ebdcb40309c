"""Raw ingest: every source column as text, stamped with lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.sources.store import write_table
from vestis.sources.tables import SOURCE_TABLES, check_sources, read_source

# Tables that carry their own landing file and load time.
LANDED = {"store_orders", "store_order_lines"}
DEFAULT_BATCH = "batch-0001"
DEFAULT_LOADED_AT = dt.datetime(2025, 7, 1, 0, 0, 0)


def to_raw(df: DataFrame, name: str, batch_id: str, loaded_at: dt.datetime) -> DataFrame:
    """Source columns as text (NULL as ''), then source_file, loaded_at and batch_id."""
    own = [c for c in df.columns if c not in ("source_file", "loaded_at", "_pos")]
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in own]
    if name in LANDED:
        lineage = [F.coalesce(F.col("source_file").cast("string"), F.lit("")).alias("source_file"),
                   F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at")]
    else:
        lineage = [F.lit(f"{name}.parquet").alias("source_file"),
                   F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("loaded_at")]
    return df.select(*text, *lineage, F.lit(batch_id).alias("batch_id"))


def raw_tables(spark: SparkSession, source_dir: str, batch_id: str = DEFAULT_BATCH,
               loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> dict[str, DataFrame]:
    """All seven raw tables of one run (one batch id and load time shared by all)."""
    check_sources(source_dir)
    return {n: to_raw(read_source(spark, source_dir, n, with_position=False), n, batch_id, loaded_at)
            for n in SOURCE_TABLES}


def raw_ingest(spark: SparkSession, source_dir: str, batch_id: str = DEFAULT_BATCH,
               loaded_at: dt.datetime = DEFAULT_LOADED_AT, mode: str = "replace", root: str | None = None) -> DataFrame:
    """Write the raw layer and return the raw order lines as written."""
    tables = raw_tables(spark, source_dir, batch_id, loaded_at)
    for name, df in tables.items():
        write_table(df, "raw", name, mode, root)
    return spark.table("`raw`.`store_order_lines`")
