"""The layered table store: raw, staging, dwh and mart as catalog databases.

Each layer is a database in the session catalog; each version of a table is a
folder of Parquet files under ``<root>/<layer>/<name>``. The root defaults to the session's
``spark.sql.warehouse.dir``, the shared location of a cluster's tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.session import TABLE_OPTIONS

LAYERS = ["raw", "staging", "dwh", "mart"]


def store_root(spark: SparkSession, root: str | None = None) -> str:
    """The store's root folder (argument, else ``vestis.store.root``, else the warehouse dir)."""
    if root:
        return root
    conf = spark.conf.get("vestis.store.root", None)
    if conf:
        return conf
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "vestis")


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def write_table(df: DataFrame, layer: str, name: str, mode: str = "replace", root: str | None = None) -> str:
    """Write ``df`` as ``layer.name``; ``mode`` is ``'replace'`` or ``'append'``.

    A replacement goes to a folder of its own, to which the catalog switches
    once it is complete. Results that were opened before can still be read,
    and ``df`` may read the table that it replaces.
    """
    spark = df.sparkSession
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    ensure_layer(spark, layer)
    if mode == "append" and spark.catalog.tableExists(f"{layer}.{name}"):
        df.write.mode("append").format("parquet").saveAsTable(f"`{layer}`.`{name}`")
        return f"`{layer}`.`{name}`"
    path = os.path.join(store_root(spark, root), layer, name, f"version-{uuid.uuid4().hex}")
    df.write.options(**TABLE_OPTIONS).parquet(path)
    return register_table(spark, layer, name, path)


def register_table(spark: SparkSession, layer: str, name: str, path: str) -> str:
    """Publish Parquet files already written at ``path`` as ``layer.name``.

    A table with the same columns only changes its location, so readers find
    either the old or the new version at any time; otherwise the old entry is
    dropped first. The old files stay where they are, and no data is copied.
    """
    ensure_layer(spark, layer)
    full = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(f"{layer}.{name}"):
        is_view = _is_view(spark, layer, name)
        if not is_view and spark.table(full).dtypes == spark.read.parquet(path).dtypes:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(full)
            return full
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {full}")
    spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")
    return full


def _is_view(spark: SparkSession, layer: str, name: str) -> bool:
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return False
    return spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW"


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A full scan of ``layer.name``."""
    return spark.table(f"`{layer}`.`{name}`")


def table_row_counts(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """Row count per (layer, table); a missing table gives NULL and ``exists`` false.

    The counts of all existing tables run as one union of aggregates.
    """
    frames = []
    for layer, name in pairs:
        if spark.catalog.databaseExists(layer) and spark.catalog.tableExists(f"{layer}.{name}"):
            frames.append(read_table(spark, layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count",
                F.lit(True).alias("exists")))
        else:
            frames.append(spark.createDataFrame([(layer, name, None, False)],
                                                "layer string, table_name string, row_count bigint, exists boolean"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def catalog_inventory(spark: SparkSession, layers: list[str] = LAYERS) -> DataFrame:
    """Columns and types, in column order, of every table and view in the layers."""
    rows = []
    for layer in layers:
        if not spark.catalog.databaseExists(layer):
            continue
        for t in sorted(spark.catalog.listTables(layer), key=lambda t: t.name):
            if t.isTemporary:
                continue
            schema = spark.table(f"`{layer}`.`{t.name}`").schema
            for i, f in enumerate(schema.fields, start=1):
                rows.append((layer, t.name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "layer string, table_name string, ordinal int, column_name string, data_type string")
