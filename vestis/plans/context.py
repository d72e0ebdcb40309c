"""One lazily built warehouse per source folder.

The reports, audits and models all start from the same staging tables and the
same star schema. :class:`Warehouse` builds each table once, on first use,
writes it as Parquet into a build folder of its own under the table store's
root and reads it back. Later reports then plan against a short
file scan (with column pruning and filter pushdown) instead of the whole
lineage, and a lost executor costs a re-read, not a rebuild.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vestis.operators import dimensions, facts, marts, staging
from vestis.session import TABLE_OPTIONS
from vestis.sources.tables import SOURCE_TABLES, drop_position, read_source, read_sources

_CACHE: dict[tuple, "Warehouse"] = {}
# Staging tables whose source position is needed (first record per key, first description).
POSITIONED_STAGING = {"stg_customers", "stg_products", "stg_campaigns", "stg_channels"}


class OnDemand(Mapping):
    """Tables by name, each built when it is first asked for."""

    def __init__(self, names: list[str], build: Callable[[str], DataFrame]):
        self._names = names
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class Warehouse:
    """Staging tables, dimensions, facts and the mart for one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = dimensions.DEFAULT_AS_OF,
                 work_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self._work_dir = work_dir

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, as_of: dt.date = dimensions.DEFAULT_AS_OF) -> "Warehouse":
        """The shared warehouse of this session and source folder."""
        key = (id(spark._jsparkSession), source_dir, as_of)
        wh = _CACHE.get(key)
        if wh is None:
            wh = _CACHE[key] = cls(spark, source_dir, as_of)
        return wh

    @classmethod
    def renewed(cls, spark: SparkSession, source_dir: str, as_of: dt.date = dimensions.DEFAULT_AS_OF) -> "Warehouse":
        """A new shared warehouse, built from the source folder as it is now."""
        _CACHE.pop((id(spark._jsparkSession), source_dir, as_of), None)
        return cls.of(spark, source_dir, as_of)

    @cached_property
    def work_dir(self) -> str:
        """This warehouse's own build folder for its materialised tables.

        It lies under the table store's root (shared storage on a cluster), so
        a refresh can publish the built dimensions and facts without copying.
        """
        if self._work_dir:
            return self._work_dir
        from vestis.sources.store import store_root
        return os.path.join(store_root(self.spark), "_builds", f"build-{uuid.uuid4().hex}")

    def location(self, name: str) -> str:
        """Where the materialised table ``name`` is written."""
        return os.path.join(self.work_dir, name)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as Parquet and continue from the written files."""
        path = self.location(name)
        df.write.mode("overwrite").options(**TABLE_OPTIONS).parquet(path)
        return self.spark.read.parquet(path)

    # sources and staging
    @cached_property
    def sources(self) -> dict[str, DataFrame]:
        return read_sources(self.spark, self.source_dir, SOURCE_TABLES)

    def source(self, name: str) -> DataFrame:
        """A source table as landed, for audits and profiles."""
        if name not in self.sources:
            raise KeyError(name)
        return read_source(self.spark, self.source_dir, name, with_position=False)

    @cached_property
    def stg(self) -> Mapping[str, DataFrame]:
        """Staging tables, for internal use, each staged when it is first needed.

        The tables whose first records are picked in source order keep their
        source position; the large order, line and stock tables do not need it
        and are kept exactly as published.
        """
        sources = self.sources

        def build(name: str) -> DataFrame:
            built = staging.BUILDERS[name](sources[staging.STAGING_SOURCES[name]])
            return self._keep(built if name in POSITIONED_STAGING else drop_position(built), name)

        return OnDemand(list(staging.BUILDERS), build)

    def staging(self, name: str) -> DataFrame:
        """A staging table with exactly its published columns."""
        return drop_position(self.stg[name])

    def _prepare(self, staged: list[str], dimension_names: list[str]) -> None:
        """Build the staging tables side by side, then the dimensions.

        Small tables keep one or two cores busy each, so that one after the
        other they would leave the rest idle. No two of the dimensions may need
        a third one that is not built yet.
        """
        stg = self.stg
        with ThreadPoolExecutor() as pool:
            list(pool.map(stg.__getitem__, staged))
            list(pool.map(lambda name: getattr(self, name), dimension_names))

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(dimensions.dim_date(self.stg, self.as_of), "dim_date")

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._keep(dimensions.dim_geography(self.stg), "dim_geography")

    @cached_property
    def dim_channel(self) -> DataFrame:
        return self._keep(dimensions.dim_channel(self.stg), "dim_channel")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._keep(dimensions.dim_customer(self.stg, self.dim_geography), "dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(dimensions.dim_product(self.stg), "dim_product")

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return self._keep(dimensions.dim_campaign(self.stg, self.dim_channel), "dim_campaign")

    # facts
    @cached_property
    def fact_order(self) -> DataFrame:
        self._prepare([name for name in staging.BUILDERS if name != "stg_products"], ["dim_customer", "dim_channel"])
        return self._keep(facts.fact_order(self.stg, self.dim_customer, self.dim_channel), "fact_order")

    @cached_property
    def fact_sales(self) -> DataFrame:
        self._prepare(list(staging.BUILDERS), ["dim_customer", "dim_product", "dim_campaign"])
        return self._keep(facts.fact_sales(self.stg, self.dim_customer, self.dim_product, self.dim_channel,
                                          self.dim_campaign), "fact_sales")

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return self._keep(facts.fact_inventory(self.stg, self.dim_product, self.dim_geography, self.as_of),
                          "fact_inventory")

    @cached_property
    def fact_customer_activity(self) -> DataFrame:
        return self._keep(facts.fact_customer_activity(self.stg, self.dim_customer), "fact_customer_activity")

    @cached_property
    def daily_demand(self) -> DataFrame:
        return self._keep(marts.daily_demand(self.fact_sales, self.dim_date, self.dim_product, self.dim_customer,
                                             self.dim_geography, self.dim_channel), "daily_demand")

    def table(self, name: str) -> DataFrame:
        """Any staging, warehouse or mart table by name."""
        if name in staging.BUILDERS:
            return self.staging(name)
        if name == "daily_demand":
            return self.daily_demand
        return getattr(self, name)


DIMENSIONS = ["dim_date", "dim_geography", "dim_channel", "dim_customer", "dim_product", "dim_campaign"]
FACTS = ["fact_order", "fact_sales", "fact_inventory", "fact_customer_activity"]
WAREHOUSE_TABLES = DIMENSIONS + FACTS


class StoredWarehouse(Warehouse):
    """A warehouse read back from the layered table store after a refresh.

    Reports over a stored warehouse scan the written staging, dimension, fact
    and mart tables instead of rebuilding them from the sources, which is how
    a scheduled refresh and many later reports share one build.
    """

    def __init__(self, spark: SparkSession, as_of: dt.date = dimensions.DEFAULT_AS_OF,
                 work_dir: str | None = None):
        super().__init__(spark, "", as_of, work_dir)

    def _read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{layer}`.`{name}`")

    def source(self, name: str) -> DataFrame:
        """The raw copy of a source table (all text, with lineage)."""
        return self._read("raw", name)

    @cached_property
    def stg(self) -> dict[str, DataFrame]:
        return {name: self._read("staging", name) for name in staging.BUILDERS}

    def staging(self, name: str) -> DataFrame:
        return self._read("staging", name)

    def table(self, name: str) -> DataFrame:
        if name in staging.BUILDERS:
            return self.staging(name)
        if name == "daily_demand":
            return self._read("mart", name)
        return self._read("dwh", name)

    dim_date = property(lambda self: self._read("dwh", "dim_date"))
    dim_geography = property(lambda self: self._read("dwh", "dim_geography"))
    dim_channel = property(lambda self: self._read("dwh", "dim_channel"))
    dim_customer = property(lambda self: self._read("dwh", "dim_customer"))
    dim_product = property(lambda self: self._read("dwh", "dim_product"))
    dim_campaign = property(lambda self: self._read("dwh", "dim_campaign"))
    fact_order = property(lambda self: self._read("dwh", "fact_order"))
    fact_sales = property(lambda self: self._read("dwh", "fact_sales"))
    fact_inventory = property(lambda self: self._read("dwh", "fact_inventory"))
    fact_customer_activity = property(lambda self: self._read("dwh", "fact_customer_activity"))
    daily_demand = property(lambda self: self._read("mart", "daily_demand"))
