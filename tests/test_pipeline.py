import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from vestis.plans import quality
from vestis.plans.context import Warehouse
from vestis.sources import raw
from vestis.sources.tables import MissingSourceError, SOURCE_TABLES
from vestis.streaming import order_lines as stream


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_staging_resumes_without_repeats(spark, sf, tmp_dir):
    target, progress = os.path.join(tmp_dir, "stg"), os.path.join(tmp_dir, "progress")
    first = stream.order_lines_stream_staging(spark, sf, target, progress).count()
    again = stream.order_lines_stream_staging(spark, sf, target, progress).count()
    batch = Warehouse(spark, sf).staging("stg_order_lines")
    assert first == again == batch.count()
    streamed = spark.read.parquet(target)
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_stream_staging_takes_many_files_in_one_batch(spark, sf, tmp_dir):
    lines = spark.read.parquet(os.path.join(sf, "store_order_lines.parquet"))
    lines.repartition(6).write.parquet(os.path.join(tmp_dir, "store_order_lines.parquet"))
    progress = os.path.join(tmp_dir, "progress")
    staged = stream.order_lines_stream_staging(spark, tmp_dir, os.path.join(tmp_dir, "stg"), progress)
    assert staged.count() == lines.count()
    assert [f for f in os.listdir(os.path.join(progress, "commits")) if f.isdigit()] == ["0"]


def test_raw_ingest_replace_and_append(spark, sf, tmp_dir):
    at = dt.datetime(2025, 7, 1)
    one = raw.raw_ingest(spark, sf, "a", at, "replace", root=tmp_dir).count()
    assert raw.raw_ingest(spark, sf, "b", at, "append", root=tmp_dir).count() == 2 * one
    assert raw.raw_ingest(spark, sf, "c", at, "replace", root=tmp_dir).count() == one
    cust = spark.table("raw.store_customers")
    assert set(cust.columns[-3:]) == {"source_file", "loaded_at", "batch_id"}
    assert all(t == "string" for c, t in cust.dtypes[:-3])


def test_missing_sources_are_named_together(spark, sf, tmp_dir):
    for t in SOURCE_TABLES[:5]:
        shutil.copy(os.path.join(sf, f"{t}.parquet"), os.path.join(tmp_dir, f"{t}.parquet"))
    with pytest.raises(MissingSourceError) as err:
        raw.raw_tables(spark, tmp_dir)
    assert "store_campaigns" in str(err.value) and "store_channels" in str(err.value)


def test_strict_gate_stops_the_job(spark, sf):
    wh = Warehouse.of(spark, sf)
    row = quality.validation_gate(wh).first()
    if row["passed"]:
        pytest.skip("the load passes; nothing to stop")
    with pytest.raises(Exception):
        quality.validation_gate(wh, strict=True).collect()


def test_reports_over_the_stored_warehouse(spark, sf, tmp_dir):
    from vestis.plans import pipeline, sales
    from vestis.plans.context import StoredWarehouse
    spark.conf.set("vestis.store.root", tmp_dir)
    pipeline.warehouse_refresh(spark, sf)
    built = Warehouse.of(spark, sf)
    stored = StoredWarehouse(spark)
    a = sorted(sales.revenue_by_month_channel(built).collect())
    b = sorted(sales.revenue_by_month_channel(stored).collect())
    assert a == b and len(a) > 0
    assert stored.fact_sales.count() == built.fact_sales.count()
    assert quality.fact_reconciliation(stored).collect() == quality.fact_reconciliation(built).collect()


def test_csv_round_trip(spark, sf, tmp_dir):
    from vestis.sources.tables import read_csv_inferred, read_csv_text, read_source
    import pandas as pd
    for t in ["store_customers", "store_channels"]:
        pdf = pd.read_parquet(os.path.join(sf, f"{t}.parquet"))
        pdf.to_csv(os.path.join(tmp_dir, f"{t}.csv"), index=False)
    text = read_csv_text(spark, tmp_dir, ["store_customers", "store_channels"])
    cust = text["store_customers"]
    assert all(t == "string" for _, t in cust.drop("_pos").dtypes)
    src = read_source(spark, sf, "store_customers", with_position=False)
    assert cust.count() == src.count()
    first = [r["customer_id"] for r in cust.orderBy("_pos").limit(3).collect()]
    expect = [("" if v is None else str(v)) for v in pd.read_parquet(os.path.join(sf, "store_customers.parquet"))["customer_id"].head(3).astype("Int64")]
    assert first == expect
    inferred = read_csv_inferred(spark, tmp_dir, ["store_customers"])["store_customers"]
    assert dict(inferred.dtypes)["customer_id"] in ("bigint", "int", "double")


def test_missing_matrix_and_gaps(spark, sf):
    from vestis.plans import profiling
    wh = Warehouse.of(spark, sf)
    m = profiling.missing_matrix(profiling.missing_profile(wh))
    assert m.count() == 7 and "customer_id" in m.columns
    gaps = profiling.largest_gaps(profiling.order_reconciliation(wh), 5).collect()
    assert len(gaps) <= 5
    assert [abs(r["amount_diff"]) for r in gaps] == sorted((abs(r["amount_diff"]) for r in gaps), reverse=True)
