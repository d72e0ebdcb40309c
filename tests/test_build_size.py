"""What a warehouse build stages, moves and writes."""

import glob
import os

import pyarrow.parquet as pq
import pytest

from vestis.plans.context import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.001"))


def test_stock_needs_no_order_lines(wh):
    assert wh.fact_inventory.count() > 0
    assert os.path.exists(wh.location("stg_stock")) and not os.path.exists(wh.location("stg_order_lines"))


def test_orders_are_numbered_without_their_lineage(wh, monkeypatch):
    from vestis.operators import facts
    numbered = []
    index = facts.dense_index
    monkeypatch.setattr(facts, "dense_index", lambda df, name: numbered.extend(df.columns) or index(df, name))
    facts.fact_order(wh.stg, wh.dim_customer, wh.dim_channel)
    assert "total_amount" in numbered and not {"source_file", "loaded_at", "validation_errors"} & set(numbered)


def test_demand_is_summed_up_before_it_meets_the_calendar(wh, capsys):
    from vestis.operators import marts
    marts.daily_demand(wh.fact_sales, wh.dim_date, wh.dim_product, wh.dim_customer, wh.dim_geography, wh.dim_channel).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(sale_date_key" in plan and "hashpartitioning(full_date" not in plan


def test_tables_are_written_with_strong_compression(wh):
    assert wh.dim_product.count() > 0
    file = glob.glob(os.path.join(wh.location("dim_product"), "*.parquet"))[0]
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
