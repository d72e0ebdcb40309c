"""A hand-built shop: every row below is made up for the test."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vestis.plans import customers, inventory, jobs, quality, sales
from vestis.plans.context import Warehouse
from vestis.operators import facts

LOADED = dt.datetime(2025, 3, 1, 10, 0, 0)


def write(folder, name, rows, columns, ids=()):
    df = pd.DataFrame(rows, columns=columns)
    fields = []
    for c in columns:
        if c in ids:
            fields.append(pa.field(c, pa.int64()))
        elif c == "loaded_at":
            fields.append(pa.field(c, pa.timestamp("us")))
        else:
            fields.append(pa.field(c, pa.string()))
    pq.write_table(pa.Table.from_pandas(df, schema=pa.schema(fields), preserve_index=False),
                   os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("shop"))
    write(d, "store_customers", [
        (1, "France", "16-25", "2024-01-01"),
        (1, "Spain", "26-35", "2024-02-01"),
        (2, " germany\t", "26-35", "2024-03-01"),
        (None, "Austria", "16-25", "2024-02-30"),
        (3, "france", "36-45", "2025-04-01"),
    ], ["customer_id", "country", "age_range", "signup_date"], ids=["customer_id"])
    write(d, "store_products", [
        (10, "Tee", "t-shirts", "norvik", "white", "xl", "10", "12", "unisex"),
        (11, "Jeans", "Jeans", "Brume", "Blue", "32", "50.00", "20.00", "Male"),
        (12, "Cap", "Hats", "Brume", "Red", "One Size", "", "5", "Female"),
    ], ["product_id", "product_name", "category", "brand", "color", "size", "catalog_price", "cost_price", "gender"],
        ids=["product_id"])
    o = ["sale_id", "channel", "discounted", "total_amount", "sale_date", "customer_id", "country", "source_file",
         "loaded_at"]
    write(d, "store_orders", [
        (100, "Web Shop", "1", "150.00", "2025-03-08", 1, "France", "orders_a.csv", LOADED),
        (101, "Web Shop", "0", "10.00", "2025-03-08", 99, "France", "orders_a.csv", LOADED),
        (102, "Mobile App", "no", "0.00", "2025-03-09", 2, "Germany", "orders_a.csv", LOADED),
        (103, "Web Shop", "yes", "80.02", "2025-03-11", 3, "France", "orders_b.csv", LOADED),
    ], o, ids=["sale_id", "customer_id"])
    li = ["item_id", "sale_id", "product_id", "quantity", "original_price", "unit_price", "discount_applied",
          "discount_percent", "discounted", "item_total", "sale_date", "channel", "channel_campaigns", "source_file",
          "loaded_at"]
    write(d, "store_order_lines", [
        (1000, 100, 11, "2", "50.00", "45.00", "5.00", "10.00%", "1", "90.00", "2025-03-10", "Web Shop", "spring", "l_a.csv", LOADED),
        (1001, 100, 11, "1.0", "50.00", "50.00", "0.00", "0", "0", "50.00", "2025-03-11", "Web Shop", "Spring", "l_a.csv", LOADED),
        (1002, 100, 10, "1", "10", "10", "0", "0%", "0", "10.00", "2025-03-08", "Web Shop", "", "l_a.csv", LOADED),
        (1003, 100, 11, "1", "50", "50", "0", "0", "0", "50", "2025-03-08", "", "WEB SHOP", "l_a.csv", LOADED),
        (1004, 103, 11, "1", "50", "40", "10", "20", "1", "40.00", "2025-03-08", "Web Shop", "WEB SHOP", "l_b.csv", LOADED),
        (1005, 103, 11, "two", "50", "40", "10", "20", "1", "40.00", "2025-03-11", "Web Shop", "", "l_b.csv", LOADED),
    ], li, ids=["item_id", "sale_id", "product_id"])
    write(d, "store_stock", [
        ("France", 11, "5"), ("France ", 11, "7"), ("Germany", 12, "0"), ("Spain", 10, "-1"),
    ], ["country", "product_id", "stock_quantity"], ids=["product_id"])
    write(d, "store_campaigns", [
        (1, "Spring", "2025-03-01", "2025-03-10", "Email", "Percentage", "10.00%"),
        (2, "Other", "2025-03-05", "2025-03-20", "Web Shop", "Fixed", " 5 "),
        (3, "Promo", "2025-03-01", "2025-03-31", "Web Shop", "percentage", "15%"),
        (4, "Bogo", "2025-03-01", "2025-03-31", "Email", "bogo", "10"),
    ], ["campaign_id", "campaign_name", "start_date", "end_date", "channel", "discount_type", "discount_value"],
        ids=["campaign_id"])
    write(d, "store_channels", [("Web Shop", "Own site"), ("Web Shop ", "Copy with a trailing space"),
                                ("Mobile App", None)], ["channel", "description"])
    return d


@pytest.fixture(scope="module")
def wh(spark, shop):
    return Warehouse(spark, shop)


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_staging_messages(wh):
    c = wh.staging("stg_customers").collect()
    bad = [r for r in c if r["customer_id"] is None][0]
    assert bad["validation_errors"] == "invalid customer_id; invalid signup_date"
    assert sorted(r["country"] for r in c) == ["Austria", "France", "France", "Germany", "Spain"]
    p = rows(wh.staging("stg_products"), "product_id")
    assert p[10]["category"] == "T-Shirts" and p[10]["size"] == "XL"
    assert p[10]["validation_errors"] == "cost_price > catalog_price"
    assert p[12]["validation_errors"] == "catalog_price <= 0"
    camp = rows(wh.staging("stg_campaigns"), "campaign_id")
    assert camp[4]["validation_errors"] == "invalid discount_type"
    assert camp[4]["discount_percent_value"] is None and camp[4]["discount_amount_value"] is None
    assert float(camp[2]["discount_amount_value"]) == 5.0 and float(camp[3]["discount_percent_value"]) == 0.15


def test_dimensions(wh):
    geo = [r["country"] for r in wh.dim_geography.orderBy("geography_key").collect()]
    assert geo == ["Austria", "France", "Germany", "Spain"]
    cust = rows(wh.dim_customer, "customer_id")
    assert set(cust) == {1, 2, 3}
    assert cust[1]["age_range"] == "16-25" and cust[1]["customer_key"] == 1
    ch = rows(wh.dim_channel, "channel_name")
    assert ch["Web Shop"]["channel_description"] == "Own site"
    assert ch["Email"]["channel_type"] == "Marketing" and ch["Mobile App"]["channel_type"] == "Sales"
    keys = sorted(r["channel_key"] for r in wh.dim_channel.collect())
    assert keys == list(range(1, len(keys) + 1))
    assert wh.dim_date.count() == (dt.date(2025, 7, 1) - dt.date(2024, 1, 1)).days + 1


def test_fact_order(wh):
    fo = rows(wh.fact_order, "sale_id")
    assert 101 not in fo
    assert fo[102]["line_item_count"] == 0
    assert fo[100]["line_item_count"] == 4


def test_fact_sales_and_attribution(wh):
    fs = rows(wh.fact_sales, "item_id")
    assert set(fs) == {1000, 1001, 1004}
    camp = rows(wh.dim_campaign, "campaign_id")
    assert fs[1000]["campaign_key"] == camp[1]["campaign_key"]
    assert fs[1001]["campaign_key"] is None
    assert fs[1004]["campaign_key"] == camp[2]["campaign_key"]
    assert float(fs[1000]["gross_amount"]) == 100.0 and float(fs[1000]["gross_profit"]) == 50.0
    attr = rows(facts.campaign_attribution(wh.stg, wh.dim_campaign, wh.dim_channel), "item_id")
    assert attr[1004]["match_count"] == 2 and attr[1001]["match_count"] == 0


def test_inventory_keeps_repeats(wh):
    inv = wh.fact_inventory.collect()
    assert len(inv) == 2
    assert sorted(r["inventory_key"] for r in inv) == [1, 2]
    assert sorted(r["stock_quantity"] for r in inv) == [5, 7]


def test_audit_counts(wh):
    dup = {r["table_name"]: r["issue_count"] for r in quality.dq_duplicate_keys(wh).collect()}
    assert dup["store_customers"] == 2 and dup["store_stock"] == 0
    rec = quality.dq_amount_reconciliation(wh).first()
    assert rec["issue_count"] == 3
    audit = quality.data_quality_audit(wh)
    ids = [r["issue_id"] for r in audit.collect()]
    assert ids == list(range(1, len(ids) + 1))
    only_open = quality.data_quality_audit(wh, write_all=False).collect()
    assert all(r["issue_count"] > 0 for r in only_open)


def test_results_do_not_depend_on_partitions(spark, shop):
    a = Warehouse(spark, shop).fact_sales.select("item_id", "campaign_key", "net_amount").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        b = Warehouse(spark, shop).fact_sales.select("item_id", "campaign_key", "net_amount").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b)


def test_customers_by_order_count_and_cohorts(wh):
    assert [tuple(r) for r in customers.customers_by_order_count(wh).collect()] == [(1, 3, 100.0, 100.0)]
    got = {(r["cohort_month"].isoformat(), r["months_since_signup"]): (r["active_customers"], r["orders"], float(r["revenue"]))
           for r in customers.sales_cohorts(wh).collect()}
    assert got == {("2024-01-01", 0): (0, 0, 0.0), ("2024-01-01", 14): (1, 1, 150.0), ("2024-03-01", 0): (0, 0, 0.0),
                   ("2024-03-01", 12): (1, 1, 0.0), ("2025-04-01", 0): (0, 0, 0.0), ("2025-04-01", -1): (1, 1, 80.02)}


def test_stock_coverage_counts_the_days_before(wh):
    row = inventory.stock_coverage(wh, dt.date(2025, 3, 11)).first()
    assert (row["stock_quantity"], row["units_sold"], row["coverage_days"], row["is_low"]) == (7, 3, 210.0, True)
    assert inventory.stock_coverage(wh).first()["coverage_days"] is None


def test_products_bought_together(wh):
    assert [tuple(r) for r in sales.products_bought_together(wh.staging("stg_order_lines")).collect()] == [(10, 11, 1, 1, 2, 1.0)]


def test_dashboard_totals(wh):
    kpis = {(r["month"] and r["month"].isoformat(), r["country"]): r for r in sales.dashboard_kpis(wh).collect()}
    total = kpis[None, None]
    assert (float(total["revenue"]), total["quantity"], total["active_customers"], total["products_sold"]) == (180.0, 4, 2, 1)
    assert (total["orders"], total["new_customers"]) == (3, 4)
    assert kpis["2025-03-01", "Germany"]["revenue"] == 0 and kpis["2025-03-01", "Germany"]["margin"] is None


def test_quarantine_names_every_error(wh):
    errors = {name: sorted(r["errors"] for r in quality.quarantined(wh, name).collect()) for name in quality.RECORD_IDS}
    assert errors["stg_customers"] == ["invalid customer_id; invalid signup_date"]
    assert errors["stg_orders"] == ["customer_id not found in stg_customers"]
    assert errors["stg_order_lines"] == ["quantity <= 0"]
    assert errors["stg_stock"] == ["stock_quantity < 0"]
    assert errors["stg_channels"] == []


def test_reports_look_up_only_what_they_need(wh, spark, shop):
    whole = sales.sales_wide(wh)
    some = sales.sales_wide(wh, ["sale_id", "country", "line_margin"])
    assert some.columns == ["sale_id", "country", "line_margin"]
    assert sorted(map(str, some.collect())) == sorted(map(str, whole.select(*some.columns).collect()))
    values = jobs.order_values(spark, shop).collect()
    assert {r["grouping"] for r in values} == {"channel", "country"}
    assert not os.path.exists(Warehouse.of(spark, shop).location("sales_wide"))
