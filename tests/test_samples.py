from pyspark.sql import functions as F

from vestis.functions.samples import offending, totals_and_samples
from vestis.plans.context import Warehouse
from vestis.plans.profiling import invalid_value_profile, relationship_profile


def test_totals_count_every_row_and_samples_are_the_smallest_distinct_values(spark):
    rows = [(i % 40, None if i % 10 == 3 else f"v{i % 40:02d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "n int, v string").repartition(6)
    broken = offending(df, [(0, F.col("n") < 20, F.col("v")), (4, F.col("n") == 3, F.col("v")), (7, F.lit(False), F.col("v"))])
    found = {r["r"]: (r["issue_count"], r["sample_values"]) for r in totals_and_samples(broken).collect()}
    assert found == {0: (1000, "v00, v01, v02, v04, v05"), 4: (50, "")}


def test_a_null_condition_does_not_count_and_weights_add_up(spark):
    df = spark.createDataFrame([(None, "a"), (-1, "b")], "x int, v string")
    assert [r["v"] for r in offending(df, [(0, F.col("x") < 0, F.col("v"))]).collect()] == ["b"]
    weighted = spark.createDataFrame([(1, "x", 40), (1, None, 2), (1, "x", 1)], "r int, v string, n long")
    assert [tuple(r) for r in totals_and_samples(weighted).collect()] == [(1, 43, "x")]
    assert totals_and_samples(weighted.where("false")).count() == 0


class Landed(Warehouse):
    """A warehouse whose source tables are small frames made up for a test."""

    def __init__(self, spark):
        super().__init__(spark, "")
        text = lambda rows, *names: spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
        keyed = lambda df, *ids: df.withColumns({c: F.col(c).cast("bigint") for c in ids})
        self.tables = {
            "store_customers": keyed(text([("1", "Peru", "2024-01-02"), ("2", "", "2024-02-30"), (None, "NA", None)],
                                          "customer_id", "country", "signup_date"), "customer_id"),
            "store_products": keyed(text([("7", "10", "12"), ("8", "0.00", "-1"), ("9", "n/a", "5")],
                                         "product_id", "catalog_price", "cost_price"), "product_id"),
            "store_orders": keyed(text([("100", "1", "-5", "Peru", "Web"), ("101", "3", "5", "Chile", "Kiosk"),
                                        ("102", None, "x", None, "Web")],
                                       "sale_id", "customer_id", "total_amount", "country", "channel"),
                                  "sale_id", "customer_id"),
            "store_order_lines": keyed(text([("1", "100", "7", "2", "5", "10.00", "Web"), ("2", "100", "70", "2", "5", "10.02", "App"),
                                             ("3", "999", "8", "0", "5", "0", None), ("4", None, None, "two", "5", "1", "Web")],
                                            "item_id", "sale_id", "product_id", "quantity", "unit_price", "item_total", "channel"),
                                       "item_id", "sale_id", "product_id"),
            "store_stock": keyed(text([("7", "Peru", "3"), ("6", "peru", "-2")], "product_id", "country", "stock_quantity"),
                                 "product_id"),
            "store_campaigns": keyed(text([("1", "2024-02-01", "2024-01-01", "Email"), ("2", "2024-01-01", None, None)],
                                          "campaign_id", "start_date", "end_date", "channel"), "campaign_id"),
            "store_channels": text([("Web",), (None,)], "channel"),
        }

    def source(self, name):
        return self.tables[name]


def test_validity_rules_on_rows_worked_out_by_hand(spark):
    found = {(r["table_name"], r["rule"]): (r["invalid_count"], r["example_values"])
             for r in invalid_value_profile(Landed(spark)).collect()}
    assert found == {
        ("customers", "customer_id null"): (1, ""),
        ("customers", "signup_date invalid"): (2, "2024-02-30"),
        ("customers", "country null"): (2, ""),
        ("products", "catalog_price <= 0"): (1, "0.00"),
        ("products", "cost_price < 0"): (1, "-1"),
        ("products", "cost_price > catalog_price"): (1, "7"),
        ("sales", "customer_id not in customers"): (2, "3"),
        ("sales", "total_amount < 0"): (1, "-5"),
        ("salesitems", "sale_id not in sales"): (2, "999"),
        ("salesitems", "product_id not in products"): (2, "70"),
        ("salesitems", "quantity <= 0"): (1, "0"),
        ("salesitems", "item_total != quantity * unit_price"): (1, "2"),
        ("stock", "product_id not in products"): (1, "6"),
        ("stock", "stock_quantity < 0"): (1, "-2"),
        ("campaigns", "start_date > end_date"): (1, "1"),
        ("campaigns", "channel not in channel dimension"): (1, ""),
    }


def test_relationships_on_rows_worked_out_by_hand(spark):
    found = {r["relationship"]: (r["source_rows"], r["matched_rows"], r["status"])
             for r in relationship_profile(Landed(spark)).collect()}
    assert found == {
        "orders.customer_id -> customers.customer_id": (3, 1, "Need Review"),
        "order_lines.sale_id -> orders.sale_id": (4, 2, "Need Review"),
        "order_lines.product_id -> products.product_id": (4, 2, "Need Review"),
        "stock.product_id -> products.product_id": (2, 1, "Need Review"),
        "orders.country -> geography list": (3, 2, "Need Review"),
        "customers.country -> geography list": (3, 1, "Need Review"),
        "stock.country -> geography list": (2, 2, "OK"),
        "orders.channel -> channel dimension": (3, 3, "OK"),
        "order_lines.channel -> channel dimension": (4, 3, "Need Review"),
        "campaigns.channel -> channel dimension": (2, 1, "Need Review"),
    }
