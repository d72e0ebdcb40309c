import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from vestis.operators.facts import campaign_credit
from vestis.plans import jobs
from vestis.plans.context import Warehouse


def test_revenue_is_shared_in_whole_cents(spark):
    day = dt.date(2024, 5, 2)
    campaigns = spark.createDataFrame(
        [(1, 11, "Spring", 5, day, day), (2, 12, "Email", 5, day, day), (3, 13, "May", 5, day, day)],
        "campaign_key long, campaign_id long, campaign_name string, channel_key long, start_date date, end_date date")
    channel = spark.createDataFrame([(5, "Email")], "channel_key long, channel_name string")
    lines = spark.createDataFrame(
        [(1, 1, day, "EMAIL", Decimal("10.00")), (2, 1, day, "email", Decimal("-0.01")), (3, 1, day, "spring", Decimal("5.00")),
         (4, 1, dt.date(2024, 5, 3), "Email", Decimal("7.00")), (5, 1, day, None, None)],
        "item_id long, sale_id long, sale_date date, channel_campaigns string, item_total decimal(14,2)")
    rows = campaign_credit(lines, campaigns, channel).orderBy("item_id", "campaign_id").collect()
    assert [(r["item_id"], r["campaign_id"], r["credited_revenue"]) for r in rows] == [
        (1, 11, Decimal("3.34")), (1, 12, Decimal("3.33")), (1, 13, Decimal("3.33")),
        (2, 11, Decimal("0.00")), (2, 12, Decimal("0.00")), (2, 13, Decimal("-0.01")),
        (3, 11, Decimal("5.00")), (4, None, Decimal("7.00")), (5, None, None)]
    assert [r["weight"] for r in rows[:3]] == [1 / 3] * 3 and all(r["weight"] == 1 for r in rows[6:])


def test_credited_revenue_adds_up_to_the_sales(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    bridge = jobs.sale_campaign_bridge(spark, source)
    sales = Warehouse.of(spark, source).fact_sales.agg(F.sum("net_amount"), F.count("*")).first()
    total = bridge.agg(F.sum("credited_revenue"), F.round(F.sum("weight"), 6)).first()
    assert tuple(total) == tuple(sales)
    assert spark.table("analytics.campaign_credit").agg(F.sum("credited_revenue")).first()[0] == sales[0]
