import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQueryListener

from vestis.functions.rules import valid_rows
from vestis.plans.context import Warehouse
from vestis.streaming.daily_sales import GROUPS, stream_daily_sales

SCHEMA = ("sale_id long, channel string, discounted string, total_amount string, sale_date string, customer_id long, "
          "country string, source_file string, loaded_at timestamp_ntz")


def order(sale_id, amount, day, loaded, channel="Web Shop"):
    return (sale_id, channel, "0", amount, day, 7, "Spain", "f", dt.datetime(2024, 3, loaded))


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/store_orders.parquet")


def test_newer_versions_replace_older_ones_across_restarts(spark, tmp_dir):
    run = lambda: sorted(tuple(r) for r in stream_daily_sales(
        spark, tmp_dir, f"{tmp_dir}/daily", f"{tmp_dir}/progress").withColumn("revenue", F.col("revenue").cast("string")).collect())
    first, second = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    land(spark, tmp_dir, [order(1, "10.00", "2024-03-01", 2), order(2, "5.50", "2024-03-01", 2), order(3, "n/a", "2024-03-01", 2)])
    assert run() == [(first, "Web Shop", 2, "15.50")]
    assert run() == [(first, "Web Shop", 2, "15.50")]
    late = [order(1, "12.00", "2024-03-02", 9), order(1, "99.00", "2024-03-01", 1), order(2, "5.50", "2024-03-01", 2)]
    land(spark, tmp_dir, late)
    assert run() == [(first, "Web Shop", 1, "5.50"), (second, "Web Shop", 1, "12.00")]
    land(spark, tmp_dir, [order(2, "6.00", "2024-03-01", 10, "Mobile App")])
    assert run() == [(first, "Mobile App", 1, "6.00"), (second, "Web Shop", 1, "12.00")]


def test_stream_equals_a_batch_over_the_whole_table(spark, data_dir, tmp_dir):
    folder = os.path.join(data_dir, "sf0.001")
    streamed = stream_daily_sales(spark, folder, f"{tmp_dir}/daily", f"{tmp_dir}/progress")
    newest = Window.partitionBy("sale_id").orderBy(*(F.col(c).desc() for c in ["loaded_at", "total_amount", "sale_date", "channel"]))
    batch = (valid_rows(Warehouse(spark, folder).staging("stg_orders")).withColumn("place", F.row_number().over(newest)).where("place = 1")
             .groupBy("sale_date", "channel").agg(F.count("*").alias("orders"), F.sum("total_amount").cast("decimal(24,2)").alias("revenue")))
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_orders_share_the_groups_that_python_handles(spark, tmp_dir):
    """More orders than groups, made up for the test; the state has a row per group, not per order."""
    orders = GROUPS * 2
    land(spark, tmp_dir, [order(i, "1.00", "2024-03-01", 2) for i in range(orders)])
    land(spark, tmp_dir, [order(5, "3.00", "2024-03-01", 3)])
    progress = []
    spark.streams.addListener(listener := Progress(progress))
    daily = stream_daily_sales(spark, tmp_dir, f"{tmp_dir}/daily", f"{tmp_dir}/progress").collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    spark.streams.removeListener(listener)
    assert [(r["orders"], str(r["revenue"])) for r in daily] == [(orders, f"{orders + 2}.00")]
    assert 0 < max(progress) <= GROUPS


class Progress(StreamingQueryListener):
    """Notes how many rows the state has after each batch."""

    def __init__(self, rows):
        self.rows = rows

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.rows.extend(s.numRowsTotal for s in event.progress.stateOperators)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass
