"""The daily demand mart over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR = ["day_of_week", "day_name", "is_weekend", "week_of_year", "month_number", "quarter_number",
            "year_number"]


def daily_demand(fact_sales: DataFrame, dim_date: DataFrame, product: DataFrame, customer: DataFrame,
                 geography: DataFrame, channel: DataFrame) -> DataFrame:
    """Quantity, revenue, discount, orders, lines and flags per day, category, country and channel."""
    # Lines stay narrow on their way: they carry keys, and the calendar and names meet the sums.
    lines = (fact_sales
             .join(product.select("product_key", "category"), "product_key")
             .join(customer.select("customer_key", "geography_key"), "customer_key"))
    sums = lines.groupBy("sale_date_key", "category", "geography_key", "channel_key").agg(
        F.sum("quantity").cast("bigint").alias("daily_quantity"),
        F.sum("net_amount").cast("decimal(24,2)").alias("daily_revenue"),
        F.sum("discount_amount").cast("decimal(24,2)").alias("daily_discount_amount"),
        F.count_distinct("sale_id").alias("daily_orders"),
        F.count(F.lit(1)).alias("daily_line_items"),
        F.avg("discount_percent").cast("double").alias("avg_discount_percent"),
        F.max(F.when(F.col("is_discounted"), 1).otherwise(0)).cast("int").alias("has_discount"),
        F.max(F.when(F.col("campaign_key").isNotNull(), 1).otherwise(0)).cast("int").alias("has_campaign"),
    )
    agg = (sums
           .join(dim_date.select(F.col("date_key").alias("sale_date_key"), "full_date", *CALENDAR), "sale_date_key")
           .join(geography.select("geography_key", "country"), "geography_key")
           .join(channel.select("channel_key", "channel_name"), "channel_key"))
    return agg.select("full_date", *CALENDAR, "category", "country", "channel_name", "daily_quantity",
                      "daily_revenue", "daily_discount_amount", "daily_orders", "daily_line_items",
                      "avg_discount_percent", "has_discount", "has_campaign")
