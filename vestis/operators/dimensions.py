"""Star-schema dimensions built from staging tables.

Calendar, geography and channel read every staging row, valid or not; the
customer, product and campaign dimensions keep the first valid record per
natural key in source row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions.parse import date_key
from vestis.functions.rules import valid_rows
from vestis.operators.keys import dense_index, first_per_key
from vestis.sources.tables import POS

DEFAULT_AS_OF = dt.date(2025, 7, 1)
# Validity columns of the dimensions that keep no history.
EFFECTIVE_FROM = dt.date(1900, 1, 1)
EFFECTIVE_TO = dt.date(9999, 12, 31)


def dim_date(stg: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Gap-free calendar from the earliest to the latest source date and ``as_of``.

    Only the two bounds are aggregated from the sources; the calendar itself is
    generated from them, one row per day.
    """
    spans = [
        stg["stg_customers"].select(F.col("signup_date").alias("d")),
        stg["stg_orders"].select(F.col("sale_date").alias("d")),
        stg["stg_order_lines"].select(F.col("sale_date").alias("d")),
        stg["stg_campaigns"].select(F.col("start_date").alias("d")),
        stg["stg_campaigns"].select(F.col("end_date").alias("d")),
    ]
    bounds = [s.agg(F.min("d").alias("lo"), F.max("d").alias("hi")) for s in spans]
    allb = bounds[0]
    for b in bounds[1:]:
        allb = allb.unionByName(b)
    day = F.lit(as_of).cast("date")
    span = allb.agg(F.least(F.min("lo"), day).alias("lo"), F.greatest(F.max("hi"), day).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.year(d).cast("int").alias("year_number"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_geography(stg: dict[str, DataFrame], region: str = "Europe") -> DataFrame:
    """Distinct cleaned countries of customers, orders and stock, keyed alphabetically."""
    names = (
        stg["stg_customers"].select("country")
        .unionByName(stg["stg_orders"].select("country"))
        .unionByName(stg["stg_stock"].select("country"))
        .filter(F.col("country").isNotNull())
        .distinct()
    )
    keyed = dense_index(names, "geography_key", ["country"])
    return keyed.select("geography_key", "country", F.lit(region).alias("region"))


def dim_channel(stg: dict[str, DataFrame]) -> DataFrame:
    """Channels seen anywhere; ``Marketing`` when seen only in campaigns, else ``Sales``."""
    ch = stg["stg_channels"]
    desc_pos = F.when(F.col("description").isNotNull(), F.col(POS)) if POS in ch.columns else F.lit(None)
    listed = ch.select(
        F.col("channel").alias("channel_name"),
        F.lit(True).alias("is_sales"),
        F.col("description"),
        desc_pos.alias("desc_pos"),
    )
    none_desc = F.lit(None).cast("string")
    pos_type = listed.schema["desc_pos"].dataType.simpleString()
    none_pos = F.lit(None).cast(pos_type)

    def seen(df: DataFrame, col: str, is_sales: bool) -> DataFrame:
        return df.select(F.col(col).alias("channel_name")).distinct().select(
            "channel_name", F.lit(is_sales).alias("is_sales"), none_desc.alias("description"),
            none_pos.alias("desc_pos"))

    allc = (listed
            .unionByName(seen(stg["stg_orders"], "channel", True))
            .unionByName(seen(stg["stg_order_lines"], "channel", True))
            .unionByName(seen(stg["stg_campaigns"], "channel", False))
            .filter(F.col("channel_name").isNotNull()))
    per = allc.groupBy("channel_name").agg(
        F.bool_or("is_sales").alias("is_sales"),
        F.min_by("description", "desc_pos").alias("channel_description"),
    )
    keyed = dense_index(per, "channel_key", ["channel_name"])
    return keyed.select(
        "channel_key", "channel_name", "channel_description",
        F.when(F.col("is_sales"), "Sales").otherwise("Marketing").alias("channel_type"),
    )


def dim_customer(stg: dict[str, DataFrame], geography: DataFrame) -> DataFrame:
    """First valid record per customer, with geography and signup keys."""
    first = first_per_key(valid_rows(stg["stg_customers"]).select("customer_id", "country", "age_range",
                                                                  "signup_date", POS), ["customer_id"], POS)
    joined = first.join(geography.select("country", "geography_key"), "country", "left")
    keyed = dense_index(joined, "customer_key", ["customer_id"])
    return keyed.select(
        "customer_key", "customer_id", "geography_key", "age_range", "signup_date",
        date_key("signup_date").alias("signup_date_key"),
        F.lit(EFFECTIVE_FROM).alias("effective_from"),
        F.lit(EFFECTIVE_TO).alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def dim_product(stg: dict[str, DataFrame]) -> DataFrame:
    """First valid record per product."""
    cols = ["product_id", "product_name", "category", "brand", "color", "size", "gender", "catalog_price",
            "cost_price"]
    first = first_per_key(valid_rows(stg["stg_products"]).select(*cols, POS), ["product_id"], POS)
    keyed = dense_index(first, "product_key", ["product_id"])
    return keyed.select(
        "product_key", *cols,
        F.lit(EFFECTIVE_FROM).alias("effective_from"),
        F.lit(EFFECTIVE_TO).alias("effective_to"),
        F.lit(True).alias("is_current"),
    )


def dim_campaign(stg: dict[str, DataFrame], channel: DataFrame) -> DataFrame:
    """First valid record per campaign, keyed in source row order."""
    cols = ["campaign_id", "campaign_name", "channel", "start_date", "end_date", "discount_type",
            "discount_value_raw", "discount_percent_value", "discount_amount_value"]
    first = first_per_key(valid_rows(stg["stg_campaigns"]).select(*cols, POS), ["campaign_id"], POS)
    keyed = dense_index(first, "campaign_key", [POS])
    ch = channel.select(F.col("channel_name").alias("channel"), "channel_key")
    joined = keyed.join(ch, "channel", "left")
    return joined.select(
        "campaign_key", "campaign_id", "campaign_name", "channel_key", "start_date", "end_date",
        date_key("start_date").alias("start_date_key"),
        date_key("end_date").alias("end_date_key"),
        "discount_type", "discount_value_raw", "discount_percent_value", "discount_amount_value",
    )
