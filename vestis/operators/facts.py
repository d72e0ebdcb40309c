"""Star-schema facts and campaign attribution, from valid staging rows.

Facts are not deduplicated: an order landed twice gives two order rows and
doubles its lines, as the audit reports. Dimension lookups are plain equi-joins;
Spark broadcasts a dimension when its measured size allows it and otherwise
shuffles, and adaptive execution splits hot keys (one customer or product may
carry a large share of the rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions.parse import date_key
from vestis.functions.rules import valid_rows
from vestis.operators.dimensions import DEFAULT_AS_OF
from vestis.operators.keys import dense_index
from vestis.sources.tables import POS

AMOUNT = "decimal(14,2)"


def campaign_days(campaigns: DataFrame, channel: DataFrame) -> DataFrame:
    """``campaign_key``, ``tag`` and ``day``: once for each day and lower-cased tag that a campaign answers to."""
    ch = channel.select("channel_key", F.lower("channel_name").alias("channel_tag"))
    c = campaigns.join(ch, "channel_key", "left")
    tags = F.array_distinct(F.filter(F.array(F.lower("campaign_name"), F.col("channel_tag")), lambda x: x.isNotNull()))
    days = F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))
    return (c.select("campaign_key", F.explode(tags).alias("tag"), days.alias("days"))
            .select("campaign_key", "tag", F.explode("days").alias("day")))


def campaign_lookup(campaigns: DataFrame, channel: DataFrame) -> DataFrame:
    """Per lower-cased tag and day: the lowest matching campaign and the match count.

    Each campaign contributes its lower-cased name and the lower-cased name of
    its channel, for every day of its period. The table grows with the
    campaign calendar, not with the sales, and replaces the interval join with
    an equi-join on (tag, day).
    """
    return campaign_days(campaigns, channel).groupBy("tag", "day").agg(
        F.min("campaign_key").alias("campaign_key"),
        F.count_distinct("campaign_key").alias("match_count"),
    )


def campaign_attribution(stg: dict[str, DataFrame], campaigns: DataFrame, channel: DataFrame) -> DataFrame:
    """Every valid order line with its first matching campaign (or NULL) and match count."""
    lines = valid_rows(stg["stg_order_lines"])
    return attribute_lines(lines, campaigns, channel).select(
        "item_id", "sale_id", "sale_date", "channel_campaigns", "campaign_key", "match_count")


def attribute_lines(lines: DataFrame, campaigns: DataFrame, channel: DataFrame) -> DataFrame:
    """Add ``campaign_key`` and ``match_count`` to order lines."""
    lookup = campaign_lookup(campaigns, channel)
    keyed = lines.withColumn("__tag", F.lower("channel_campaigns"))
    joined = keyed.join(lookup.withColumnRenamed("tag", "__tag").withColumnRenamed("day", "sale_date"),
                        ["__tag", "sale_date"], "left")
    return joined.withColumn("match_count", F.coalesce("match_count", F.lit(0)).cast("bigint")).drop("__tag")


def fact_order(stg: dict[str, DataFrame], customer: DataFrame, channel: DataFrame) -> DataFrame:
    """Valid order headers with keys and their count of valid lines."""
    counts = valid_rows(stg["stg_order_lines"]).groupBy("sale_id").agg(F.count(F.lit(1)).alias("line_item_count"))
    orders = valid_rows(stg["stg_orders"]).select("sale_id", "channel", "is_discounted", "total_amount", "sale_date", "customer_id")
    j = (orders
         .join(channel.select(F.col("channel_name").alias("channel"), "channel_key"), "channel").drop("channel")
         .join(customer.select("customer_id", "customer_key"), "customer_id").drop("customer_id")
         .join(counts, "sale_id", "left"))
    keyed = dense_index(j, "order_key")
    return keyed.select(
        "order_key", "sale_id",
        date_key("sale_date").alias("sale_date_key"),
        "customer_key", "channel_key",
        F.lit(1).cast("bigint").alias("order_count"),
        F.coalesce("line_item_count", F.lit(0)).cast("bigint").alias("line_item_count"),
        "total_amount", "is_discounted",
    )


def sold_lines(stg: dict[str, DataFrame], customer: DataFrame, product: DataFrame, channel: DataFrame) -> DataFrame:
    """Valid lines joined to their valid order, customer, product and channel."""
    lines = valid_rows(stg["stg_order_lines"]).select(
        "item_id", "sale_id", "product_id", "quantity", "original_price", "unit_price", "discount_percent",
        "is_discounted", "item_total", "sale_date", "channel", "channel_campaigns")
    # Orders meet their customers first, so that the much longer lines are moved once less.
    orders = valid_rows(stg["stg_orders"]).select("sale_id", "customer_id").join(
        customer.select("customer_id", "customer_key"), "customer_id").select("sale_id", "customer_key")
    return (lines
            .join(orders, "sale_id")
            .join(product.select("product_id", "product_key", "cost_price"), "product_id")
            .join(channel.select(F.col("channel_name").alias("channel"), "channel_key"), "channel"))


def campaign_credit(lines: DataFrame, campaigns: DataFrame, channel: DataFrame) -> DataFrame:
    """Each sold line's revenue shared among all campaigns that match its tag and day.

    One row per line and campaign, or one without a campaign. The shares are whole
    cents that differ by one at most, the larger ones for the lowest campaign keys,
    and add up to the line's amount.
    """
    names = campaigns.select("campaign_key", "campaign_id", "campaign_name")
    matches = campaign_days(campaigns, channel).join(names, "campaign_key").groupBy(
        F.col("tag").alias("__tag"), F.col("day").alias("sale_date")).agg(
        F.array_sort(F.collect_list(F.struct("campaign_key", "campaign_id", "campaign_name"))).alias("matches"))
    found = lines.withColumn("__tag", F.lower("channel_campaigns")).join(matches, ["__tag", "sale_date"], "left")
    cents = (F.col("item_total").try_cast(AMOUNT) * 100).cast("bigint")
    shared = found.select("item_id", "sale_id", F.when(F.col("matches").isNull(), 1).otherwise(F.size("matches")).alias("n"),
                          cents.alias("cents"), F.posexplode_outer("matches").alias("place", "campaign"))
    extra = F.pmod("cents", "n")
    share = ((F.col("cents") - extra) / F.col("n")).cast("bigint") + F.when(F.col("place") < extra, 1).otherwise(0)
    return shared.select("item_id", "sale_id", "campaign.campaign_id", "campaign.campaign_name",
                         (F.lit(1.0) / F.col("n")).alias("weight"),
                         (share.cast("decimal(16,0)") / 100).cast(AMOUNT).alias("credited_revenue"))


def fact_sales(stg: dict[str, DataFrame], customer: DataFrame, product: DataFrame, channel: DataFrame,
               campaigns: DataFrame) -> DataFrame:
    """Sold lines with their first matching campaign and measures."""
    j = attribute_lines(sold_lines(stg, customer, product, channel), campaigns, channel)
    q = F.col("quantity")
    gross = (q * F.col("original_price")).try_cast(AMOUNT)
    net = F.col("item_total").try_cast(AMOUNT)
    cost = (q * F.col("cost_price")).try_cast(AMOUNT)
    measured = j.select(
        "item_id", "sale_id", date_key("sale_date").alias("sale_date_key"), "customer_key", "product_key",
        "channel_key", "campaign_key", "quantity", "original_price", "unit_price",
        gross.alias("gross_amount"), net.alias("net_amount"),
        (gross - net).try_cast(AMOUNT).alias("discount_amount"),
        "discount_percent", cost.alias("cost_amount"),
        (net - cost).try_cast(AMOUNT).alias("gross_profit"),
        "is_discounted",
    )
    keyed = dense_index(measured, "sales_key")
    return keyed.select("sales_key", *[c for c in measured.columns])


def fact_inventory(stg: dict[str, DataFrame], product: DataFrame, geography: DataFrame,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Valid stock rows with product and country keys, valued at cost and catalog price."""
    stock = valid_rows(stg["stg_stock"]).select("country", "product_id", "stock_quantity")
    j = (stock
         .join(product.select("product_id", "product_key", "cost_price", "catalog_price"), "product_id")
         .join(geography.select("country", "geography_key"), "country"))
    s = F.col("stock_quantity")
    measured = j.select(
        date_key(F.lit(as_of)).alias("snapshot_date_key"), "product_key", "geography_key", "stock_quantity",
        (s * F.col("cost_price")).try_cast(AMOUNT).alias("stock_value_at_cost"),
        (s * F.col("catalog_price")).try_cast(AMOUNT).alias("stock_value_at_catalog"),
    )
    keyed = dense_index(measured, "inventory_key")
    return keyed.select("inventory_key", *measured.columns)


def fact_customer_activity(stg: dict[str, DataFrame], customer: DataFrame) -> DataFrame:
    """Signups and daily order totals per customer and day."""
    rev = "decimal(24,2)"
    signups = valid_rows(stg["stg_customers"]).select(
        "customer_id", F.col("signup_date").alias("activity_date"),
        F.lit(1).cast("bigint").alias("signup_count"), F.lit(0).cast("bigint").alias("order_count"),
        F.lit(0).cast(rev).alias("revenue_amount"))
    orders = valid_rows(stg["stg_orders"]).groupBy("customer_id", F.col("sale_date").alias("activity_date")).agg(
        F.lit(0).cast("bigint").alias("signup_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(rev).alias("revenue_amount"))
    events = signups.unionByName(orders).groupBy("customer_id", "activity_date").agg(
        F.sum("signup_count").alias("signup_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("revenue_amount").cast(rev).alias("revenue_amount"))
    j = events.join(customer.select("customer_id", "customer_key"), "customer_id")
    measured = j.select(date_key("activity_date").alias("activity_date_key"), "customer_key",
                        "signup_count", "order_count", "revenue_amount")
    keyed = dense_index(measured, "customer_activity_key")
    return keyed.select("customer_activity_key", *measured.columns)
