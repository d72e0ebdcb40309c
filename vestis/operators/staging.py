"""Staging: type and validate each source table, keeping every row.

Each builder takes the landed source DataFrame and returns one staging row per
source row (repeats kept) with typed columns, ``is_valid`` and
``validation_errors``. A source position column ``_pos``, when present, is
carried along so that later steps can pick first records in source order.
Every builder is a single projection, so Spark fuses it into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions.parse import to_date_iso, to_flag, to_integer, to_money, to_number, to_percent
from vestis.functions.rules import fires_on_null, skips_null, validate
from vestis.functions.text import clean_text
from vestis.sources.tables import POS

# Output columns of each staging table, in order.
STAGING_COLUMNS = {
    "stg_customers": ["customer_id", "country", "age_range", "signup_date", "is_valid", "validation_errors"],
    "stg_products": ["product_id", "product_name", "category", "brand", "color", "size", "catalog_price",
                     "cost_price", "gender", "is_valid", "validation_errors"],
    "stg_orders": ["sale_id", "channel", "is_discounted", "total_amount", "sale_date", "customer_id", "country",
                   "source_file", "loaded_at", "is_valid", "validation_errors"],
    "stg_order_lines": ["item_id", "sale_id", "product_id", "quantity", "original_price", "unit_price",
                        "discount_applied", "discount_percent", "is_discounted", "item_total", "sale_date",
                        "channel", "channel_campaigns", "source_file", "loaded_at", "is_valid",
                        "validation_errors"],
    "stg_stock": ["country", "product_id", "stock_quantity", "is_valid", "validation_errors"],
    "stg_campaigns": ["campaign_id", "campaign_name", "start_date", "end_date", "channel", "discount_type",
                      "discount_value_raw", "discount_percent_value", "discount_amount_value", "is_valid",
                      "validation_errors"],
    "stg_channels": ["channel", "description", "is_valid", "validation_errors"],
}

# Which source table feeds each staging table.
STAGING_SOURCES = {
    "stg_customers": "store_customers",
    "stg_products": "store_products",
    "stg_orders": "store_orders",
    "stg_order_lines": "store_order_lines",
    "stg_stock": "store_stock",
    "stg_campaigns": "store_campaigns",
    "stg_channels": "store_channels",
}


def _carry(df: DataFrame) -> list:
    return [F.col(POS)] if POS in df.columns else []


def _lineage(df: DataFrame) -> list:
    src = F.col("source_file").cast("string") if "source_file" in df.columns else F.lit(None).cast("string")
    loaded = F.col("loaded_at").cast("timestamp_ntz") if "loaded_at" in df.columns else F.lit(None).cast("timestamp_ntz")
    return [src.alias("source_file"), loaded.alias("loaded_at")]


def _finish(typed: DataFrame, name: str, rules) -> DataFrame:
    out = validate(typed, rules)
    cols = STAGING_COLUMNS[name] + ([POS] if POS in typed.columns else [])
    return out.select(*cols)


def stg_customers(src: DataFrame) -> DataFrame:
    """Customers: country title-cased, ISO signup date; three rules."""
    t = src.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        clean_text("country", "title").alias("country"),
        clean_text("age_range").alias("age_range"),
        to_date_iso("signup_date").alias("signup_date"),
        *_carry(src),
    )
    return _finish(t, "stg_customers", [
        ("invalid customer_id", F.col("customer_id").isNull()),
        ("missing country", F.col("country").isNull()),
        ("invalid signup_date", F.col("signup_date").isNull()),
    ])


def stg_products(src: DataFrame) -> DataFrame:
    """Products: attributes title-cased, size upper-cased, prices as money; five rules."""
    t = src.select(
        F.col("product_id").try_cast("bigint").alias("product_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("category", "title").alias("category"),
        clean_text("brand", "title").alias("brand"),
        clean_text("color", "title").alias("color"),
        clean_text("size", "upper").alias("size"),
        to_money("catalog_price").alias("catalog_price"),
        to_money("cost_price").alias("cost_price"),
        clean_text("gender", "title").alias("gender"),
        *_carry(src),
    )
    return _finish(t, "stg_products", [
        ("invalid product_id", F.col("product_id").isNull()),
        ("missing product_name", F.col("product_name").isNull()),
        ("catalog_price <= 0", fires_on_null(F.col("catalog_price") <= 0)),
        ("cost_price < 0", fires_on_null(F.col("cost_price") < 0)),
        ("cost_price > catalog_price", skips_null(F.col("cost_price") > F.col("catalog_price"))),
    ])


def stg_orders(src: DataFrame) -> DataFrame:
    """Order headers: channel case kept, flag parsed, total as money; seven rules."""
    t = src.select(
        F.col("sale_id").try_cast("bigint").alias("sale_id"),
        clean_text("channel").alias("channel"),
        to_flag("discounted").alias("is_discounted"),
        to_money("total_amount", 14).alias("total_amount"),
        to_date_iso("sale_date").alias("sale_date"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        clean_text("country", "title").alias("country"),
        *_lineage(src),
        *_carry(src),
    )
    return _finish(t, "stg_orders", [
        ("invalid sale_id", F.col("sale_id").isNull()),
        ("missing channel", F.col("channel").isNull()),
        ("invalid discounted", F.col("is_discounted").isNull()),
        ("total_amount < 0", fires_on_null(F.col("total_amount") < 0)),
        ("invalid sale_date", F.col("sale_date").isNull()),
        ("invalid customer_id", F.col("customer_id").isNull()),
        ("missing country", F.col("country").isNull()),
    ])


def stg_order_lines(src: DataFrame) -> DataFrame:
    """Order lines: quantity, money, percent and flag parsed; eleven rules."""
    t = src.select(
        F.col("item_id").try_cast("bigint").alias("item_id"),
        F.col("sale_id").try_cast("bigint").alias("sale_id"),
        F.col("product_id").try_cast("bigint").alias("product_id"),
        to_integer("quantity").alias("quantity"),
        to_money("original_price").alias("original_price"),
        to_money("unit_price").alias("unit_price"),
        to_money("discount_applied").alias("discount_applied"),
        to_percent("discount_percent").alias("discount_percent"),
        to_flag("discounted").alias("is_discounted"),
        to_money("item_total", 14).alias("item_total"),
        to_date_iso("sale_date").alias("sale_date"),
        clean_text("channel").alias("channel"),
        clean_text("channel_campaigns").alias("channel_campaigns"),
        *_lineage(src),
        *_carry(src),
    )
    return _finish(t, "stg_order_lines", [
        ("invalid item_id", F.col("item_id").isNull()),
        ("invalid sale_id", F.col("sale_id").isNull()),
        ("invalid product_id", F.col("product_id").isNull()),
        ("quantity <= 0", fires_on_null(F.col("quantity") <= 0)),
        ("original_price < 0", fires_on_null(F.col("original_price") < 0)),
        ("unit_price < 0", fires_on_null(F.col("unit_price") < 0)),
        ("discount_applied < 0", fires_on_null(F.col("discount_applied") < 0)),
        ("invalid discount_percent", F.col("discount_percent").isNull()),
        ("invalid discounted", F.col("is_discounted").isNull()),
        ("item_total < 0", fires_on_null(F.col("item_total") < 0)),
        ("invalid sale_date", F.col("sale_date").isNull()),
    ])


def stg_stock(src: DataFrame) -> DataFrame:
    """Stock rows: country title-cased, quantity as integer; zero stock is valid."""
    t = src.select(
        clean_text("country", "title").alias("country"),
        F.col("product_id").try_cast("bigint").alias("product_id"),
        to_integer("stock_quantity").alias("stock_quantity"),
        *_carry(src),
    )
    return _finish(t, "stg_stock", [
        ("missing country", F.col("country").isNull()),
        ("invalid product_id", F.col("product_id").isNull()),
        ("stock_quantity < 0", fires_on_null(F.col("stock_quantity") < 0)),
    ])


def stg_campaigns(src: DataFrame) -> DataFrame:
    """Campaign calendar: the discount value is split by its discount type."""
    number = to_number(F.regexp_replace(F.col("discount_value").cast("string"), "%", ""))
    dtype = clean_text("discount_type", "title")
    t = src.select(
        F.col("campaign_id").try_cast("bigint").alias("campaign_id"),
        clean_text("campaign_name").alias("campaign_name"),
        to_date_iso("start_date").alias("start_date"),
        to_date_iso("end_date").alias("end_date"),
        clean_text("channel").alias("channel"),
        dtype.alias("discount_type"),
        clean_text("discount_value").alias("discount_value_raw"),
        F.when(dtype == "Percentage", (number / F.lit(100)).try_cast("decimal(9,4)")).alias("discount_percent_value"),
        F.when(dtype == "Fixed", number.try_cast("decimal(12,2)")).alias("discount_amount_value"),
        number.alias("_discount_number"),
        *_carry(src),
    )
    return _finish(t, "stg_campaigns", [
        ("invalid campaign_id", F.col("campaign_id").isNull()),
        ("missing campaign_name", F.col("campaign_name").isNull()),
        ("invalid start_date", F.col("start_date").isNull()),
        ("invalid end_date", F.col("end_date").isNull()),
        ("start_date > end_date", skips_null(F.col("start_date") > F.col("end_date"))),
        ("invalid discount_type", ~F.coalesce(F.col("discount_type").isin("Percentage", "Fixed"), F.lit(False))),
        ("invalid discount_value", F.col("_discount_number").isNull()),
    ])


def stg_channels(src: DataFrame) -> DataFrame:
    """Sales channel list: names and descriptions trimmed, case kept."""
    t = src.select(
        clean_text("channel").alias("channel"),
        clean_text("description").alias("description"),
        *_carry(src),
    )
    return _finish(t, "stg_channels", [("missing channel", F.col("channel").isNull())])


BUILDERS = {
    "stg_customers": stg_customers,
    "stg_products": stg_products,
    "stg_orders": stg_orders,
    "stg_order_lines": stg_order_lines,
    "stg_stock": stg_stock,
    "stg_campaigns": stg_campaigns,
    "stg_channels": stg_channels,
}
