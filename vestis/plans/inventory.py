"""Inventory reports and sales-against-stock analysis.

Stock is a snapshot: it is summed across countries within one snapshot, never
across snapshots. Sales and stock facts are aggregated separately first and
meet only on shared dimension keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.operators.dimensions import DEFAULT_AS_OF
from vestis.operators.keys import dense_index
from vestis.operators.percentiles import medians
from vestis.plans.context import Warehouse
from vestis.plans.sales import SUM, quadrant_labels, ratio


def inventory_wide(wh: Warehouse) -> DataFrame:
    """Stock rows with product attributes and country."""
    j = (wh.fact_inventory
         .join(wh.dim_product.select("product_key", "product_id", "product_name", "category", "brand", "color",
                                     "size"), "product_key", "left")
         .join(wh.dim_geography.select("geography_key", "country"), "geography_key", "left"))
    return j.select("inventory_key", "product_id", "product_name", "category", "brand", "color", "size", "country",
                    "stock_quantity", "stock_value_at_cost", "stock_value_at_catalog")


def stock_by(inv: DataFrame, key: str) -> DataFrame:
    """Total stock, mean stock per row and distinct products per ``key`` (NULL dropped)."""
    return inv.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum("stock_quantity").cast("bigint").alias("total_stock"),
        F.avg("stock_quantity").cast("double").alias("avg_stock"),
        F.count_distinct("product_id").alias("products"))


def top_stock_products(inv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most stock across countries."""
    per = inv.groupBy("product_id").agg(F.first("product_name", ignorenulls=True).alias("product_name"),
                                        F.sum("stock_quantity").cast("bigint").alias("total_stock"),
                                        F.avg("stock_quantity").cast("double").alias("avg_stock"))
    order = [F.col("total_stock").desc(), F.col("product_id").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "product_id", "product_name", "total_stock", "avg_stock")


def inventory_turnover(wh: Warehouse, inv: DataFrame) -> DataFrame:
    """Per stocked product: units sold over units in stock, with revenue and profit."""
    stock = inv.groupBy("product_id").agg(F.first("product_name", ignorenulls=True).alias("product_name"),
                                          F.first("category", ignorenulls=True).alias("category"),
                                          F.sum("stock_quantity").cast("bigint").alias("stock"))
    sold = (wh.fact_sales.groupBy("product_key").agg(F.sum("quantity").alias("sold"),
                                                     F.sum("net_amount").alias("revenue"),
                                                     F.sum("gross_profit").alias("profit"))
            .join(wh.dim_product.select("product_key", "product_id"), "product_key")
            .groupBy("product_id").agg(F.sum("sold").alias("sold"), F.sum("revenue").alias("revenue"),
                                       F.sum("profit").alias("profit")))
    j = stock.join(sold, "product_id", "left")
    out = j.select(
        "product_id", "product_name", "category", "stock",
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce("revenue", F.lit(0)).cast(SUM).alias("revenue"),
        F.coalesce("profit", F.lit(0)).cast(SUM).alias("profit"),
    ).withColumn("turnover", ratio("sold", "stock"))
    ranked = dense_index(out, "turnover_rank", [F.col("turnover").desc_nulls_last(), F.col("product_id").asc()])
    return ranked.withColumn("turnover_rank", F.col("turnover_rank").cast("int"))


def turnover_medians(turnover: DataFrame) -> DataFrame:
    """One row: median stock over all products, median turnover over non-NULL values."""
    return medians(turnover, stock_median="stock", turnover_median="turnover")


def slow_movers(turnover: DataFrame) -> DataFrame:
    """Products with stock at or above the median and turnover below the median."""
    j = turnover.crossJoin(F.broadcast(turnover_medians(turnover)))
    keep = (F.col("stock") >= F.col("stock_median")) & (F.col("turnover") < F.col("turnover_median"))
    return j.filter(keep).select("product_id", "product_name", "stock", "sold", "turnover").orderBy(
        F.col("stock").desc())


def inventory_quadrants(turnover: DataFrame) -> DataFrame:
    """Products, stock, sold, revenue and profit per stock-turnover quadrant."""
    lab = quadrant_labels(turnover, "stock", "turnover", "Stock", "Turnover")
    return lab.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("products"), F.sum("stock").cast("bigint").alias("stock"),
        F.sum("sold").cast("bigint").alias("sold"), F.sum("revenue").cast(SUM).alias("revenue"),
        F.sum("profit").cast(SUM).alias("profit"))


def stock_shortfall(wh: Warehouse, threshold: int = 10) -> DataFrame:
    """Product and country pairs whose stock minus units sold is below ``threshold``."""
    sold = (wh.fact_sales.select("product_key", "customer_key", "quantity")
            .join(wh.dim_customer.select("customer_key", "geography_key"), "customer_key")
            .groupBy("product_key", "geography_key").agg(F.sum("quantity").alias("total_sold")))
    stock = wh.fact_inventory.groupBy("product_key", "geography_key").agg(
        F.max("stock_quantity").alias("current_stock"))
    j = (sold.join(stock, ["product_key", "geography_key"])
         .join(wh.dim_product.select("product_key", "product_id", "product_name"), "product_key")
         .join(wh.dim_geography.select("geography_key", "country"), "geography_key"))
    diff = F.col("current_stock") - F.col("total_sold")
    return j.filter(diff < threshold).select(
        "product_id", "product_name", "country", F.col("total_sold").cast("bigint").alias("total_sold"),
        F.col("current_stock").cast("bigint"), diff.cast("bigint").alias("stock_diff"))


def sales_inventory_drill_across(wh: Warehouse) -> DataFrame:
    """Units sold and stock per day, product and country wherever either exists."""
    sold = (wh.fact_sales.select(F.col("sale_date_key").alias("date_key"), "product_key", "customer_key", "quantity")
            .join(wh.dim_customer.select("customer_key", "geography_key"), "customer_key")
            .groupBy("date_key", "product_key", "geography_key").agg(F.sum("quantity").alias("sold_quantity")))
    stock = (wh.fact_inventory.groupBy(F.col("snapshot_date_key").alias("date_key"), "product_key", "geography_key")
             .agg(F.max("stock_quantity").alias("stock_quantity")))
    j = (sold.join(stock, ["date_key", "product_key", "geography_key"], "full_outer")
         .join(wh.dim_date.select("date_key", "full_date"), "date_key")
         .join(wh.dim_product.select("product_key", "product_id"), "product_key")
         .join(wh.dim_geography.select("geography_key", "country"), "geography_key"))
    return j.select("full_date", "product_id", "country",
                    F.coalesce("sold_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
                    F.coalesce("stock_quantity", F.lit(0)).cast("bigint").alias("stock_quantity"))


def stock_coverage(wh: Warehouse, as_of: dt.date = DEFAULT_AS_OF, days: int = 90, threshold: int = 10) -> DataFrame:
    """Days that each product's stock in a country lasts at the sales of the ``days`` before ``as_of``."""
    recent = F.col("sale_date_key").between(F.lit(int(f"{as_of - dt.timedelta(days):%Y%m%d}")),
                                            F.lit(int(f"{as_of - dt.timedelta(1):%Y%m%d}")))
    sold = (wh.fact_sales.filter(recent).groupBy("product_key", "customer_key").agg(F.sum("quantity").alias("units"))
            .join(wh.dim_customer.select("customer_key", "geography_key"), "customer_key")
            .groupBy("product_key", "geography_key").agg(F.sum("units").alias("units_sold")))
    stock = wh.fact_inventory.groupBy("product_key", "geography_key").agg(F.max("stock_quantity").alias("stock_quantity"))
    j = (stock.join(sold, ["product_key", "geography_key"], "left")
         .join(wh.dim_product.select("product_key", "product_id"), "product_key")
         .join(wh.dim_geography.select("geography_key", "country"), "geography_key"))
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return j.select("product_id", "country", "stock_quantity", units.alias("units_sold"),
                    ratio(F.col("stock_quantity") * days, units).alias("coverage_days"),
                    (F.col("stock_quantity") < threshold).alias("is_low"))
