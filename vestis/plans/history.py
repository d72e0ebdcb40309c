"""Type-2 history of customers and products, and profit at the cost of the day.

Extracts of the two masters land again and again. What counts for a day is the
record of that day's latest extract. A version opens when that record differs
from the one before, so the days on which versions began are all that a later
load needs to bring a written history up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.rules import valid_rows
from vestis.operators.dimensions import EFFECTIVE_FROM, EFFECTIVE_TO
from vestis.operators.staging import stg_customers, stg_products

SUM = "decimal(24,2)"
CUSTOMER_STATE = ["country", "age_range", "signup_date"]
PRODUCT_STATE = ["product_name", "category", "brand", "color", "size", "gender", "catalog_price", "cost_price"]
# The day a version was first seen; kept in written histories, since the first version is in effect from 1900.
SEEN = "first_seen"


def _daily_states(loads: DataFrame, stage, key: str, state: list[str]) -> DataFrame:
    """One state per key and day: the latest extract's, the smallest of contradicting rows."""
    extracts = loads.select(*[c for c in loads.columns if c not in ("source_file", "loaded_at")],
                            F.col("loaded_at").alias("_pos"))
    rows = valid_rows(stage(extracts)).select(key, F.col("_pos").alias("at"), F.struct(*state).alias("state"))
    per_load = rows.filter(F.col("at").isNotNull()).groupBy(key, "at").agg(F.min("state").alias("state"))
    return per_load.groupBy(key, F.to_date("at").alias(SEEN)).agg(F.max_by("state", "at").alias("state"))


def _versions(states: DataFrame, key: str, state: list[str]) -> DataFrame:
    """Versions from states by day; a key has at most one state per day of extracts."""
    by_day = Window.partitionBy(key).orderBy(SEEN)
    changed = states.withColumns({"before": F.lag("state").over(by_day), "nth": F.row_number().over(by_day)}).filter(
        (F.col("nth") == 1) | ~F.col("state").eqNullSafe(F.col("before")))
    following = F.lead(SEEN).over(by_day)
    version = F.row_number().over(by_day)
    return changed.select(
        key, version.cast("int").alias("version"), *[F.col("state")[c].alias(c) for c in state],
        F.when(version == 1, F.lit(EFFECTIVE_FROM)).otherwise(F.col(SEEN)).alias("effective_from"),
        F.coalesce(F.date_sub(following, 1), F.lit(EFFECTIVE_TO)).alias("effective_to"),
        following.isNull().alias("is_current"), SEEN)


def _updated(history: DataFrame, states: DataFrame, key: str, state: list[str]) -> DataFrame:
    """A history with later states; only the keys among them are numbered again."""
    touched = states.select(key).distinct()
    known = history.join(touched, key, "left_semi").select(key, SEEN, F.struct(*state).alias("state"))
    kept = known.join(states.select(key, SEEN), [key, SEEN], "left_anti")
    return history.join(touched, key, "left_anti").unionByName(_versions(kept.unionByName(states), key, state))


def customer_history(loads: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Versions of each customer's country, age range and signup day.

    ``loads`` are customer extracts with their ``loaded_at``; invalid rows are
    ignored. Given an earlier result as ``history``, it is brought up to date
    with extracts loaded after it.
    """
    states = _daily_states(loads, stg_customers, "customer_id", CUSTOMER_STATE)
    if history is None:
        return _versions(states, "customer_id", CUSTOMER_STATE)
    return _updated(history, states, "customer_id", CUSTOMER_STATE)


def product_history(loads: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Versions of each product's attributes and prices; as :func:`customer_history`."""
    states = _daily_states(loads, stg_products, "product_id", PRODUCT_STATE)
    if history is None:
        return _versions(states, "product_id", PRODUCT_STATE)
    return _updated(history, states, "product_id", PRODUCT_STATE)


def profit_at_sale_cost(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly profit per category at the cost on the day of sale and at today's cost.

    Lines are summed per product and day before they meet the versions, so a
    product that sells a lot and changes often costs no more than its days.
    """
    daily = valid_rows(lines).groupBy("product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("item_total").alias("revenue"))
    today = history.filter("is_current").select("product_id", F.col("cost_price").alias("cost_now"))
    versions = history.select("product_id", "category", "cost_price", "effective_from", "effective_to")
    sold = (daily.join(versions, "product_id").filter(F.col("sale_date").between(F.col("effective_from"), F.col("effective_to")))
            .join(today, "product_id"))
    per = sold.groupBy(F.trunc("sale_date", "month").alias("month"), "category").agg(
        F.sum("lines").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("revenue").cast(SUM).alias("revenue"),
        F.sum(F.col("quantity") * F.col("cost_price")).cast(SUM).alias("cost_at_sale"),
        F.sum(F.col("quantity") * F.col("cost_now")).cast(SUM).alias("cost_today"))
    return per.withColumns({"profit_at_sale": (F.col("revenue") - F.col("cost_at_sale")).cast(SUM),
                            "profit_today": (F.col("revenue") - F.col("cost_today")).cast(SUM)})
