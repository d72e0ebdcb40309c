"""Daily demand per category for the next four weeks, checked on the last four.

A forecast is the mean of the same weekday over the latest weeks. How many weeks
suit a category is learned from its past: every length forecasts several earlier
periods of four weeks, and the one with the smallest absolute error is taken. The
last value four weeks ago competes as well, as a length of its own. Forecasts for
the check days see no quantity of those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
# Weeks averaged; 0 repeats the last four weeks.
LENGTHS = (0, 2, 4, 8, 13, 26, 52)
# Earlier periods that a length is judged by.
TRIALS = 6
_DEFAULT_LENGTH = 8


def daily_series(mart: DataFrame) -> DataFrame:
    """Units per category and day, with 0 for days without sales.

    ``key`` stands for the category in joins, where NULL is one of its own;
    ``age`` counts the days back from the last day of the mart.
    """
    sold = mart.groupBy("category", "full_date").agg(F.coalesce(F.sum("daily_quantity"), F.lit(0)).alias("sold"))
    sold = sold.withColumn("key", F.to_json(F.struct("category")))
    span = mart.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
    days = sold.select("key", "category").distinct().crossJoin(F.broadcast(span)).select(
        "key", "category", "last", F.explode(F.sequence("first", "last")).alias("full_date"))
    return days.join(sold.drop("category"), ["key", "full_date"], "left").select(
        "key", "category", "full_date", F.date_diff("last", "full_date").alias("age"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("quantity"))


def weekday_means(series: DataFrame) -> DataFrame:
    """What each length forecasts for each ``slot`` of each ``period``.

    Period 0 follows the last day, period 1 ends on it, and so on back. A slot
    is a day's place in its period; days of equal weekday are 7 slots apart.
    """
    uses = F.array(*(F.struct(F.lit(p).alias("period"), F.lit(w).alias("weeks"))
                     for p in range(TRIALS + 2) for w in LENGTHS))
    back = F.col("age") - F.col("period") * HORIZON
    seen = series.select("key", "age", "quantity", F.explode(uses).alias("use")).select("key", "age", "quantity", "use.*")
    seen = seen.where((back >= 0) & (back < F.when(F.col("weeks") == 0, HORIZON).otherwise(F.col("weeks") * 7)))
    slot = F.lit(HORIZON - 1) - back
    slots = F.when(F.col("weeks") == 0, F.array(slot)).otherwise(
        F.transform(F.sequence(F.lit(0), F.lit(HORIZON // 7 - 1)), lambda week: F.pmod(slot, F.lit(7)) + week * 7))
    return seen.select("key", "period", "weeks", "quantity", F.explode(slots).alias("slot")).groupBy(
        "key", "period", "weeks", "slot").agg(F.avg("quantity").alias("forecast"))


def demand_forecast(mart: DataFrame) -> DataFrame:
    """Actual, baseline (four weeks earlier) and forecast units per category and day."""
    series = daily_series(mart)
    means = weekday_means(series)
    period = F.floor(F.col("age") / HORIZON).cast("int") + 1
    known = series.select("key", "quantity", period.alias("period"), (HORIZON - 1 - F.col("age") % HORIZON).alias("slot"))
    errors = means.join(known, ["key", "period", "slot"]).groupBy("key", "period", "weeks").agg(
        F.sum(F.abs(F.col("forecast") - F.col("quantity"))).alias("error"))
    judged = errors.select("key", "weeks", "error", "period", F.explode(F.array(F.lit(0), F.lit(1))).alias("target"))
    judged = judged.where(F.col("period").between(F.col("target") + 1, F.col("target") + TRIALS))
    totals = judged.groupBy("key", "target", "weeks").agg(
        F.count(F.lit(1)).alias("trials"), F.sum("error").alias("error"))
    best = totals.groupBy("key", F.col("target").alias("period")).agg(
        F.min_by("weeks", F.struct(-F.col("trials"), F.round("error", 6), "weeks")).alias("best"))
    # Both the check days and the days after them have a day of the series four weeks earlier, if it is that long.
    check = series.where(F.col("age") < HORIZON)
    later = check.select("key", "category", F.date_add("full_date", HORIZON).alias("full_date"), "age",
                         F.lit(None).cast("bigint").alias("actual_quantity"), F.lit(0).alias("period"))
    days = check.select("key", "category", "full_date", "age", F.col("quantity").alias("actual_quantity"),
                        F.lit(1).alias("period")).unionByName(later)
    days = days.withColumn("slot", HORIZON - 1 - F.col("age"))
    earlier = series.select("key", F.date_add("full_date", HORIZON).alias("full_date"),
                            F.col("quantity").alias("baseline_quantity"))
    found = (days.join(earlier, ["key", "full_date"], "left").join(best, ["key", "period"], "left")
             .withColumn("weeks", F.coalesce("best", F.lit(_DEFAULT_LENGTH)))
             .join(means, ["key", "period", "slot", "weeks"], "left"))
    return found.select("category", "full_date", "actual_quantity",
                        F.coalesce("baseline_quantity", F.lit(0)).cast("bigint").alias("baseline_quantity"),
                        F.coalesce("forecast", F.lit(0.0)).alias("forecast_quantity"))
