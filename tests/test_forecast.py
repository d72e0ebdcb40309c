import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vestis.plans.forecast import demand_forecast

LAST = dt.date(2025, 3, 31)


def made_up_mart(spark, days=420, check_factor=1):
    """Demand with a weekly pattern and noise; one category has no name, one sells on Mondays only."""
    noise = random.Random(5)
    rows = []
    for age in range(days):
        day = LAST - dt.timedelta(days=age)
        factor = check_factor if age < 28 else 1
        rows.append(("Shoes", day, factor * (20 + 10 * (day.weekday() >= 5) + noise.randrange(12))))
        rows.append((None, day, factor * (5 + noise.randrange(6))))
        if day.weekday() == 0:
            rows.append(("Hats", day, factor * 7))
    return spark.createDataFrame(rows, "category string, full_date date, daily_quantity long")


def test_forecasts_beat_the_last_value_and_do_not_see_the_check_days(spark):
    rows = {(r["category"], r["full_date"]): r for r in demand_forecast(made_up_mart(spark)).collect()}
    days = [LAST + dt.timedelta(days=d) for d in range(-27, 29)]
    assert rows.keys() == {(c, d) for c in ("Shoes", "Hats", None) for d in days}
    check = [r for r in rows.values() if r["full_date"] <= LAST]
    error = lambda name: sum(abs(r[name] - r["actual_quantity"]) for r in check)
    assert error("forecast_quantity") < 0.9 * error("baseline_quantity")
    for (category, day), r in rows.items():
        assert (r["actual_quantity"] is None) == (day > LAST) and r["forecast_quantity"] >= 0
        if category == "Hats":
            assert r["forecast_quantity"] == (7 if day.weekday() == 0 else 0)
        if day > LAST:
            assert r["baseline_quantity"] == rows[category, day - dt.timedelta(days=28)]["actual_quantity"]
    changed = demand_forecast(made_up_mart(spark, check_factor=9)).where(F.col("full_date") <= F.lit(LAST)).collect()
    assert all(r["forecast_quantity"] == rows[r["category"], r["full_date"]]["forecast_quantity"] for r in changed)


@pytest.mark.parametrize("days", [0, 1, 40])
def test_short_histories_have_a_forecast_for_every_day(spark, days):
    rows = demand_forecast(made_up_mart(spark, days)).where("category is null").collect()
    assert len(rows) == min(days, 28) * 2
    assert all(r["forecast_quantity"] >= 0 and r["baseline_quantity"] >= 0 for r in rows)
