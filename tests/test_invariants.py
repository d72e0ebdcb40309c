import os

import pytest
from pyspark.sql import functions as F

from vestis.plans import profiling
from vestis.plans.context import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.of(spark, os.path.join(data_dir, "sf0.001"))


def test_approx_quantiles_rank_error(wh):
    approx = {(r["series"], r["year_month"]): r for r in profiling.approx_measure_quantiles(wh).collect()}
    values = {}
    for r in wh.fact_order.select("sale_date_key", "total_amount").collect():
        if r[1] is not None:
            key = ("total_amount", f"{r[0] // 10000:04d}-{r[0] // 100 % 100:02d}")
            values.setdefault(key, []).append(float(r[1]))
    assert values
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[key]
        assert row["n"] == n
        assert row["mean"] == pytest.approx(sum(vals) / n)
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(v < row[col] for v in vals)
            hi = sum(v <= row[col] for v in vals)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
