import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vestis.plans import stats
from vestis.plans.profiling import describe, histogram


def test_describe_known_answer(spark):
    long = spark.createDataFrame([("s", float(v)) for v in [1, 2, 4, 10]], "series string, value double")
    row = describe(long, ["series"]).first()
    assert row["p25"] == pytest.approx(1.75)
    assert row["std"] == pytest.approx(4.031129, abs=1e-6)


def test_skewness_known_answer(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 4, 10])], "customer_key long, x double")
    row = stats.skewness_screen(df, ["x"]).first()
    assert row["skewness"] == pytest.approx(1.469335, abs=1e-6)
    assert row["skewed"] is False


def test_scale_population_deviation(spark):
    from vestis.plans.customers import scale_rfm
    vals = [0, 1, 4, 6]
    df = spark.createDataFrame([(i, v, 1, 1.0) for i, v in enumerate(vals)],
                               "customer_key long, recency_days int, frequency long, monetary double")
    z = sorted(r["z_recency"] for r in scale_rfm(df).collect())
    sd = np.std(vals)
    assert sd == pytest.approx(2.384848, abs=1e-6)
    assert z == pytest.approx(sorted((v - np.mean(vals)) / sd for v in vals))


def test_chi_square_yates_known_answer(spark):
    cells = [("A", True, 159), ("A", False, 924), ("B", True, 63), ("B", False, 1107)]
    t = spark.createDataFrame(cells, "channel_name string, is_discounted boolean, lines long")
    row = stats.chi_square_test(t).first()
    assert row["statistic"] == pytest.approx(53.6829, abs=1e-3)
    assert row["p_value"] == pytest.approx(2.36e-13, rel=0.01)
    assert row["degrees"] == 1 and row["yates"] is True


def test_welch_and_pearson_against_numpy(spark):
    a = [10.0, 12.0, 9.0, 14.0, 11.0]
    b = [20.0, 18.0, 25.0, 21.0]
    rows = [("channel", "Web Shop", i, v) for i, v in enumerate(a)] + [("channel", "Mobile App", 100 + i, v) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "grouping string, group_value string, sale_id long, order_value double")
    r = stats.welch_t_test(df).first()
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    assert r["t"] == pytest.approx((np.mean(a) - np.mean(b)) / math.sqrt(va + vb))
    assert r["df"] == pytest.approx((va + vb) ** 2 / (va ** 2 / 4 + vb ** 2 / 3))
    assert 0 < r["p_value"] < 0.01
    x, y = [1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 1.0, 4.0, 3.0, 5.0]
    p = stats.pearson(spark.createDataFrame(list(zip(x, y)), "x double, y double"), "x", "y").first()
    assert p["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])


def test_mann_whitney_and_kruskal(spark):
    a = [1.0, 2.0, 2.0, 5.0, 7.0]
    b = [3.0, 6.0, 8.0, 9.0, 9.0, 10.0]
    rows = [(i, 0, v) for i, v in enumerate(a)] + [(100 + i, 1, v) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "customer_key long, cluster int, monetary double")
    mw = stats.mann_whitney_test(df).first()
    allv = np.array(a + b)
    ranks = np.argsort(np.argsort(allv, kind="stable"), kind="stable") + 1.0
    import pandas as pd
    ranks = pd.Series(allv).rank().to_numpy()
    u = ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2
    assert mw["u"] == pytest.approx(u)
    kw = stats.kruskal_wallis_test(df).first()
    assert kw["degrees"] == 1 and kw["h"] > 0


def test_histogram_includes_max_and_empty_bins(spark):
    long = spark.createDataFrame([("s", float(v)) for v in [0, 1, 2, 3, 30]], "series string, value double")
    rows = histogram(long, 30).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r["count"] for r in rows) == 5
    assert rows[-1]["count"] == 1 and rows[-1]["upper"] == 30.0
    const = spark.createDataFrame([("c", 4.0), ("c", 4.0)], "series string, value double")
    b = histogram(const, 30).orderBy("bin").collect()
    assert b[0]["lower"] == 3.5 and b[-1]["upper"] == 4.5


def test_shapiro_wilk_on_normal_sample():
    rng = np.random.default_rng(1)
    w, p = stats.shapiro_wilk(rng.normal(size=50))
    assert 0.9 < w <= 1 and p > 0.05
    w2, p2 = stats.shapiro_wilk(rng.exponential(size=50) ** 3)
    assert p2 < 0.05
