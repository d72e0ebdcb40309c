import numpy as np
import pytest
from pyspark.sql import functions as F

from vestis.operators.percentiles import medians, percentiles

SHARES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_percentiles_match_numpy(spark):
    random = np.random.default_rng(5)
    groups = {"ties": random.integers(0, 9, 1000).astype(float), "spread": random.normal(size=777), "one": np.array([4.5])}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("ties", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "name string, v double").repartition(5)
    found = {r["name"]: r["percentiles"] for r in percentiles(df, ["name"], "v", SHARES).collect()}
    assert found.keys() == groups.keys()
    for name, values in groups.items():
        assert found[name] == pytest.approx(np.percentile(values, [100 * s for s in SHARES]))


def test_medians_of_columns(spark):
    df = spark.createDataFrame([(1, None), (2, None), (10, None), (11, None)], "a long, b double")
    assert tuple(medians(df, x="a", y="b").first()) == (6.0, None)
    assert tuple(medians(df.where(F.lit(False)), x="a").first()) == (None,)
