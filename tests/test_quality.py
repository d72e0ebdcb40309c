from vestis.functions.checks import Check, evaluate
from vestis.plans import quality
from pyspark.sql import functions as F


def keys(df):
    return sorted(-1 if r[0] is None else r[0] for r in df.collect())


def test_orphans_null_rules(spark):
    child = spark.createDataFrame([(1,), (None,), (None,), (5,)], "k long")
    without_null = spark.createDataFrame([(1,), (2,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert keys(quality.orphans(child, "k", without_null, "k")) == [-1, -1, 5]
    assert keys(quality.orphans(child, "k", with_null, "k")) == [5]


def test_evaluate_counts_and_samples(spark):
    rows = [(i, f"v{i % 7}") for i in range(100)]
    df = spark.createDataFrame(rows, "x int, s string")
    out = evaluate(df, [Check("l", "t", "big", F.col("x") >= 10, F.col("s")),
                        Check("l", "t", "none", F.col("x") < 0, F.col("s"), "Info"),
                        Check("l", "t", "nulls", F.col("s").isNull(), None)]).orderBy("seq").collect()
    assert [r["issue_count"] for r in out] == [90, 0, 0]
    assert out[0]["sample_values"] == "v0, v1, v2, v3, v4" and out[0]["status"] == "WARN"
    assert out[1]["status"] == "PASS" and out[1]["sample_values"] == ""
