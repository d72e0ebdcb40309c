import pandas as pd
from pyspark.sql import functions as F

from vestis.operators.keys import dense_index, first_per_key, mid_ranks, running_sum


def test_dense_index_ordered_and_dense(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(7)
    out = dense_index(df, "k", [F.col("v").desc(), F.col("id")]).toPandas()
    assert sorted(out["k"]) == list(range(1, 501))
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = out.sort_values("k")[["id", "v"]].itertuples(index=False, name=None)
    assert list(got) == expect


def test_dense_index_unordered_is_dense(spark):
    df = spark.range(0, 1234).repartition(5)
    keys = [r[0] for r in dense_index(df, "k").select("k").collect()]
    assert sorted(keys) == list(range(1, 1235))


def test_running_sum_matches_brute_force(spark):
    rows = [(i, (i % 13) - 4) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(3)
    out = running_sum(df, "v", "c", ["id"], partitions=4).toPandas().sort_values("id")
    assert list(out["c"]) == list(pd.Series([v for _, v in rows]).cumsum())


def test_mid_ranks_match_pandas(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 1.0, 3.0, 7.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    out = mid_ranks(df, "v", "r").toPandas().sort_values("id")
    assert list(out["r"]) == list(pd.Series(vals).rank(method="average"))


def test_first_per_key_keeps_earliest(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", 2), (2, "c", 9), (1, "z", 3)], "k long, v string, pos long")
    out = {r["k"]: r["v"] for r in first_per_key(df, ["k"], "pos").collect()}
    assert out == {1: "a", 2: "c"}


def test_numbers_stay_with_their_rows_and_nothing_stays_in_memory(spark):
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    shuffled = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), F.rand().alias("x")).repartition(6, "g")
    numbered = dense_index(shuffled, "k")
    assert numbered.collect() == numbered.collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == held


def test_numbering_replaces_a_column_and_takes_an_empty_table(spark):
    df = spark.createDataFrame([(5, "b"), (5, "a")], "k long, v string")
    assert [tuple(r) for r in dense_index(df, "k", ["v"]).orderBy("k").collect()] == [("a", 1), ("b", 2)]
    assert dense_index(df.where("false"), "k", ["v"]).count() == 0
    assert running_sum(df.where("false"), "k", "total", ["v"]).count() == 0


def test_running_sum_passes_over_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, 4), (3, None), (4, 5)], "id long, v long")
    assert [r["c"] for r in running_sum(df, "v", "c", ["id"], partitions=3).orderBy("id").collect()] == [0, 4, 4, 9]
