"""Rebuilding after new rows land, the churn gates, and numeric edge cases."""

import os
import shutil

from pyspark.sql import functions as F

from vestis.plans import jobs, pipeline, profiling, stats


def test_second_build_sees_rows_that_landed_since(spark, data_dir, tmp_dir):
    folder = os.path.join(tmp_dir, "landing")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), folder)
    count = lambda: {r["table_name"]: r["total_rows"] for r in jobs.staging_build(spark, folder).collect()}["stg_customers"]
    before = count()
    path = os.path.join(folder, "store_customers.parquet")
    spark.read.parquet(path).limit(7).withColumn("customer_id", F.col("customer_id") + 10**9).write.parquet(f"{tmp_dir}/new")
    spark.read.parquet(path, f"{tmp_dir}/new").coalesce(1).write.parquet(f"{tmp_dir}/all")
    part = next(f for f in os.listdir(f"{tmp_dir}/all") if f.endswith(".parquet"))
    os.chmod(folder, 0o755)
    os.replace(f"{tmp_dir}/all/{part}", path)
    assert count() == before + 7


def test_no_churn_model_where_a_gate_fails(spark, data_dir, monkeypatch):
    monkeypatch.setattr(pipeline, "churn_gate", lambda *_: False)
    folder = os.path.join(data_dir, "sf0.001", "")
    for job in (jobs.churn_model, jobs.churn_classification_report, jobs.churn_roc_auc, jobs.churn_cross_validation, jobs.churn_coefficients):
        assert job(spark, folder).count() == 0


def test_values_on_a_bin_edge_fall_into_the_bin_that_starts_there(spark):
    values = spark.range(47).select(F.lit("s").alias("series"), F.col("id").cast("double").alias("value"))
    for r in profiling.histogram(values).collect():
        inside = [v for v in range(47) if r["lower"] <= v and (v < r["upper"] or r["bin"] == 30)]
        assert r["count"] == len(inside)


def test_chi_square_of_billions_of_lines(spark):
    cells = [("a", True, 4_000_000_000), ("a", False, 5_000_000_000), ("b", True, 5_000_000_000), ("b", False, 6_000_000_000)]
    table = spark.createDataFrame(cells, "channel_name string, is_discounted boolean, lines long")
    assert stats.chi_square_test(table).first()["statistic"] > 1e6
