"""Tables of the store can be replaced while earlier results still read them."""

from vestis.plans import jobs
from vestis.sources.store import read_table, write_table


def test_results_opened_before_a_replacement_stay_readable(spark):
    write_table(spark.range(3), "raw", "numbers")
    before = read_table(spark, "raw", "numbers")
    write_table(spark.range(10, 15), "raw", "numbers")
    assert sorted(r["id"] for r in before.collect()) == [0, 1, 2]
    assert read_table(spark, "raw", "numbers").count() == 5
    write_table(read_table(spark, "raw", "numbers").where("id > 12"), "raw", "numbers")
    assert sorted(r["id"] for r in read_table(spark, "raw", "numbers").collect()) == [13, 14]


def test_appends_and_new_columns(spark):
    write_table(spark.range(2), "raw", "grown", "append")
    write_table(spark.range(2, 4), "raw", "grown", "append")
    assert sorted(r["id"] for r in read_table(spark, "raw", "grown").collect()) == [0, 1, 2, 3]
    write_table(spark.range(2).selectExpr("id", "'x' AS kind"), "raw", "grown")
    assert {tuple(r) for r in read_table(spark, "raw", "grown").collect()} == {(0, "x"), (1, "x")}
    write_table(spark.range(2, 3).selectExpr("id", "'y' AS kind"), "raw", "grown", "append")
    assert read_table(spark, "raw", "grown").where("kind = 'y'").count() == 1
    spark.sql("DROP TABLE raw.grown")
    spark.sql("DROP TABLE raw.numbers")


def test_refresh_result_stays_readable_after_later_builds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    refreshed = jobs.warehouse_refresh(spark, folder)
    jobs.staging_build(spark, folder).count()
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in refreshed.collect()}
    assert len(counts) == 26 and all(n is not None for n in counts.values())
