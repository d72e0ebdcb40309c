"""Versions of made-up customers across extracts, whole and one extract at a time."""

import datetime as dt

from vestis.plans import history

COLUMNS = "customer_id long, country string, age_range string, signup_date string, source_file string, loaded_at timestamp_ntz"


def at(day, hour=6):
    return dt.datetime(2024, 1, day, hour)


ROWS = [
    (1, "France", "16-25", "2024-01-01", "a", at(1)),
    (1, " FRANCE", "16-25", "2024-01-01", "b", at(8)),
    (1, "Spain", "16-25", "2024-01-01", "b2", at(8, 9)),
    (1, "Spain", "", "2024-01-01", "b2", at(8, 9)),
    (1, "France", "16-25", "2024-01-01", "c", at(15)),
    (2, "Italy", "16-25", "2024-01-01", "b", at(8)),
    (2, "Austria", "16-25", "2024-01-01", "b2", at(8, 9)),
    (3, "Italy", "16-25", "2024-02-30", "b", at(8)),
    (None, "Italy", "16-25", "2024-01-01", "b", at(8)),
]
FIRST, LAST = dt.date(1900, 1, 1), dt.date(9999, 12, 31)


def versions(df):
    return sorted(tuple(r)[:3] + tuple(r)[5:8] + (r["age_range"] or "",) for r in df.collect())


def test_versions_follow_the_last_extract_of_a_day(spark):
    got = versions(history.customer_history(spark.createDataFrame(ROWS, COLUMNS)))
    assert got == [
        (1, 1, "France", FIRST, dt.date(2024, 1, 7), False, "16-25"),
        (1, 2, "Spain", dt.date(2024, 1, 8), dt.date(2024, 1, 14), False, ""),
        (1, 3, "France", dt.date(2024, 1, 15), LAST, True, "16-25"),
        (2, 1, "Austria", FIRST, LAST, True, "16-25"),
    ]


def test_loads_one_by_one_give_the_same_history(spark):
    known = None
    for load in sorted({r[5] for r in ROWS}):
        rows = spark.createDataFrame([r for r in ROWS if r[5] == load], COLUMNS)
        known = history.customer_history(rows, known)
    assert versions(known) == versions(history.customer_history(spark.createDataFrame(ROWS, COLUMNS)))


def test_lines_take_the_cost_of_their_day(spark):
    product = (7, "Tee", "Shirts", "B", "Red", "M", "Male", "20")
    loads = [product + (cost, "f", at(day)) for cost, day in (("5", 1), ("8", 10))]
    versions = history.product_history(spark.createDataFrame(
        loads, "product_id long, product_name string, category string, brand string, color string, size string, "
        "gender string, catalog_price string, cost_price string, source_file string, loaded_at timestamp_ntz"))
    lines = spark.sql("""select product_id, sale_date, quantity, cast(item_total as decimal(14,2)) item_total, is_valid from values
        (7L, date'2024-01-09', 2L, 40, true), (7L, date'2024-01-10', 1L, 20, true), (7L, date'2024-01-10', 9L, 20, false),
        (8L, date'2024-01-10', 1L, 20, true) as t(product_id, sale_date, quantity, item_total, is_valid)""")
    row = history.profit_at_sale_cost(lines, versions).collect()
    assert [(r["lines"], r["quantity"], int(r["cost_at_sale"]), int(r["cost_today"]), int(r["profit_at_sale"])) for r in row] == [
        (2, 3, 18, 24, 42)]
