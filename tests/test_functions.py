from pyspark.sql import functions as F

from vestis.functions.parse import to_date_iso, to_flag, to_integer, to_money, to_percent
from vestis.functions.text import clean_text


def col_values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("x")).collect()]


def test_clean_and_title_case(spark):
    vals = [" france \t", "t-shirts", "maren & co", " NAÏVE crêpe ", "", "   ", None]
    assert col_values(spark, vals, lambda c: clean_text(c, "title")) == [
        "France", "T-Shirts", "Maren & Co", "Naïve Crêpe", None, None, None]
    assert col_values(spark, ["xl", " m "], lambda c: clean_text(c, "upper")) == ["XL", "M"]


def test_integers(spark):
    vals = ["3.0", "x", "", "2", " 5 ", "1.5", "two", "-1", None]
    assert col_values(spark, vals, to_integer) == [3, None, None, 2, 5, None, None, -1, None]


def test_money(spark):
    from decimal import Decimal
    vals = ["34.90", "34.9", "NaN", "12,50", "-", "0.00", "-3.5", "1e3", None]
    assert col_values(spark, vals, to_money) == [Decimal("34.90"), Decimal("34.90"), None, None, None,
                                                 Decimal("0.00"), Decimal("-3.50"), None, None]


def test_flags(spark):
    vals = ["YES", "f", "y", "1", "0", "True", "no", "", "n", None]
    assert col_values(spark, vals, to_flag) == [True, False, None, True, False, True, False, None, None, None]


def test_percent(spark):
    from decimal import Decimal
    vals = ["10.00%", "10", "n/a", "%", "", "30.00%"]
    assert col_values(spark, vals, to_percent) == [Decimal("0.1000"), Decimal("0.1000"), None, None, None,
                                                   Decimal("0.3000")]


def test_dates(spark):
    import datetime as dt
    vals = ["2025-02-28", " 2024-06-15 ", "2024-02-30", "31/12/2024", "20240615", "n/a", "", "2025-2-3"]
    assert col_values(spark, vals, to_date_iso) == [dt.date(2025, 2, 28), dt.date(2024, 6, 15), None, None, None,
                                                    None, None, None]
