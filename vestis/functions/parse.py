"""Parsing of landed text into typed values, with junk becoming NULL.

Every parser works on cleaned text (see :mod:`vestis.functions.text`) and is
safe under ANSI mode: nothing raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vestis.functions.text import WHITESPACE, strip_text

# A plain decimal numeral: optional minus, digits, optional fraction.
NUMERAL = r"-?[0-9]+(?:\.[0-9]+)?"
# ISO calendar date text; there is no year 0.
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Flag spellings, compared after cleaning and lower-casing.
TRUE_TOKENS = ["1", "true", "t", "yes"]
FALSE_TOKENS = ["0", "false", "f", "no"]
# Values that profiling reads as missing, besides the empty string.
PROFILE_NA_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matched(c, pattern: str) -> Column:
    """The text without white space at its ends if all of it matches ``pattern``, else empty, which no type can read.

    One search does for trimming and checking, as staging spends most of its time on these.
    """
    return F.regexp_extract(_col(c).cast("string"), f"^[{WHITESPACE}]*({pattern})[{WHITESPACE}]*$", 1)


def _numeral(c) -> Column:
    """Cleaned text if it is a plain decimal numeral, else empty."""
    return _matched(c, NUMERAL)


def to_decimal(c, precision: int, scale: int) -> Column:
    """Plain decimal numeral as ``decimal(precision, scale)``; junk is NULL."""
    return _try_cast(_numeral(c), f"decimal({precision},{scale})")


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def to_number(c) -> Column:
    """Any plain decimal numeral, exactly, as ``decimal(38,8)``; junk is NULL."""
    return _try_cast(_numeral(c), "decimal(38,8)")


def to_money(c, precision: int = 12) -> Column:
    """Money text such as ``34.90``; ``NaN``, ``12,50`` or ``-`` give NULL."""
    return _try_cast(_numeral(c), f"decimal({precision},2)")


def to_integer(c) -> Column:
    """Integer text: a numeral with zero fraction (``2`` or ``2.0``), else NULL."""
    d = _try_cast(_numeral(c), "decimal(38,8)")
    return F.when(d == F.floor(d), _try_cast(d, "bigint"))


def to_percent(c) -> Column:
    """Percent text: every ``%`` removed, then numeral / 100 as ``decimal(9,4)``."""
    d = _try_cast(_numeral(F.translate(_col(c).cast("string"), "%", "")), "decimal(38,8)")
    return _try_cast(d / F.lit(100), "decimal(9,4)")


def to_date_iso(c) -> Column:
    """ISO ``yyyy-MM-dd`` text naming a real day; anything else is NULL."""
    return _try_cast(_matched(c, ISO_DATE), "date")


def to_flag(c) -> Column:
    """``1 true t yes`` are true, ``0 false f no`` false (any case), else NULL."""
    s = F.lower(strip_text(c))
    return F.when(s.isin(TRUE_TOKENS), F.lit(True)).when(s.isin(FALSE_TOKENS), F.lit(False))


def profile_value(c) -> Column:
    """A landed value as profiling sees it: untouched, but NA tokens are NULL."""
    v = _col(c).cast("string")
    return F.when((v == "") | v.isin(PROFILE_NA_TOKENS), F.lit(None).cast("string")).otherwise(v)


def profile_number(c, precision: int = 24, scale: int = 4) -> Column:
    """A landed value, NA tokens removed, trimmed and read as a numeral."""
    return _try_cast(_numeral(profile_value(c)), f"decimal({precision},{scale})")


def date_key(c) -> Column:
    """A date as the integer ``yyyymmdd``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
