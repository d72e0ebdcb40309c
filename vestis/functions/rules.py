"""Row validation: a validity flag and the fired rule messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def fires_on_null(condition: Column) -> Column:
    """A rule that fires when ``condition`` is true or cannot be decided."""
    return F.coalesce(condition, F.lit(True))


def skips_null(condition: Column) -> Column:
    """A rule that fires only when ``condition`` is decidably true."""
    return F.coalesce(condition, F.lit(False))


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``is_valid`` and ``validation_errors``.

    ``rules`` are ``(message, fires)`` pairs whose ``fires`` column is never
    NULL. ``validation_errors`` joins the fired messages with ``'; '`` in rule
    order and is ``''`` when nothing fires; every row is kept.
    """
    fired = [F.when(cond, F.lit(msg)) for msg, cond in rules]
    any_fired = F.lit(False)
    for _, cond in rules:
        any_fired = any_fired | cond
    return df.withColumns({
        "is_valid": ~any_fired,
        "validation_errors": F.concat_ws("; ", *fired),
    })


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``is_valid`` is true."""
    return df.filter(F.col("is_valid"))
