"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the landed source tables, registered as views under their
own names, and recomputes a query independently of the Spark code. The
statements live as ``.sql`` files beside this module, one per query.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


# Shared prefix recomputing staging and the star schema; queries marked with
# this first line end it with their own SELECT.
_PREFIX_MARK = "-- over star_schema"
_PREFIX_FILE = "star_schema.sql"


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def _load() -> dict[str, str]:
    prefix = _read(_PREFIX_FILE)
    out = {}
    for f in sorted(os.listdir(_SQL_DIR)):
        if f.endswith(".sql") and f != _PREFIX_FILE:
            text = _read(f)
            out[f[:-4]] = prefix + "\n" + text if text.startswith(_PREFIX_MARK) else text
    return out


ORACLE_SQL: dict[str, str] = _load()
