"""Queries compared with their reference SQL on the smallest tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from vestis.plans import jobs
from vestis.plans.oracles import ORACLE_SQL
from vestis.sources.tables import SOURCE_TABLES


def norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(sf):
    c = duckdb.connect()
    for t in SOURCE_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, sf, con, name):
    df = getattr(jobs, name)(spark, sf)
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
    ref = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in ref.description]
    want = sorted((tuple(norm(v) for v in r) for r in ref.fetchall()), key=repr)
    assert df.columns == cols
    assert got == want
