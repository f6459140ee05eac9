"""Each query against reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from restledger import schemas
from tests.oracle_cases import CASES


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def same(a, b):
    """Equal values; floating-point numbers may differ in their last digits."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = sorted((_norm(tuple(r)) for r in df.collect()), key=repr)
    res = duck(folder).execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((_norm(tuple(r)) for r in res.fetchall()), key=repr)
    assert df.columns == cols
    assert same(tuple(got), tuple(want)), (set(got) - set(want), set(want) - set(got))


@pytest.mark.parametrize("name", sorted(CASES))
def test_sample_scale(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, name):
    compare(spark, odd, name)
