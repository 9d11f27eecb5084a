"""Reports against their expected-result SQL, run by DuckDB over the same landed tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from wikistow.plans import jobs
from wikistow.plans.expected_sql import expected_sql
from wikistow.schemas import TABLES

QUERIES = sorted(expected_sql())


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    def run(folder, sql):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        return con.sql(sql).fetchall()
    return run


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_expected_sql(spark, data_dir, duck, name, scale):
    folder = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck(folder, expected_sql()[name])
    assert _rows(got) == _rows(want)
