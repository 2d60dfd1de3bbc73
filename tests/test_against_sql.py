"""Every job with a SQL statement of its result, run against DuckDB on the
smallest tables."""

import collections
import datetime
import math
import os

import duckdb
import pytest

from thermoflow.plans import batch, oracles, streams

TABLES = ["sensor_feed", "text_lines", "temperature_store", "hash_store", "sensor_topic", "group_offsets"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_tables, t)}.parquet'")
    return con


JOBS = [(module, name) for name in sorted(oracles.ORACLE_SQL) for module in (batch, streams) if hasattr(module, name)]


@pytest.mark.parametrize("module, name", JOBS, ids=[f"{m.__name__.split('.')[-1]}-{n}" for m, n in JOBS])
def test_job_matches_sql(spark, duck, small_tables, module, name):
    """Jobs that exist in a bounded and a streaming form are run in both."""
    df = getattr(module, name)(spark, small_tables)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck.execute(oracles.ORACLE_SQL[name])
    assert df.columns == [d[0] for d in rel.description]
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == expected
