"""Jobs compared with their reference SQL, run by DuckDB over the same tables.

Both results are compared as multisets of rows after normalising values:
decimals and floats to fixed text, dates and timestamps to ISO text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from salesvault.plans import extract_jobs, vault_jobs
from salesvault.plans.reference_sql import reference_queries

TABLES = ("extract_batches", "sale_extract", "extract_lines")
JOBS = {**{n: getattr(extract_jobs, n) for n in dir(extract_jobs)}, **{n: getattr(vault_jobs, n) for n in dir(vault_jobs)}}


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return f"{float(v):.6f}" if isinstance(v, float) else str(v.normalize() if v == v.to_integral() else v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def canon(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(base: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, tables, name):
    df = JOBS[name](spark, tables)
    got = canon(df.collect())
    want = canon(duck(tables, reference_queries()[name], df.columns))
    assert sum(got.values()) == sum(want.values())
    assert got == want
