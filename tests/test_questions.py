"""Every question with reference SQL, run on a loaded deployment and compared
with DuckDB over the same publisher tables.

The odd tables carry NULL keys, repeated rows and repeated keys, so they
exercise the NULL-safe merge, the survivor choice and the gold collapse.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tripflow import jobs
from tripflow.plans.reference_sql import reference_sql

SQL = reference_sql()


def _views(folder):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _views(folder)


def test_every_reference_sql_names_a_job():
    assert SQL
    assert all(hasattr(jobs, name) for name in SQL)


@pytest.mark.parametrize("name", sorted(SQL))
def test_question_matches_sql(spark, tables, name):
    folder, con = tables
    got = getattr(jobs, name)(spark, folder)
    want = con.execute(SQL[name])
    assert got.columns == [d[0] for d in want.description]
    assert _rows(got.collect()) == _rows(want.fetchall())
