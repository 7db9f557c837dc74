"""Every report with reference SQL gives the same rows as that SQL, on two folders."""

from __future__ import annotations

import datetime as dt

import pytest

from paceline.plans import jobs
from paceline.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    job = getattr(jobs, f"{name}_job")
    sql = SQL[name]
    kwargs = {"run_ts": RUN_TS} if sql.startswith("-- run_ts:") else {}
    got = job(spark, data_dir, **kwargs)
    assert_same_rows(got, duckdb_rows(data_dir, sql))
