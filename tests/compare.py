"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("responses", "activity_ledger", "activities", "activity_efforts", "effort_details")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with the folder's tables registered as views; (columns, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck: tuple[list[str], list[tuple]]) -> None:
    cols = spark_df.columns
    duck_cols, duck_rows = duck
    assert sorted(cols) == sorted(duck_cols), (cols, duck_cols)
    order = [duck_cols.index(c) for c in cols]
    got = _sorted([tuple(_norm(v) for v in row) for row in spark_df.collect()])
    want = _sorted([tuple(_norm(row[i]) for i in order) for row in duck_rows])
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
