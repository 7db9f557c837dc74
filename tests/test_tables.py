"""Stored-table I/O: typed reads, checked appends, staged overwrites, bootstrap."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paceline.schemas import ACTIVITIES_SCHEMA, LEDGER_SCHEMA
from paceline.sources.tables import (
    SchemaConflict,
    append_evolve,
    overwrite_replace,
    passing_tables,
    read_or_bootstrap,
    read_table,
    stage,
    table_scan,
)


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "activity_id bigint")


def test_missing_path_reads_empty_and_typed(spark, scratch):
    df = read_table(spark, f"{scratch}/nothing", schema=ACTIVITIES_SCHEMA)
    assert df.count() == 0 and df.schema == ACTIVITIES_SCHEMA
    assert table_scan(spark, f"{scratch}/nothing", schema=LEDGER_SCHEMA).schema == LEDGER_SCHEMA


def test_append_with_new_column_and_refused_conflict(spark, scratch):
    path = f"{scratch}/t"
    append_evolve(spark, ids(spark, 2, 4), path)
    append_evolve(spark, spark.createDataFrame([(1, 7), (3, None)], "activity_id bigint, kudos bigint"), path)
    with pytest.raises(SchemaConflict):
        append_evolve(spark, spark.createDataFrame([("5",)], "activity_id string"), path)
    got = {r.activity_id: r.kudos for r in table_scan(spark, path).collect()}
    assert got == {1: 7, 2: None, 3: None, 4: None}


def test_overwrite_from_itself_keeps_its_input(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(i, f"n{i}", 1.0) for i in range(10)], "activity_id bigint, name string, d double").write.parquet(path)
    own = spark.read.parquet(path)
    out = overwrite_replace(spark, own.filter(F.col("activity_id") % 2 == 0).select("activity_id", "name"), path)
    assert out.columns == ["activity_id", "name"]
    assert sorted(r.activity_id for r in out.collect()) == [0, 2, 4, 6, 8]


def test_bootstrap_writes_seed_only_when_missing(spark, scratch):
    path = f"{scratch}/t"
    first = read_or_bootstrap(spark, path, ids(spark, 1, 2))
    second = read_or_bootstrap(spark, path, ids(spark, 3, 4, 5))
    assert sorted(r.activity_id for r in first.collect()) == [1, 2]
    assert sorted(r.activity_id for r in second.collect()) == [1, 2]


def test_corrupt_table_raises_and_writes_nothing(spark, scratch):
    path = f"{scratch}/corrupt"
    os.makedirs(path)
    # deliberately corrupted file, made up for the test
    with open(f"{path}/part-0000.parquet", "wb") as fh:
        fh.write(b"this is not parquet")
    with pytest.raises(Exception):
        read_or_bootstrap(spark, path, ids(spark, 1)).collect()
    assert os.listdir(path) == ["part-0000.parquet"]


def test_format_is_explicit_whatever_the_session_default(spark, scratch):
    path = f"{scratch}/t"
    ids(spark, 1).write.parquet(path)
    old = spark.conf.get("spark.sql.sources.default")
    spark.conf.set("spark.sql.sources.default", "json")
    try:
        assert table_scan(spark, path, "parquet").count() == 1
        with pytest.raises(AnalysisException):
            spark.read.load(path).collect()
    finally:
        spark.conf.set("spark.sql.sources.default", old)


def test_passing_tables_leave_only_what_was_kept(spark):
    folder = lambda df: os.path.dirname(df.inputFiles()[0].removeprefix("file://"))
    outside = stage(spark, ids(spark, 1), "outside")
    with passing_tables(spark) as keep:
        first = stage(spark, ids(spark, 1, 2), "first")
        with passing_tables(spark) as keep_inner:
            second = keep_inner(stage(spark, first, "inner"), "second")
        removed = [folder(first), folder(second)]
        assert all(map(os.path.exists, removed))
        kept = keep(first.union(second), "kept")
    assert not any(map(os.path.exists, removed))
    assert kept.count() == 4 and outside.count() == 1
