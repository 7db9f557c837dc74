"""Skew-safe numbering, ranks, budgets and quota slots against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paceline.operators.ranking import number_within, rank_desc, take_smallest, take_within_budget
from paceline.operators.sets import missing_keys, union_aligned


@pytest.fixture()
def skewed(spark):
    rnd = random.Random(7)
    # one hot group holds a third of the rows; a NULL group too
    rows = [(rnd.choice([1, 1, 1, 2, 3, None]), rnd.randrange(10_000)) for _ in range(3_000)]
    return spark.createDataFrame(rows, "g bigint, k bigint")


def test_number_within_matches_row_number(spark, skewed):
    mine = number_within(skewed, ["g"], [F.col("k")], out="r", partitions=7)
    brute = skewed.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
    got = sorted((r.g is None, r.g, r.k, r.r) for r in mine.collect())
    want = sorted((r.g is None, r.g, r.k, r.r) for r in brute.collect())
    # ties in k may swap positions; compare the multiset of (group, key) per position
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]
    per = {}
    for _, g, k, r in got:
        per.setdefault(g, []).append(r)
    assert all(sorted(v) == list(range(len(v))) for v in per.values())


def test_result_does_not_depend_on_partitioning(spark, skewed):
    a = number_within(skewed.repartition(3), ["g"], [F.col("k")], "r", partitions=5)
    b = number_within(skewed.repartition(11), ["g"], [F.col("k")], "r", partitions=9)
    key = lambda rows: sorted((r.g is None, r.g, r.r, r.k) for r in rows)
    assert key(a.collect()) == key(b.collect())


def test_rank_desc_matches_rank(spark, skewed):
    mine = rank_desc(skewed.select("k"), "k")
    brute = skewed.select("k").withColumn("rank", F.rank().over(Window.orderBy(F.col("k").desc())))
    assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, brute.collect()))


def test_take_smallest(spark, skewed):
    distinct = skewed.select("g", "k").distinct()
    top = take_smallest(distinct, "k", 5, by=["g"], rank="rank").collect()
    by = {}
    for r in distinct.collect():
        by.setdefault(r.g, []).append(r.k)
    assert sorted((r.g is None, r.g, r.k) for r in top) == sorted(
        (g is None, g, k) for g, ks in by.items() for k in sorted(ks)[:5]
    )
    assert take_smallest(distinct, "k", 0).count() == 0
    assert take_smallest(distinct, "k", None).count() == distinct.count()
    with pytest.raises(ValueError):
        take_smallest(distinct, "k", -1)


@pytest.mark.parametrize("by", [["g"], []])
@pytest.mark.parametrize("n", [1_001, None])
def test_large_budgets_are_numbered_without_a_window_per_group(spark, by, n):
    rows = spark.range(3_000).selectExpr("if(id % 3 = 0, null, 1) AS g", "id AS k")
    taken = take_smallest(rows, "k", n, by=by, rank="rank")
    window = Window.partitionBy(*by).orderBy("k")
    brute = rows.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= (n or 3_000))
    assert sorted(map(str, taken.collect())) == sorted(map(str, brute.collect()))
    assert "row_number" not in taken._jdf.queryExecution().executedPlan().toString()


def test_take_within_budget(spark):
    df = spark.createDataFrame([(g, k) for g in (1, 2, None) for k in range(10)], "g bigint, k bigint")
    budgets = spark.createDataFrame([(1, 2), (None, 0)], "g bigint, b bigint")
    got = take_within_budget(df, "k", ["g"], budgets, "b", cap=4).collect()
    counts = {}
    for r in got:
        counts[r.g] = counts.get(r.g, 0) + 1
    assert counts == {1: 2, 2: 4}


def test_missing_keys_null_matches_null(spark):
    first = spark.createDataFrame([(1,), (None,)], "k bigint")
    second = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    assert sorted(r.k for r in missing_keys(first, second, "k").collect()) == [2, 2]
    empty = spark.createDataFrame([], "k bigint")
    assert missing_keys(empty, second, "k").count() == 4


def test_union_aligned_casts_and_fills(spark):
    left = spark.createDataFrame([("31000000000005212309", 3100000000000521230, 9)], "effort_key string, effort_id bigint, activity_id bigint")
    right = spark.createDataFrame([("77", 77)], "activity_id string, effort_key bigint")
    rows = union_aligned(left, right).collect()
    assert union_aligned(left, right).dtypes == left.dtypes
    assert ("77", None, 77) in [tuple(r) for r in rows]


def test_ranks_are_exact_when_boundaries_are_sampled(spark):
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "1")
    try:
        ranks = rank_desc(spark.range(200_000).withColumnRenamed("id", "k"), "k").selectExpr("k + rank AS total")
        assert ranks.agg(F.min("total"), F.max("total"), F.count("*")).first()[:] == (200_000, 200_000, 200_000)
    finally:
        spark.conf.unset(setting)
