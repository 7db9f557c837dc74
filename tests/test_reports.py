"""Reports without an exact SQL statement: approximate counts, samples, quota slots."""

from __future__ import annotations

from pyspark.sql import functions as F

from paceline.plans import jobs
from paceline.plans.insights import covered


def test_approx_distinct_keys_within_bounds(spark, sf01):
    got = {(r.account_id, r.endpoint): r.approx_keys for r in jobs.approx_distinct_keys_job(spark, sf01).collect()}
    exact = (
        jobs.responses_of(spark, sf01).groupBy("account_id", "endpoint")
        .agg(F.count_distinct("request_key").alias("n")).collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        est = got[(r.account_id, r.endpoint)]
        if r.n < 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.05 * r.n


def test_approx_backlog_within_bounds(spark, sf01):
    exact = {r.account_id: r for r in jobs.backlog_by_account_job(spark, sf01).collect()}
    got = jobs.approx_backlog_job(spark, sf01).collect()
    assert {r.account_id for r in got} == {
        a for a, r in exact.items() if r.activities_pending or r.efforts_pending
    }
    for r in got:
        for approx, true in ((r.approx_activities_pending, exact[r.account_id].activities_pending),
                             (r.approx_efforts_pending, exact[r.account_id].efforts_pending)):
            assert approx == true if true < 100 else abs(approx - true) <= 0.05 * true


def test_quota_slots_respect_windows(spark, sf01):
    slots = jobs.quota_slots_job(spark, sf01, per_window=7, per_day=20)
    worst = slots.groupBy("account_id", "day", "slot").count().agg(F.max("count")).first()[0]
    per_day = slots.groupBy("account_id", "day").count().agg(F.max("count")).first()[0]
    assert worst <= 7 and per_day <= 20
    pending = jobs.pending_efforts_job(spark, sf01).filter(~F.col("failed")).count()
    assert slots.count() == pending


def test_top_speed_only_answers_when_certain(spark, sf01):
    rows = jobs.top_speed_in_segment_job(spark, sf01).collect()
    assert len({r.activity_id for r in rows}) == len(rows)
    outside = [r for r in rows if r.top_speed_in_segment is False]
    assert outside and all(r.best_effort_id is None for r in outside)


def test_spans_cover_an_activity_only_without_gaps(spark):
    cases = [
        ([(150, 200), (100, 160)], True),
        ([(100, 150), (151, 200)], False),
        ([(101, 300)], False),
        ([(90, 199)], False),
        ([(90, 120), (95, 100), (120, 250)], True),
        ([], False),
    ]
    table = spark.createDataFrame(cases, "spans array<struct<start: bigint, end: bigint>>, want boolean")
    got = table.select("want", covered(F.col("spans"), F.lit(100).cast("bigint"), F.lit(100)).alias("got"))
    assert all(r.want == r.got for r in got.collect())
