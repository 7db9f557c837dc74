"""The scheduled sync: stages, budgets, restarts and repeated runs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from paceline.operators.backlog import Landing
from paceline.plans import maintenance, sync
from paceline.plans.dry_run import next_effort_rows
from paceline.schemas import ACTIVITIES, DETAILS, EFFORTS, LEDGER, TABLE_SCHEMAS
from paceline.sources.tables import SyncTables
from tests.payloads import Landings, activity_doc, effort_doc, listing_element

TS = [dt.datetime(2027, 1, 1, h, tzinfo=dt.timezone.utc) for h in range(6)]
EFFORTS_OF = {101: [9001], 102: [9002, 9003, 9003], 103: [], 104: [9004]}


def three_run_landings() -> Landings:
    lz = Landings()
    lz.listing(1, [listing_element(a) for a in (101, 102, 103, 104)])
    for a, effs in EFFORTS_OF.items():
        lz.add("activity", a, activity_doc(a, effs))
        for e in set(effs):
            lz.add("effort", e, effort_doc(e, a))
    return lz


def seed_tables(spark, root: str) -> SyncTables:
    """Stored state: activity 101 synced with its one effort, no details."""
    tables = SyncTables.under(root)
    stamp = dt.datetime(2026, 12, 1)
    spark.createDataFrame([(101, "activity_ids", stamp)], TABLE_SCHEMAS[LEDGER]).write.parquet(tables.ledger)
    spark.createDataFrame(
        [(101, None, "run", 1.0, 1, 1, "Run", 1.0, "activity_information", stamp)], TABLE_SCHEMAS[ACTIVITIES]
    ).write.parquet(tables.activities)
    spark.createDataFrame(
        [("9001101", 9001, 101, "segment_efforts_ids", stamp)], TABLE_SCHEMAS[EFFORTS]
    ).write.parquet(tables.efforts)
    return tables


def counts(spark, tables: SyncTables) -> dict[str, int]:
    return {n: tables.read(spark, n).count() for n in (LEDGER, ACTIVITIES, EFFORTS, DETAILS)}


def test_three_runs_with_budget_four(spark, scratch):
    tables = seed_tables(spark, scratch)
    landing = Landing.of(three_run_landings().frame(spark))

    r1 = sync.sync_run(spark, landing, tables, budget=4, run_ts=TS[1])
    assert (r1.activities.keys_taken, r1.efforts.keys_taken, r1.details.keys_taken) == (3, 3, 1)
    keys = {r.effort_key for r in tables.read(spark, EFFORTS).collect()}
    assert keys == {"9001101", "9002102", "9003102", "103", "9004104"}
    assert [r.effort_id for r in tables.read(spark, DETAILS).collect()] == [9001]

    r2 = sync.sync_run(spark, landing, tables, budget=4, run_ts=TS[2])
    assert (r2.activities.rows_written, r2.efforts.keys_taken) == (0, 0)
    assert r2.details.rows_written == 3

    r3 = sync.sync_run(spark, landing, tables, budget=4, run_ts=TS[3])
    assert r3.rows_written == 0
    assert counts(spark, tables) == {LEDGER: 4, ACTIVITIES: 4, EFFORTS: 5, DETAILS: 4}
    stamps = {r.ingested_at for r in tables.read(spark, EFFORTS).filter(F.col("activity_id") != 101).collect()}
    assert stamps == {dt.datetime(2027, 1, 1, 1)}


def test_one_run_stamps_every_table_alike(spark, scratch):
    tables = SyncTables.under(scratch)
    sync.sync_run(spark, Landing.of(three_run_landings().frame(spark)), tables, None, TS[1])
    for name in (LEDGER, ACTIVITIES, EFFORTS, DETAILS):
        assert {r.ingested_at for r in tables.read(spark, name).collect()} == {dt.datetime(2027, 1, 1, 1)}


def test_first_run_creates_typed_tables(spark, scratch):
    tables = SyncTables.under(scratch)
    lz = Landings().listing(1, [])
    report = maintenance.sync_from_empty(spark, lz.frame(spark), tables, 99, TS[1])
    assert {r.stage: r.rows_written for r in report.collect()} == {"activities": 0, "efforts": 0, "details": 0}
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.read.parquet(tables.path(name))
        assert df.count() == 0
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schema.fields]


def test_restart_between_the_two_writes_stores_each_id_once(spark, scratch):
    tables = seed_tables(spark, scratch)
    landing = Landing.of(three_run_landings().frame(spark))
    sync.sync_activities(spark, landing, tables, TS[1], write_ledger=False)
    assert counts(spark, tables)[LEDGER] == 1
    sync.sync_run(spark, landing, tables, 99, TS[2])
    acts = tables.read(spark, ACTIVITIES).groupBy("activity_id").count()
    led = tables.read(spark, LEDGER).groupBy("activity_id").count()
    assert acts.filter("count > 1").count() == 0 and led.filter("count > 1").count() == 0
    assert acts.count() == 4 and led.count() == 4


def test_repeated_listing_and_upstream_rename(spark, scratch):
    tables = seed_tables(spark, scratch)
    lz = three_run_landings()
    lz.listing(2, [listing_element(102, name="again")])
    lz.listing(1, [listing_element(101, name="renamed upstream")])
    landing = Landing.of(lz.frame(spark))
    out = sync.sync_activities(spark, landing, tables, TS[1])
    assert out.rows_written == 3
    assert tables.read(spark, ACTIVITIES).filter("activity_id = 101").first().activity_name == "run"
    assert tables.read(spark, ACTIVITIES).filter("activity_id = 102").count() == 1


def test_error_never_becomes_a_placeholder_and_failures_do_not_starve(spark, scratch):
    tables = SyncTables.under(scratch)
    lz = Landings()
    lz.listing(1, [listing_element(a) for a in (1, 2, 3)])
    lz.add("activity", 1, '{"message": "Record Not Found"}', status=404)      # permanent
    lz.add("activity", 2, '{"message": "Rate Limit Exceeded"}', status=429)   # transient
    lz.add("activity", 3, activity_doc(3, []))
    landing = Landing.of(lz.frame(spark))
    run = sync.sync_run(spark, landing, tables, budget=1, run_ts=TS[1])
    # 1 failed permanently and is skipped; 2 is taken, yields nothing, and stays pending
    assert run.efforts.keys_taken == 1 and run.efforts.rows_written == 0
    assert tables.read(spark, EFFORTS).count() == 0
    run = sync.sync_run(spark, landing, tables, budget=2, run_ts=TS[2])
    assert [(r.effort_id, r.activity_id) for r in tables.read(spark, EFFORTS).collect()] == [(None, 3)]


def test_null_effort_ids_are_dropped_before_the_take(spark, scratch):
    tables = SyncTables.under(scratch)
    spark.createDataFrame(
        [("5", None, 5, "segment_efforts_ids", dt.datetime(2026, 1, 1)),
         ("75", 7, 5, "segment_efforts_ids", dt.datetime(2026, 1, 1))],
        TABLE_SCHEMAS[EFFORTS],
    ).write.parquet(tables.efforts)
    lz = Landings().add("effort", 7, effort_doc(7, 5))
    out = sync.sync_details(spark, Landing.of(lz.frame(spark)), tables, 1, TS[1])
    assert out.keys_taken == 1 and out.rows_written == 1


def test_effort_stage_has_priority(spark, scratch):
    tables = SyncTables.under(scratch)
    lz = Landings()
    ids = list(range(1, 101))
    lz.listing(1, [listing_element(a) for a in ids])
    for a in ids:
        lz.add("activity", a, activity_doc(a, [10_000 + a]))
        lz.add("effort", 10_000 + a, effort_doc(10_000 + a, a))
    run = sync.sync_run(spark, Landing.of(lz.frame(spark)), tables, 99, TS[1])
    assert run.efforts.keys_taken == 99 and run.details.keys_taken == 0


def test_drain_converges_to_the_unbudgeted_result(spark, scratch):
    lz = three_run_landings()
    a = SyncTables.under(scratch + "/a")
    b = SyncTables.under(scratch + "/b")
    report = {r.table_name: (r.rows_added, r.runs) for r in
              maintenance.sync_drain(spark, lz.frame(spark), a, 2, TS[1]).collect()}
    assert report[EFFORTS][0] == 5 and report[DETAILS][0] == 4
    sync.sync_run(spark, Landing.of(lz.frame(spark)), b, None, TS[1])
    for name in (LEDGER, ACTIVITIES, EFFORTS, DETAILS):
        assert counts(spark, a)[name] == counts(spark, b)[name]
    again = maintenance.sync_drain(spark, lz.frame(spark), a, 2, TS[4]).collect()
    assert all(r.rows_added == 0 and r.runs == 0 for r in again)


def test_dry_run_writes_nothing(spark, scratch):
    tables = seed_tables(spark, scratch)
    landing = Landing.of(three_run_landings().frame(spark))
    rows = next_effort_rows(landing, tables.read(spark, LEDGER), tables.read(spark, EFFORTS), 4, TS[1])
    assert rows.count() == 4
    assert counts(spark, tables) == {LEDGER: 1, ACTIVITIES: 1, EFFORTS: 1, DETAILS: 0}


def test_negative_budget_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        sync.sync_run(spark, Landing.of(three_run_landings().frame(spark)), SyncTables.under(scratch), -1)


def test_per_account_budgets_are_independent(spark, scratch):
    lz = Landings()
    for acct, ids in ((1, range(1, 6)), (2, range(11, 13))):
        lz.listing(1, [listing_element(a) for a in ids], account=acct)
        for a in ids:
            lz.add("activity", a, activity_doc(a, [1000 + a]), account=acct)
            lz.add("effort", 1000 + a, effort_doc(1000 + a, a), account=acct)
    tables = SyncTables.under(scratch)
    out = sync.sync_run_by_account(spark, Landing.of(lz.frame(spark)), tables, 3, TS[1])
    rep = {(r.account_id, r.stage): (r.keys_taken, r.rows_written) for r in out.report().collect()}
    assert rep[(1, "efforts")] == (3, 3) and rep[(2, "efforts")] == (2, 2)
    assert rep[(2, "details")] == (1, 1) and (1, "details") not in rep


def tangled_landings() -> Landings:
    """Three accounts: one with much to do, one that stalls early and one whose activity another's document names."""
    lz = Landings()
    accounts = {1: range(101, 105), 2: range(201, 205), 3: range(301, 304)}
    for account, ids in accounts.items():
        lz.listing(1, [listing_element(a) for a in ids], account=account)
    for a in accounts[1]:
        efforts = [{"id": 10 * a, "activity": {"id": a}}]
        if a == 104:
            efforts.append({"id": 3011, "activity": {"id": 301}})
        lz.add("activity", a, json.dumps({"id": a, "name": "run", "segment_efforts": efforts}))
        lz.add("effort", 10 * a, effort_doc(10 * a, a))
    # 201, 202, 301 and 302 were never landed and hold their accounts' budgets.
    for a in (203, 204, 303):
        lz.add("activity", a, activity_doc(a, [10 * a]), account=a // 100)
    return lz.add("effort", 3011, effort_doc(3011, 301), account=3)


def test_repeated_runs_leave_out_stalled_accounts(spark, scratch):
    responses = tangled_landings().frame(spark)
    plain, drained = SyncTables.under(f"{scratch}/plain"), SyncTables.under(f"{scratch}/drained")
    expected = []
    while not expected or expected[-1]:
        outcome = sync.sync_run_by_account(spark, Landing.of(responses), plain, 2, TS[1] + dt.timedelta(seconds=len(expected)))
        expected.append(sorted(map(tuple, outcome.rows_by_account().collect())))

    outcomes = list(maintenance.runs_until_idle(spark, responses, drained, sync.sync_run_by_account, 2, TS[1]))
    assert [sorted(map(tuple, o.rows_by_account().collect())) for o in outcomes] == expected[:-1]
    for name in (LEDGER, ACTIVITIES, EFFORTS, DETAILS):
        columns = ["activity_id", "ingested_at", *(["effort_id"] if name in (EFFORTS, DETAILS) else [])]
        rows = [sorted(map(str, t.read(spark, name).select(*columns).collect())) for t in (plain, drained)]
        assert rows[0] == rows[1]
    # Account 2 wrote nothing in the second run, so its two keys are not taken any more.
    assert {r.account_id for r in outcomes[-1].efforts.batch.collect()} <= {1, 3}
    # Account 3 goes on after another account's document stored efforts of its activity.
    assert [3 in {account for account, *_ in run} for run in expected[:3]] == [True, False, True]
