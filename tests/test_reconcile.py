"""Refreshing stored rows, growing tables, and jobs that reset a table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paceline.operators.backlog import Landing
from paceline.plans import jobs, maintenance, sync
from paceline.plans.reconcile import reconcile_tables
from paceline.schemas import ACTIVITIES, DETAILS, EFFORTS, LEDGER, AddedField
from paceline.sources.tables import SchemaConflict, SyncTables, read_or_bootstrap
from tests.payloads import Landings, activity_doc, effort_doc, listing_element

TS = [dt.datetime(2027, 1, 1, h, tzinfo=dt.timezone.utc) for h in range(6)]


def first_landings() -> Landings:
    lz = Landings().listing(1, [listing_element(a, kudos_count=a * 2) for a in (1, 2, 3)])
    for a, efforts in ((1, [11, 12]), (2, []), (3, [31])):
        lz.add("activity", a, activity_doc(a, efforts))
        for e in efforts:
            lz.add("effort", e, effort_doc(e, a))
    return lz


def changes(df):
    rows = [(r.table_name, r.activity_id, r.effort_id, r.change) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_reconcile_applies_upstream_changes_once(spark, scratch):
    tables = SyncTables.under(scratch)
    lz = first_landings()
    sync.sync_run(spark, Landing.of(lz.frame(spark)), tables, None, TS[1])
    again = spark.createDataFrame(tables.read(spark, EFFORTS).collect(), tables.read(spark, EFFORTS).schema)
    tables.append(EFFORTS, again)

    assert changes(reconcile_tables(spark, Landing.of(lz.frame(spark)), tables, TS[2])) == set()
    assert tables.read(spark, EFFORTS).count() == 4

    lz.listing(1, [listing_element(1, name="renamed"), listing_element(2), listing_element(9)])
    lz.add("activity", 1, activity_doc(1, [12, 13]))
    lz.add("activity", 2, activity_doc(2, [21]))
    lz.add("effort", 31, effort_doc(31, 3, pr=False))
    landing = Landing.of(lz.frame(spark))
    assert changes(reconcile_tables(spark, landing, tables, TS[3])) == {
        (ACTIVITIES, 1, None, "changed"), (EFFORTS, 1, 11, "removed"), (EFFORTS, 1, 13, "added"),
        (EFFORTS, 2, None, "removed"), (EFFORTS, 2, 21, "added"), (DETAILS, 3, 31, "changed"),
    }
    names = {r.activity_id: (r.activity_name, r.ingested_at.hour) for r in tables.read(spark, ACTIVITIES).collect()}
    assert names == {1: ("renamed", 3), 2: ("run", 1), 3: ("run", 1)}
    keys = {r.effort_key: r.ingested_at.hour for r in tables.read(spark, EFFORTS).collect()}
    assert keys == {"121": 1, "131": 3, "212": 3, "313": 1}
    assert changes(reconcile_tables(spark, landing, tables, TS[4])) == set()


def test_added_fields_are_stored_and_kept(spark, scratch):
    tables = SyncTables.under(scratch)
    lz = first_landings()
    sync.sync_run(spark, Landing.of(lz.frame(spark)), tables, None, TS[1])
    lz.listing(2, [listing_element(4, kudos_count=8), listing_element(5)])
    lz.add("activity", 4, '{"segment_efforts": [{"id": 41, "activity": {"id": 4}, "segment": {"id": 7}},'
                          ' {"id": 41, "activity": {"id": 4}, "segment": {"id": 6}}, {"id": 42, "activity": {"id": 4}}]}')
    lz.add("activity", 5, activity_doc(5, []))
    landing = Landing.of(lz.frame(spark), added=jobs.ADDED_FIELDS)
    sync.sync_run(spark, landing, tables, None, TS[2])
    lz.listing(3, [listing_element(6, kudos_count=1)])
    sync.sync_run(spark, Landing.of(lz.frame(spark)), tables, None, TS[3])
    kudos = {r.activity_id: r.kudos_count for r in tables.read_whole(spark, ACTIVITIES).collect()}
    assert kudos == {1: None, 2: None, 3: None, 4: 8, 5: None, 6: None}
    segments = {(r.activity_id, r.effort_id): r.segment_id for r in tables.read_whole(spark, EFFORTS).filter("activity_id > 3").collect()}
    assert segments == {(4, 41): 6, (4, 42): None, (5, None): None}

    before = tables.read(spark, LEDGER).count()
    lz.listing(4, [listing_element(7)])
    wrong = Landing.of(lz.frame(spark), added={ACTIVITIES: [AddedField("kudos_count", "string", "$.kudos_count")]})
    with pytest.raises(SchemaConflict):
        sync.sync_run(spark, wrong, tables, None, TS[4])
    assert tables.read(spark, LEDGER).count() == before


def test_efforts_of_another_activity_are_added_once(spark, scratch):
    tables = SyncTables.under(scratch)
    lz = Landings().listing(1, [listing_element(a) for a in (5, 6)])
    for a in (5, 6):
        lz.add("activity", a, activity_doc(6, [61]))
    report = {r.table_name: r.rows_added for r in maintenance.sync_drain(spark, lz.frame(spark), tables, 9, TS[1]).collect()}
    assert report[EFFORTS] == 1 == tables.read(spark, EFFORTS).count()


def test_backfill_resets_the_ledger_and_repeats_nothing(spark, scratch):
    tables = SyncTables.under(scratch)
    frame = first_landings().frame(spark)
    for _ in range(2):
        rows = maintenance.backfill_activities(spark, frame, tables, 2, TS[1]).collect()
        assert sorted(r.activity_id for r in rows) == [1, 2]
    assert sorted(r.activity_id for r in tables.read(spark, LEDGER).collect()) == [1, 2]
    assert maintenance.backfill_activities(spark, frame, tables, 3, TS[2]).count() == 3


def test_rebuild_keeps_the_smallest_detailed_efforts(spark, scratch):
    tables = SyncTables.under(scratch)
    landing = Landing.of(first_landings().frame(spark))
    sync.sync_run(spark, landing, tables, None, TS[1])
    rows = maintenance.rebuild_details(spark, landing, tables, 2, TS[2]).collect()
    assert sorted((r.effort_id, r.ingested_at.hour) for r in rows) == [(11, 2), (12, 2)]
    assert tables.read(spark, DETAILS).count() == 2


def test_runs_to_drain_by_account(spark, scratch):
    rows = maintenance.runs_to_drain(spark, first_landings().frame(spark), SyncTables.under(scratch), 2, TS[1]).collect()
    # Two activities, then one activity and one effort, then the other two efforts.
    assert [(r.account_id, r.runs, r.efforts_added, r.details_added) for r in rows] == [(1, 3, 4, 3)]


def test_a_folder_without_data_is_not_seeded(spark, scratch):
    seed = spark.range(3)
    path = f"{scratch}/empty"
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hadoop)
    with pytest.raises(Exception, match="infer"):
        read_or_bootstrap(spark, path, seed)
    assert read_or_bootstrap(spark, f"{scratch}/new", seed).agg(F.sum("id")).first()[0] == 3
