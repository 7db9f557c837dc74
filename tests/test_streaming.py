"""Streams give the batch results, across micro-batches, replays and restarts."""

from __future__ import annotations
from pyspark.sql import functions as F

from paceline.operators.backlog import Landing
from paceline.plans import jobs, sync
from paceline.schemas import STORED_TABLES
from paceline.sources.tables import SyncTables
from paceline.streaming import quarantine
from tests.payloads import Landings, activity_doc, effort_doc, listing_element


def landings() -> Landings:
    lz = Landings()
    # a detail and an activity document landed before the listing that shows them
    lz.add("effort", 501, effort_doc(501, 5))
    lz.add("activity", 5, activity_doc(5, [501]))
    lz.listing(1, [listing_element(a) for a in (5, 6, 7)])
    lz.add("activity", 6, activity_doc(6, []))
    lz.add("activity", 7, '{"message": "Rate Limit Exceeded"}', status=429)
    lz.add("activity", 7, activity_doc(7, [701, 702]))
    lz.add("effort", 701, effort_doc(701, 7))
    lz.add("effort", 702, "<html>502</html>", status=502)
    lz.add("effort", 702, effort_doc(702, 7), response_id=100)
    lz.add("effort", 702, effort_doc(702, 7), response_id=100)  # delivered twice
    return lz


def land(spark, folder: str, lz: Landings, files: int) -> None:
    lz.frame(spark).repartitionByRange(files, "fetched_at", "response_id").write.parquet(folder)


def table_rows(spark, tables: SyncTables) -> set:
    out = set()
    for name in STORED_TABLES:
        df = tables.read(spark, name)
        eff = "effort_id" if "effort_id" in df.columns and name != "activities" else None
        for r in df.collect():
            out.add((name, r.activity_id, getattr(r, eff) if eff else None))
    return out


def test_stream_quarantine_equals_batch(spark, scratch):
    lz = landings()
    land(spark, f"{scratch}/landing", lz, files=3)
    streamed = quarantine.stream_quarantine(
        spark, f"{scratch}/landing", f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ck", max_files_per_trigger=1
    )
    batch = quarantine.response_quarantine(spark, lz.frame(spark), f"{scratch}/bc", f"{scratch}/bq")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() == clean.select("response_id").distinct().count()


def test_status_counts_count_each_response_once(spark, scratch):
    lz = landings()
    land(spark, f"{scratch}/landing", lz, files=3)
    counts = quarantine.stream_status_counts(
        spark, f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ck", max_files_per_trigger=1
    )
    want = (
        lz.frame(spark).dropDuplicates(["response_id"]).groupBy("account_id", "endpoint", "status")
        .agg(F.count(F.lit(1)).alias("responses"), F.max("fetched_at").alias("last_fetched_at"))
    )
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stream_jobs_read_a_landing_zone_of_many_files(spark, scratch):
    land(spark, f"{scratch}/many/responses.parquet", landings(), files=3)
    frame = landings().frame(spark)
    quarantined = quarantine.response_quarantine(spark, frame, f"{scratch}/clean", f"{scratch}/quarantine")
    streamed = jobs.stream_quarantine_job(spark, f"{scratch}/many")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, quarantined.collect())) != []
    counts = jobs.stream_status_counts_job(spark, f"{scratch}/many")
    assert counts.agg(F.sum("responses")).first()[0] == frame.select("response_id").distinct().count()
    batch = SyncTables.under(f"{scratch}/batch")
    sync.sync_run(spark, Landing.of(frame), batch, None)
    assert set(map(tuple, jobs.sync_stream_job(spark, f"{scratch}/many").collect())) == table_rows(spark, batch)


def test_streams_over_an_empty_landing_zone_give_no_rows(spark, scratch):
    landings().frame(spark).limit(0).write.parquet(f"{scratch}/none/responses.parquet")
    assert jobs.stream_quarantine_job(spark, f"{scratch}/none").collect() == []
    assert jobs.stream_status_counts_job(spark, f"{scratch}/none").collect() == []
