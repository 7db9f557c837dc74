"""Job entry points over one data folder: ``job(spark, data_dir, **params)``.

A data folder holds the landed responses and the four stored tables, one
dataset per name: ``responses``, ``activity_ledger``, ``activities``,
``activity_efforts`` and ``effort_details`` (``<name>.parquet``). Read-only
jobs read the folder in place. Jobs that write run on a working copy of the
stored tables in the shared scratch folder, so the folder they were pointed
at is left as it was, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import flatten
from paceline.operators.backlog import Landing
from paceline.operators.guard import payload_guard
from paceline.operators.sets import distinct_keys, drop_null_keys
from paceline.plans import backlog, drift, history, insights, landing_zone, maintenance, stored, sync, training
from paceline.plans.dry_run import next_effort_rows
from paceline.plans.reconcile import reconcile_tables
from paceline.schemas import (
    ACTIVITIES,
    DEFAULT_BUDGET,
    DETAILS,
    EFFORTS,
    EFFORTS_LABEL,
    LEDGER,
    QUOTA_PER_DAY,
    QUOTA_PER_WINDOW,
    STORED_TABLES,
    AddedField,
)
from paceline.session import run_timestamp, scratch_path
from paceline.sources.responses import read_responses
from paceline.sources.tables import SyncTables, table_scan
from paceline.schemas import ACTIVITIES_SCHEMA
from paceline.streaming import quarantine as quarantine_jobs
from paceline.streaming import sync_stream as stream_jobs

SUFFIX = ".parquet"
# Columns that a run can store besides the fixed ones.
ADDED_FIELDS = {
    ACTIVITIES: (AddedField("kudos_count", "bigint", "$.kudos_count"),),
    EFFORTS: (AddedField("segment_id", "bigint", "$.segment.id"),),
    DETAILS: (AddedField("effort_time", "bigint", "$.elapsed_time"),),
}
DEFAULT_BASE_URL = "https://api.example.invalid/api/v3"


def responses_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_responses(spark, f"{data_dir.rstrip('/')}/responses{SUFFIX}")


def landing_stream(data_dir: str) -> str:
    """Where streams find the landed responses, be they one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{{responses{SUFFIX}}}"


def stored_tables(data_dir: str) -> SyncTables:
    return SyncTables.under(data_dir, suffix=SUFFIX)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = stored_tables(data_dir)
    return {name: t.read(spark, name) for name in STORED_TABLES}


def working_copy(spark: SparkSession, data_dir: str, name: str) -> SyncTables:
    """A fresh copy of the folder's stored tables in the shared scratch folder."""
    target = SyncTables.under(scratch_path(spark, name))
    return stored_tables(data_dir).copy_to(spark, target)


def _landing(spark: SparkSession, data_dir: str, with_landings: bool = False) -> Landing:
    return Landing.of(responses_of(spark, data_dir), with_landings=with_landings)


# --- landing zone ------------------------------------------------------------------


def listing_scan_job(spark: SparkSession, data_dir: str, max_pages: int | None = None) -> DataFrame:
    return landing_zone.listing_scan(responses_of(spark, data_dir), max_pages)


def payload_guard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_guard(responses_of(spark, data_dir))


def keyed_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landing of every stored key: ledger activity ids and stored effort ids."""
    t = _tables(spark, data_dir)
    keys = (
        t[LEDGER].select(F.lit("activity").alias("endpoint"), F.col("activity_id").alias("request_key"))
        .unionByName(
            t[EFFORTS].filter(F.col("effort_id").isNotNull()).select(
                F.lit("effort").alias("endpoint"), F.col("effort_id").alias("request_key")
            )
        )
        .distinct()
    )
    r = responses_of(spark, data_dir).filter(F.col("endpoint").isin("activity", "effort"))
    last = r.groupBy("endpoint", "request_key").agg(
        F.max_by(F.struct("response_id", "status", "fetched_at"), F.struct("fetched_at", "response_id")).alias("l"),
        F.count_distinct("response_id").alias("landings"),
    )
    return keys.join(last, ["endpoint", "request_key"], "left").select(
        "endpoint",
        "request_key",
        F.col("l.response_id").alias("response_id"),
        F.col("l.status").alias("status"),
        F.col("l.fetched_at").alias("fetched_at"),
        F.coalesce(F.col("landings"), F.lit(0)).alias("landings"),
    )


def retry_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_zone.retry_worklist(responses_of(spark, data_dir))


def dead_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_zone.dead_keys(responses_of(spark, data_dir))


def fetch_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_zone.fetch_status_summary(responses_of(spark, data_dir))


def missing_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_zone.missing_pages(responses_of(spark, data_dir))


def body_field_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_zone.body_field_inventory(responses_of(spark, data_dir))


def approx_distinct_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_zone.approx_distinct_keys(responses_of(spark, data_dir))


def trial_sample_job(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return landing_zone.trial_sample(responses_of(spark, data_dir), fraction, seed)


# --- flattening ---------------------------------------------------------------------


def activity_ids_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return flatten.activity_ids(responses_of(spark, data_dir), run_timestamp(run_ts))


def activity_extract_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return flatten.activity_extract(responses_of(spark, data_dir), run_timestamp(run_ts))


def effort_explode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.effort_explode(responses_of(spark, data_dir))


def effort_detail_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.effort_detail_flatten(responses_of(spark, data_dir))


def placeholder_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.placeholder_rows(responses_of(spark, data_dir))


def joint_key_job(spark: SparkSession, data_dir: str, sep: str = "") -> DataFrame:
    return flatten.joint_key_rows(responses_of(spark, data_dir), sep)


# --- stored tables -------------------------------------------------------------------


def audit_stamp_job(
    spark: SparkSession, data_dir: str, label: str = EFFORTS_LABEL, run_ts: dt.datetime | None = None
) -> DataFrame:
    return stored.restamp(_tables(spark, data_dir)[EFFORTS], label, run_ts)


def dedupe_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.dedupe_rows(_tables(spark, data_dir)[EFFORTS])


def drop_null_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    efforts = _tables(spark, data_dir)[EFFORTS]
    return drop_null_keys(efforts, "effort_id").select("effort_key", "effort_id", "activity_id")


def distinct_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_keys(_tables(spark, data_dir)[EFFORTS], "effort_id")


def row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.row_counts(_tables(spark, data_dir))


def sort_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.sort_desc(_tables(spark, data_dir)[ACTIVITIES])


def head_rows_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return stored.head_rows(_tables(spark, data_dir)[ACTIVITIES], n)


def stored_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.stored_duplicates(_tables(spark, data_dir))


def referential_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return stored.referential_check(t[LEDGER], t[EFFORTS], t[DETAILS])


def ledger_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return stored.ledger_gaps(t[LEDGER], t[ACTIVITIES])


def joint_key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.joint_key_collisions(_tables(spark, data_dir)[EFFORTS])


def run_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.run_history(_tables(spark, data_dir))


def detail_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return stored.detail_coverage(t[LEDGER], t[EFFORTS], t[DETAILS])


def effort_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return stored.effort_view(t[ACTIVITIES], t[DETAILS])


def pr_on_activity_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.pr_on_activity_day(_tables(spark, data_dir)[DETAILS])


def table_scan_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The stored activities read by path with an explicit format."""
    return table_scan(spark, stored_tables(data_dir).activities, fmt, ACTIVITIES_SCHEMA)


def activity_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.activity_versions(responses_of(spark, data_dir))


# --- stored vs landed -------------------------------------------------------------------


def incomplete_efforts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.incomplete_efforts(_landing(spark, data_dir), _tables(spark, data_dir)[EFFORTS])


def stale_placeholders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.stale_placeholders(_landing(spark, data_dir), _tables(spark, data_dir)[EFFORTS])


def upstream_changes_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return drift.upstream_changes(
        responses_of(spark, data_dir), _tables(spark, data_dir)[ACTIVITIES], run_timestamp(run_ts)
    )


def keep_keys_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return drift.keep_listed_in_ledger(
        responses_of(spark, data_dir), _tables(spark, data_dir)[LEDGER], run_timestamp(run_ts)
    )


def missing_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.unstored_effort_rows(responses_of(spark, data_dir), _tables(spark, data_dir)[EFFORTS])


# --- backlog ------------------------------------------------------------------------------


def pending_activities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.pending_activities(_landing(spark, data_dir, True), t[LEDGER], t[EFFORTS])


def pending_efforts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.pending_efforts(_landing(spark, data_dir, True), t[EFFORTS], t[DETAILS])


def backlog_by_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.backlog_by_account(
        _landing(spark, data_dir), t[LEDGER], t[ACTIVITIES], t[EFFORTS], t[DETAILS]
    )


def approx_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.approx_backlog(_landing(spark, data_dir), t[LEDGER], t[EFFORTS], t[DETAILS])


def budget_take_job(spark: SparkSession, data_dir: str, n: int | None = DEFAULT_BUDGET) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.budget_take(_landing(spark, data_dir), t[LEDGER], t[EFFORTS], n)


def budget_carry_job(spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.budget_carry(_landing(spark, data_dir), t[LEDGER], t[EFFORTS], t[DETAILS], budget)


def quota_slots_job(
    spark: SparkSession, data_dir: str, per_window: int = QUOTA_PER_WINDOW, per_day: int = QUOTA_PER_DAY
) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.quota_slots(_landing(spark, data_dir), t[EFFORTS], t[DETAILS], per_window, per_day)


def request_urls_job(spark: SparkSession, data_dir: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    t = _tables(spark, data_dir)
    return backlog.request_urls(_landing(spark, data_dir), t[LEDGER], t[EFFORTS], t[DETAILS], base)


def next_effort_rows_job(
    spark: SparkSession,
    data_dir: str,
    budget: int | None = DEFAULT_BUDGET,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Dry run: the activity_efforts rows the next scheduled run would append."""
    t = _tables(spark, data_dir)
    return next_effort_rows(
        _landing(spark, data_dir), t[LEDGER], t[EFFORTS], budget, run_timestamp(run_ts)
    )


# --- jobs that write -----------------------------------------------------------------------


def sync_activities_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append new listed activities (and ledger ids) to a working copy; the rows appended."""
    tables = working_copy(spark, data_dir, "sync-activities")
    out = sync.sync_activities(spark, _landing(spark, data_dir), tables, run_timestamp(run_ts))
    return out.rows


def sync_efforts_job(
    spark: SparkSession, data_dir: str, budget: int | None = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "sync-efforts")
    out = sync.sync_efforts(spark, _landing(spark, data_dir), tables, budget, run_timestamp(run_ts))
    return out.rows


def sync_details_job(
    spark: SparkSession, data_dir: str, budget: int | None = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "sync-details")
    out = sync.sync_details(spark, _landing(spark, data_dir), tables, budget, run_timestamp(run_ts))
    return out.rows


def sync_run_job(
    spark: SparkSession, data_dir: str, budget: int | None = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "sync-run")
    landing = _landing(spark, data_dir).materialise(spark)
    return sync.sync_run(spark, landing, tables, budget, run_ts).report(spark)


def sync_run_by_account_job(
    spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "sync-run-by-account")
    landing = _landing(spark, data_dir).materialise(spark)
    return sync.sync_run_by_account(spark, landing, tables, budget, run_ts).report()


def sync_from_empty_job(
    spark: SparkSession, data_dir: str, budget: int | None = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    """First run into a folder where none of the four tables exists yet."""
    tables = SyncTables.under(scratch_path(spark, "sync-from-empty"))
    return maintenance.sync_from_empty(spark, responses_of(spark, data_dir), tables, budget, run_ts)


def sync_drain_job(
    spark: SparkSession, data_dir: str, budget: int | None = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "sync-drain")
    return maintenance.sync_drain(spark, responses_of(spark, data_dir), tables, budget, run_ts)


def runs_to_drain_job(
    spark: SparkSession, data_dir: str, budget: int = DEFAULT_BUDGET, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "runs-to-drain")
    return maintenance.runs_to_drain(spark, responses_of(spark, data_dir), tables, budget, run_ts)


def backfill_activities_job(
    spark: SparkSession, data_dir: str, n: int = 10, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "backfill")
    return maintenance.backfill_activities(spark, responses_of(spark, data_dir), tables, n, run_ts)


def rebuild_details_job(
    spark: SparkSession, data_dir: str, n: int = 15, run_ts: dt.datetime | None = None
) -> DataFrame:
    tables = working_copy(spark, data_dir, "rebuild-details")
    return maintenance.rebuild_details(spark, _landing(spark, data_dir), tables, n, run_ts)


def reconcile_tables_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Refresh a working copy of the stored tables; the differences it removed."""
    tables = working_copy(spark, data_dir, "reconcile")
    return reconcile_tables(spark, _landing(spark, data_dir), tables, run_ts)


def sync_added_fields_job(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """An unbudgeted run that stores one more column per table; every row the tables then hold."""
    tables = working_copy(spark, data_dir, "sync-added-fields")
    landing = Landing.of(responses_of(spark, data_dir), added=ADDED_FIELDS).materialise(spark)
    sync.sync_run(spark, landing, tables, None, run_ts)
    parts = []
    for name, (field,) in ADDED_FIELDS.items():
        effort = F.lit(None).cast("bigint") if name == ACTIVITIES else F.col("effort_id")
        parts.append(tables.read_whole(spark, name).select(
            F.lit(name).alias("table_name"), "activity_id", effort.alias("effort_id"), "ingested_at",
            F.col(field.name).alias("added_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


def response_quarantine_job(spark: SparkSession, data_dir: str, mode: str = "quarantine") -> DataFrame:
    out = scratch_path(spark, "quarantine")
    return quarantine_jobs.response_quarantine(
        spark, responses_of(spark, data_dir), f"{out}/clean", f"{out}/quarantine", mode
    )


# --- streams ---------------------------------------------------------------------------------


def stream_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the folder's landed responses as a stream."""
    out = scratch_path(spark, "stream-quarantine")
    return quarantine_jobs.stream_quarantine(
        spark, landing_stream(data_dir), f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint"
    )


def stream_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "stream-status-counts")
    return quarantine_jobs.stream_status_counts(
        spark, landing_stream(data_dir), f"{out}/counts", f"{out}/checkpoint"
    )


def sync_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a working copy of the tables synced from the folder's landed responses as a stream."""
    tables = working_copy(spark, data_dir, "sync-stream")
    state = scratch_path(spark, "sync-stream-state")
    stream_jobs.run_sync_stream(spark, landing_stream(data_dir), tables, state)
    return stream_jobs.rows_added(spark, tables, state)


def sync_stream_incremental_job(spark: SparkSession, data_dir: str, files_per_batch: int = 8) -> DataFrame:
    """The same stream in small batches, each of which reads only its own files and the state of their keys."""
    tables = working_copy(spark, data_dir, "sync-increments")
    state = scratch_path(spark, "sync-increments-state")
    stream_jobs.run_sync_stream(
        spark, landing_stream(data_dir), tables, state, max_files_per_trigger=files_per_batch
    )
    return stream_jobs.rows_added(spark, tables, state)


def top_speed_in_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_speed_in_segment(responses_of(spark, data_dir), _tables(spark, data_dir)[DETAILS])


# --- athletes ----------------------------------------------------------------------


def effort_pace_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.effort_pace_trend(responses_of(spark, data_dir))


def segment_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.segment_leaderboard(responses_of(spark, data_dir))


def training_weeks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_weeks(responses_of(spark, data_dir))
