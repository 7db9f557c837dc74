"""Deliberate resets and repeated runs: first loads, refreshes, draining the backlog."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.stamps import audit_stamp
from paceline.operators.backlog import (
    Landing,
    effort_accounts,
    failed_keys,
    pending_activity_ids,
    pending_effort_ids,
)
from paceline.operators.flatten import activity_extract, detail_columns
from paceline.operators.ranking import take_smallest
from paceline.plans.sync import DETAIL_COLUMNS, AccountRunOutcome, RunOutcome, sync_run, sync_run_by_account
from paceline.schemas import (
    ACTIVITIES,
    DETAILS,
    DETAILS_LABEL,
    EFFORTS,
    LEDGER,
    LEDGER_LABEL,
    STORED_TABLES,
    TABLE_SCHEMAS,
)
from paceline.session import run_timestamp, scratch_path
from paceline.sources.tables import SyncTables, overwrite_replace, read_or_bootstrap, stage

Outcome = TypeVar("Outcome", RunOutcome, AccountRunOutcome)


def backfill_activities(
    spark: SparkSession,
    responses: DataFrame,
    tables: SyncTables,
    n: int = 10,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """First load: reset the ledger to the ``n`` smallest listed ids, then fill ``activities``.

    ``activities`` is created from the same ``n`` listed rows when it does not
    exist yet; afterwards every ledger id it lacks is appended. Returns the
    whole ``activities`` table. Repeating the call adds nothing.
    """
    run_ts = run_timestamp(run_ts)
    listed = activity_extract(responses, run_ts)
    first = stage(spark, take_smallest(listed, "activity_id", n), "backfill-sample")
    ids = audit_stamp(first.select("activity_id"), LEDGER_LABEL, run_ts)
    overwrite_replace(spark, ids, tables.ledger, tables.fmt)
    acts = read_or_bootstrap(spark, tables.activities, first, tables.fmt)
    ledger = tables.read(spark, LEDGER)
    missing = (
        first.join(ledger.select("activity_id"), "activity_id", "left_semi")
        .join(acts.select("activity_id"), "activity_id", "left_anti")
    )
    missing = stage(spark, missing, "backfill-missing")
    if missing.count():
        tables.append(ACTIVITIES, missing)
    return tables.read(spark, ACTIVITIES)


def rebuild_details(
    spark: SparkSession,
    landing: Landing,
    tables: SyncTables,
    n: int = 15,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Replace ``effort_details`` with the details of the ``n`` smallest stored effort ids.

    NULL effort ids are dropped before the take. Ids without a valid landing
    give no row. The new rows are staged before the table they are computed
    from is replaced.
    """
    run_ts = run_timestamp(run_ts)
    ids = tables.read(spark, EFFORTS).select("effort_id").filter(F.col("effort_id").isNotNull()).distinct()
    taken = take_smallest(ids, "effort_id", n)
    docs = landing.effort_docs.filter(F.col("has_valid")).select(
        "request_key", F.col("doc.payload").alias("payload")
    )
    rows = taken.join(docs, taken["effort_id"] == docs["request_key"]).select(*detail_columns())
    rows = audit_stamp(rows, DETAILS_LABEL, run_ts).select(
        *[F.col(c).cast(TABLE_SCHEMAS[DETAILS][c].dataType) for c in DETAIL_COLUMNS]
    )
    return overwrite_replace(spark, rows, tables.details, tables.fmt)


def _run_times(run_ts: dt.datetime | None):
    base = run_timestamp(run_ts)
    k = 0
    while True:
        yield base + dt.timedelta(seconds=k)
        k += 1


def entangled_accounts(landing: Landing, efforts: DataFrame) -> DataFrame:
    """Accounts whose pending keys the run of another account may change.

    These own an activity that another activity's document names, an effort that
    belongs to several activities, or one that another effort's document names.
    """
    named = landing.activity_docs.select("request_key", F.explode("doc.payload").alias("e")).select(
        "request_key", F.col("e.id").alias("effort_id"), F.col("e.activity.id").alias("activity_id")
    )
    pairs = named.select("effort_id", "activity_id").unionByName(efforts.select("effort_id", "activity_id"))
    several = pairs.groupBy("effort_id").agg(F.min("activity_id").alias("a"), F.max("activity_id").alias("b"))
    misnamed = landing.effort_docs.filter("doc.payload.effort_id <> request_key").select("doc.payload.effort_id")
    shared = several.filter("a <> b").select("effort_id").unionByName(misnamed)
    activities = pairs.join(shared, "effort_id", "left_semi").select("activity_id").unionByName(
        named.filter("activity_id <> request_key").select("activity_id")
    )
    return activities.distinct().join(landing.accounts(), "activity_id", "left").select("account_id").distinct()


def of_accounts(keys: DataFrame, owners: DataFrame, key: str, accounts: DataFrame) -> DataFrame:
    """The keys that belong to some accounts; those without an owner belong to the NULL account."""
    owned = keys.join(owners.select(key, "account_id"), key, "left").alias("owned")
    same = F.col("owned.account_id").eqNullSafe(F.col("some.account_id"))
    return owned.join(accounts.alias("some"), same, "left_semi").select(key)


def open_work(
    spark: SparkSession, landing: Landing, tables: SyncTables, accounts: DataFrame | None = None
) -> tuple[Landing, SyncTables]:
    """The part of the summaries and tables that runs can still use once every listed activity is stored.

    Kept are the activities that wait for their efforts, with their documents,
    and every stored row and document of an effort that waits for its details or
    that one of these documents lists. A run over this copy takes the same keys
    and adds the same rows as one over everything. With ``accounts``, only what
    waits for these accounts is kept.
    """
    ledger, efforts, details = (tables.read(spark, name) for name in (LEDGER, EFFORTS, DETAILS))
    waiting = pending_activity_ids(ledger, efforts).join(
        failed_keys(landing.activity_docs, "activity_id"), "activity_id", "left_anti"
    )
    if accounts is not None:
        waiting = of_accounts(waiting, landing.accounts(), "activity_id", accounts)
    activities = stage(spark, waiting, "open-activities")
    keys = activities.select(F.col("activity_id").alias("request_key"))
    documents = stage(spark, landing.activity_docs.join(keys, "request_key", "left_semi"), "open-activity-docs")
    listed = documents.select(F.explode("doc.payload").alias("e")).select(
        F.col("e.id").alias("effort_id"), F.col("e.activity.id").alias("activity_id")
    )
    undetailed = pending_effort_ids(efforts, details).join(
        failed_keys(landing.effort_docs, "effort_id"), "effort_id", "left_anti"
    )
    if accounts is not None:
        undetailed = of_accounts(undetailed, effort_accounts(efforts, landing.accounts()), "effort_id", accounts)
    ids = undetailed.unionByName(listed.select("effort_id").filter("effort_id IS NOT NULL")).distinct()
    ids = stage(spark, ids, "open-efforts")

    work = SyncTables.under(scratch_path(spark, "open-work"), tables.fmt)
    work.append(LEDGER, ledger.join(activities, "activity_id", "left_semi"))
    work.append(DETAILS, details.join(ids, "effort_id", "left_semi"))
    # Rows without an effort id can only meet listed efforts that have none either.
    nameless = listed.filter("effort_id IS NULL").select("activity_id")
    placeholders = efforts.filter("effort_id IS NULL").join(nameless, "activity_id", "left_semi")
    work.append(EFFORTS, efforts.join(ids, "effort_id", "left_semi").unionByName(placeholders))

    owned = [activities, listed.select("activity_id"), work.read(spark, EFFORTS).select("activity_id")]
    accounts = landing.accounts().join(reduce(DataFrame.unionByName, owned), "activity_id", "left_semi")
    keys = ids.select(F.col("effort_id").alias("request_key"))
    effort_docs = landing.effort_docs.join(keys, "request_key", "left_semi")
    return replace(
        landing,
        listed=stage(spark, accounts, "open-accounts"),
        activity_docs=documents,
        effort_docs=stage(spark, effort_docs, "open-effort-docs"),
    ), work


def runs_until_idle(
    spark: SparkSession,
    responses: DataFrame,
    tables: SyncTables,
    run: Callable[..., Outcome],
    budget: int | None,
    run_ts: dt.datetime | None,
) -> Iterator[Outcome]:
    """Repeat a scheduled run until one writes nothing; the outcome of every run before.

    The landing zone does not change between runs, so its per-key summaries are
    staged once. What is done already is left out of later runs: they work on a
    copy of the open work, made anew whenever the number of runs has doubled, and
    their rows are added to ``tables`` as well. An account that a run wrote nothing
    for takes the same keys in vain ever after, unless another account's run may
    change them, and is left out too.
    """
    landing = Landing.of(responses).materialise(spark)
    work, synced, copy_after, entangled = tables, False, 1, None
    for n, ts in enumerate(_run_times(run_ts), 1):
        outcome = run(spark, landing, work, budget, ts, activities_synced=synced)
        if work is not tables:
            for name, added in ((EFFORTS, outcome.efforts), (DETAILS, outcome.details)):
                if added.rows_written:
                    tables.append(name, added.rows)
        if outcome.rows_written == 0:
            return
        yield outcome
        # Once a run's activities stage adds nothing, no later run's will.
        synced = outcome.activities.rows_written == 0 and outcome.activities.ledger_rows == 0
        if synced and n >= copy_after:
            accounts = None
            if isinstance(outcome, AccountRunOutcome):
                if entangled is None:
                    entangled = stage(spark, entangled_accounts(landing, work.read(spark, EFFORTS)), "entangled")
                busy = outcome.rows_by_account().select("account_id").unionByName(entangled)
                accounts = stage(spark, busy.distinct(), "busy-accounts")
            landing, work = open_work(spark, landing, work, accounts)
            copy_after = 2 * n


def sync_drain(
    spark: SparkSession,
    responses: DataFrame,
    tables: SyncTables,
    budget: int | None = 99,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Repeat the scheduled run until one writes nothing; rows added per table and runs.

    Run timestamps increase by one second per run.
    """
    added = {name: 0 for name in STORED_TABLES}
    runs = 0
    for outcome in runs_until_idle(spark, responses, tables, sync_run, budget, run_ts):
        runs += 1
        for name, n in outcome.table_rows().items():
            added[name] += n
    return spark.createDataFrame(
        [(name, added[name], runs) for name in STORED_TABLES],
        "table_name string, rows_added bigint, runs bigint",
    )


def runs_to_drain(
    spark: SparkSession,
    responses: DataFrame,
    tables: SyncTables,
    budget: int = 99,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Per account, the runs of the per-account job that wrote rows for it, and what they added.

    Runs repeat until one writes nothing for any account. Per-run, per-account
    counts stay distributed (one small aggregate per run) and are combined at
    the end.
    """
    outcomes = runs_until_idle(spark, responses, tables, sync_run_by_account, budget, run_ts)
    per_run = [outcome.rows_by_account().withColumn("run", F.lit(run)) for run, outcome in enumerate(outcomes)]
    schema = "account_id bigint, table_name string, rows bigint, run int"
    rows = reduce(DataFrame.unionByName, per_run) if per_run else spark.createDataFrame([], schema)
    rows = stage(spark, rows, "drain-rows")
    out = rows.filter(F.col("rows") > 0).groupBy("account_id").agg(
        F.count_distinct("run").alias("runs"),
        F.coalesce(F.sum(F.when(F.col("table_name") == EFFORTS, F.col("rows"))), F.lit(0)).alias(
            "efforts_added"
        ),
        F.coalesce(F.sum(F.when(F.col("table_name") == DETAILS, F.col("rows"))), F.lit(0)).alias(
            "details_added"
        ),
    )
    return out.select(
        "account_id", "runs", F.col("efforts_added").cast("bigint"), F.col("details_added").cast("bigint")
    )


def sync_from_empty(
    spark: SparkSession,
    responses: DataFrame,
    tables: SyncTables,
    budget: int | None = 99,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """First scheduled run: missing tables read as empty and exist, typed, afterwards."""
    outcome = sync_run(spark, Landing.of(responses).materialise(spark), tables, budget, run_ts)
    tables.create_missing(spark)
    return outcome.report(spark)
