"""The scheduled sync: activities, then efforts, then details, on one request budget.

Each stage is one lazy plan (scan, anti join, top-k, lookup join, flatten,
stamp) whose result is staged in the shared scratch folder before it is
appended: the staged copy is a snapshot, so counting it after the append
still sees the batch, and the target is written by a single job. Only counts
return to the driver.

Stage rules:

* activities - every validly listed id (latest listing version) absent from
  ``activities`` is appended there, and every listed id absent from the
  ledger is appended to the ledger; the two targets are checked separately,
  so a run stopped between the writes is repaired by the next one.
* efforts - ledger ids with no ``activity_efforts`` row, minus permanently
  failed ids, smallest first up to the budget; each taken id with a valid
  document gives its distinct (effort, activity) pairs or one placeholder. A
  document may list efforts of other activities; a pair that is stored already,
  or that two documents list, is not added again.
  Taken ids without a valid document give no rows, stay pending and still
  count against the budget.
* details - stored non-NULL effort ids without details, minus permanently
  failed ids, smallest first up to what the effort stage left of the budget.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions.keys import joint_key
from paceline.functions.stamps import audit_stamp
from paceline.operators.backlog import (
    Landing,
    effort_accounts,
    failed_keys,
    pending_activity_ids,
    pending_effort_ids,
    valid_documents,
)
from paceline.operators.flatten import activity_columns, detail_columns, with_placeholder
from paceline.operators.ranking import take_smallest, take_within_budget
from paceline.schemas import (
    ACTIVITIES,
    ACTIVITIES_LABEL,
    DETAILS,
    DETAILS_LABEL,
    EFFORTS,
    EFFORTS_LABEL,
    LEDGER,
    LEDGER_LABEL,
)
from paceline.session import run_timestamp
from paceline.sources.tables import SyncTables, stage

ACTIVITY_COLUMNS = [
    "activity_id", "start_date", "activity_name", "distance", "moving_time",
    "elapsed_time", "sport_type", "total_elevation_gain", "ingest_file_name", "ingested_at",
]
EFFORT_COLUMNS = ["effort_key", "effort_id", "activity_id", "ingest_file_name", "ingested_at"]
DETAIL_COLUMNS = [
    "effort_id", "segment_name", "activity_id", "activity_name", "activity_type",
    "segment_elevation_high", "segment_elevation_low", "segment_distance",
    "activity_max_speed", "activity_avg_speed", "activity_start_date",
    "segment_pr_date", "segment_pr_time", "ingest_file_name", "ingested_at",
]


@dataclass
class StageOutcome:
    """What one stage did: the staged batch and its counts."""

    stage: str
    batch: DataFrame  # staged snapshot, one row per taken key and produced row
    rows: DataFrame  # the rows appended (stamped, in table column order)
    keys_taken: int
    rows_written: int
    ledger_rows: int = 0


def _counts(batch: DataFrame, *flags) -> tuple[int, ...]:
    """Rows of a staged batch having each flag, in one pass."""
    row = batch.agg(*[F.coalesce(F.sum(f.cast("bigint")), F.lit(0)) for f in flags]).first()
    return tuple(int(v) for v in row)


def _taken_and_rows(batch: DataFrame) -> tuple[int, int]:
    """Distinct taken keys and produced rows of a staged batch, in one pass."""
    row = batch.agg(
        F.count_distinct("taken_id"), F.coalesce(F.sum(F.col("has_row").cast("bigint")), F.lit(0))
    ).first()
    return int(row[0]), int(row[1])


def _check_budget(budget: int | None) -> None:
    if budget is not None and budget < 0:
        raise ValueError(f"budget must be None or non-negative, got {budget}")


# --- stage 1: activities ------------------------------------------------------


def plan_new_activities(
    landing: Landing, ledger: DataFrame, activities: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Listed ids missing from either target, flagged per target.

    One row per listed id absent from ``activities`` or from the ledger, with
    the activity columns, ``account_id`` and booleans ``to_activities`` and
    ``to_ledger``. Both targets are probed in one plan so the listing is
    parsed once.
    """
    stored = activities.select("activity_id").distinct().withColumn("_in_acts", F.lit(True))
    led = ledger.select("activity_id").distinct().withColumn("_in_led", F.lit(True))
    more = [F.col(f"el.{name}").alias(name) for name in landing.added_names(ACTIVITIES)]
    listed = landing.listed.select(*activity_columns(), *more, "account_id")
    flagged = (
        listed.join(stored, "activity_id", "left")
        .join(led, "activity_id", "left")
        .withColumn("to_activities", F.col("_in_acts").isNull())
        .withColumn("to_ledger", F.col("_in_led").isNull())
        .filter(F.col("to_activities") | F.col("to_ledger"))
        .drop("_in_acts", "_in_led")
    )
    return audit_stamp(flagged, ACTIVITIES_LABEL, run_ts)


def sync_activities(
    spark: SparkSession,
    landing: Landing,
    tables: SyncTables,
    run_ts: dt.datetime,
    write_ledger: bool = True,
) -> StageOutcome:
    """Append new listed activities to ``activities`` and their ids to the ledger.

    ``write_ledger=False`` stops after the activities write (the state a run
    interrupted between the two writes leaves behind).
    """
    plan = plan_new_activities(
        landing, tables.read(spark, LEDGER), tables.read(spark, ACTIVITIES), run_ts
    )
    batch = stage(spark, plan, "new-activities")
    rows = batch.filter(F.col("to_activities")).select(*ACTIVITY_COLUMNS, *landing.added_names(ACTIVITIES))
    ids = audit_stamp(
        batch.filter(F.col("to_ledger")).select("activity_id"), LEDGER_LABEL, run_ts
    )
    n_rows, n_ids = _counts(batch, F.col("to_activities"), F.col("to_ledger"))
    if n_rows:
        tables.append(ACTIVITIES, rows)
    if write_ledger and n_ids:
        tables.append(LEDGER, ids)
    return StageOutcome(
        "activities", batch, rows, n_rows, n_rows, n_ids if write_ledger else 0
    )


def no_activities(landing: Landing) -> StageOutcome:
    """The outcome of an activities stage that has nothing to add."""
    no = F.lit(False)
    empty = landing.accounts().limit(0).withColumns({"to_activities": no, "to_ledger": no})
    return StageOutcome("activities", empty, empty, 0, 0, 0)


# --- stage 2: efforts ---------------------------------------------------------


def plan_effort_batch(
    landing: Landing,
    ledger: DataFrame,
    efforts: DataFrame,
    budget: int | None,
    run_ts: dt.datetime,
    by_account: bool = False,
) -> DataFrame:
    """Taken activity ids and the effort rows they yield.

    One row per produced (effort, activity) pair or placeholder, plus one row
    with ``has_row`` false for each taken id that yields nothing. Columns:
    taken_id, account_id, has_row, and the stamped activity_efforts columns.
    """
    pending = pending_activity_ids(ledger, efforts).join(
        failed_keys(landing.activity_docs, "activity_id"), "activity_id", "left_anti"
    )
    if by_account:
        pending = pending.join(landing.accounts(), "activity_id", "left")
        taken = take_smallest(pending, "activity_id", budget, by=["account_id"])
    else:
        taken = take_smallest(pending, "activity_id", budget)
        taken = taken.join(landing.accounts(), "activity_id", "left")
    joined = with_placeholder(
        taken.join(valid_documents(landing.activity_docs, "activity_id"), "activity_id", "left")
        .withColumnRenamed("activity_id", "taken_id")
        .withColumn("request_key", F.col("taken_id"))
    )
    exploded = joined.select(
        "taken_id",
        "account_id",
        F.col("payload").isNotNull().alias("_has_doc"),
        F.explode_outer(F.array_distinct("payload")).alias("e"),
    )
    more = landing.added_names(EFFORTS)
    rows = exploded.select(
        "taken_id",
        "account_id",
        (F.col("_has_doc") & F.col("e").isNotNull()).alias("listed"),
        joint_key(F.col("e.id"), F.col("e.activity.id")).alias("effort_key"),
        F.col("e.id").alias("effort_id"),
        F.col("e.activity.id").alias("activity_id"),
        *[F.col(f"e.{name}").alias(name) for name in more],
    ).alias("rows")
    # A taken activity has no stored rows, so only pairs of other activities can be stored already.
    stored = efforts.select("effort_id", "activity_id", F.lit(True).alias("known")).distinct().alias("stored")
    other = ~F.col("rows.activity_id").eqNullSafe(F.col("taken_id"))
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in ("activity_id", "effort_id")]
    checked = rows.join(stored, same[0] & same[1] & other, "left").select("rows.*", "known", other.alias("other"))
    pair = Window.partitionBy("activity_id", "effort_id", F.when(~F.col("listed"), F.col("taken_id"))).orderBy(
        "other", *[F.col(name).asc_nulls_last() for name in more], "taken_id"
    )
    first = F.row_number().over(pair) == 1
    new = checked.withColumn("has_row", F.col("listed") & F.col("known").isNull() & first)
    return audit_stamp(new.drop("listed", "known", "other"), EFFORTS_LABEL, run_ts)


def sync_efforts(
    spark: SparkSession,
    landing: Landing,
    tables: SyncTables,
    budget: int | None,
    run_ts: dt.datetime,
    by_account: bool = False,
) -> StageOutcome:
    _check_budget(budget)
    plan = plan_effort_batch(
        landing, tables.read(spark, LEDGER), tables.read(spark, EFFORTS), budget, run_ts, by_account
    )
    batch = stage(spark, plan, "effort-batch")
    rows = batch.filter(F.col("has_row")).select(*EFFORT_COLUMNS, *landing.added_names(EFFORTS))
    n_taken, n_rows = _taken_and_rows(batch)
    if n_rows:
        tables.append(EFFORTS, rows)
    return StageOutcome("efforts", batch, rows, n_taken, n_rows)


# --- stage 3: details ---------------------------------------------------------


def plan_detail_batch(
    landing: Landing,
    efforts: DataFrame,
    details: DataFrame,
    budget: int | None,
    run_ts: dt.datetime,
    by_account: bool = False,
    account_budgets: DataFrame | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Taken effort ids and the detail rows they yield (see ``plan_effort_batch``).

    With ``by_account``, each account takes up to its own budget from
    ``account_budgets`` (account_id, details_budget); accounts absent from it
    take up to ``cap``.
    """
    pending = pending_effort_ids(efforts, details).join(
        failed_keys(landing.effort_docs, "effort_id"), "effort_id", "left_anti"
    )
    if by_account:
        owners = effort_accounts(efforts, landing.accounts()).select("effort_id", "account_id")
        pending = pending.join(owners, "effort_id", "left")
        taken = take_within_budget(
            pending, "effort_id", ["account_id"], account_budgets, "details_budget", cap
        )
    else:
        pending = pending.withColumn("account_id", F.lit(None).cast("bigint"))
        taken = take_smallest(pending, "effort_id", budget)
    documents = valid_documents(landing.effort_docs, "effort_id")
    joined = taken.join(documents, "effort_id", "left").withColumnRenamed("effort_id", "taken_id")
    rows = joined.select(
        "taken_id",
        "account_id",
        F.col("payload").isNotNull().alias("has_row"),
        *detail_columns(),
        *[F.col(f"payload.{name}").alias(name) for name in landing.added_names(DETAILS)],
    )
    return audit_stamp(rows, DETAILS_LABEL, run_ts)


def sync_details(
    spark: SparkSession,
    landing: Landing,
    tables: SyncTables,
    budget: int | None,
    run_ts: dt.datetime,
    by_account: bool = False,
    account_budgets: DataFrame | None = None,
    cap: int | None = None,
) -> StageOutcome:
    _check_budget(budget)
    plan = plan_detail_batch(
        landing, tables.read(spark, EFFORTS), tables.read(spark, DETAILS), budget, run_ts,
        by_account, account_budgets, cap,
    )
    batch = stage(spark, plan, "detail-batch")
    rows = batch.filter(F.col("has_row")).select(*DETAIL_COLUMNS, *landing.added_names(DETAILS))
    n_taken, n_rows = _taken_and_rows(batch)
    if n_rows:
        tables.append(DETAILS, rows)
    return StageOutcome("details", batch, rows, n_taken, n_rows)


# --- the scheduled job -------------------------------------------------------------


@dataclass
class RunOutcome:
    activities: StageOutcome
    efforts: StageOutcome
    details: StageOutcome

    @property
    def stages(self) -> list[StageOutcome]:
        return [self.activities, self.efforts, self.details]

    @property
    def rows_written(self) -> int:
        return sum(s.rows_written for s in self.stages) + self.activities.ledger_rows

    def table_rows(self) -> dict[str, int]:
        """Rows appended to each stored table by this run."""
        return {
            LEDGER: self.activities.ledger_rows,
            ACTIVITIES: self.activities.rows_written,
            EFFORTS: self.efforts.rows_written,
            DETAILS: self.details.rows_written,
        }

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(s.stage, s.keys_taken, s.rows_written) for s in self.stages],
            "stage string, keys_taken bigint, rows_written bigint",
        )


def sync_run(
    spark: SparkSession,
    landing: Landing,
    tables: SyncTables,
    budget: int | None = 99,
    run_ts: dt.datetime | None = None,
    activities_synced: bool = False,
) -> RunOutcome:
    """One scheduled run: activities, then efforts on ``budget``, then details on what is left.

    Each stage reads the tables as the earlier stages left them, so
    activities listed in this run can be taken in the same run. The detail
    budget is ``max(budget - taken activity ids, 0)``; ``budget=None`` lifts
    the cap for both stages. ``activities_synced`` tells the run that an
    earlier run over the same landings already stored every listed activity
    (its activities stage would add nothing), so the stage is not planned.

    Columns that ``landing`` adds to the tables are stored with the new rows;
    earlier rows read NULL in them. One whose type differs from a stored column
    of its name is refused before anything is written.
    """
    _check_budget(budget)
    tables.check_added(spark, landing.added)
    run_ts = run_timestamp(run_ts)
    acts = no_activities(landing) if activities_synced else sync_activities(spark, landing, tables, run_ts)
    effs = sync_efforts(spark, landing, tables, budget, run_ts)
    left = None if budget is None else max(budget - effs.keys_taken, 0)
    dets = sync_details(spark, landing, tables, left, run_ts)
    return RunOutcome(acts, effs, dets)


# --- per-account budgets ----------------------------------------------------------


def _per_account(batch: DataFrame, stage_name: str, taken_col: str, row_flag: str | None) -> DataFrame:
    rows = F.sum(F.col(row_flag).cast("bigint")) if row_flag else F.count(F.lit(1))
    return batch.groupBy("account_id").agg(
        F.lit(stage_name).alias("stage"),
        F.count_distinct(taken_col).alias("keys_taken"),
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows_written"),
    )


@dataclass
class AccountRunOutcome:
    activities: StageOutcome
    efforts: StageOutcome
    details: StageOutcome

    @property
    def rows_written(self) -> int:
        return (
            self.activities.rows_written + self.activities.ledger_rows
            + self.efforts.rows_written + self.details.rows_written
        )

    def rows_by_account(self) -> DataFrame:
        """account_id, table_name, rows: rows this run appended per account and table."""
        b = self.activities.batch
        acts = b.filter(F.col("to_activities")).groupBy("account_id").agg(
            F.lit(ACTIVITIES).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        led = b.filter(F.col("to_ledger")).groupBy("account_id").agg(
            F.lit(LEDGER).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        effs = self.efforts.batch.filter(F.col("has_row")).groupBy("account_id").agg(
            F.lit(EFFORTS).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        dets = self.details.batch.filter(F.col("has_row")).groupBy("account_id").agg(
            F.lit(DETAILS).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        return acts.unionByName(led).unionByName(effs).unionByName(dets)

    def report(self) -> DataFrame:
        """One row per account and stage with keys_taken > 0."""
        acts = _per_account(
            self.activities.batch.filter(F.col("to_activities")), "activities", "activity_id", None
        )
        effs = _per_account(self.efforts.batch, "efforts", "taken_id", "has_row")
        dets = _per_account(self.details.batch, "details", "taken_id", "has_row")
        out = acts.unionByName(effs).unionByName(dets)
        return out.filter(F.col("keys_taken") > 0).select(
            "account_id", "stage", "keys_taken", "rows_written"
        )


def sync_run_by_account(
    spark: SparkSession,
    landing: Landing,
    tables: SyncTables,
    budget: int = 99,
    run_ts: dt.datetime | None = None,
    activities_synced: bool = False,
) -> AccountRunOutcome:
    """The scheduled run with one request budget per account.

    Each account takes its ``budget`` smallest pending activity ids, then up
    to ``budget - n_a`` of its pending effort ids, ``n_a`` being the activity
    ids it took. Accounts never share budget. An activity's account is that of
    its latest listing landing; an effort's is that of its stored activity;
    never-listed ids form one NULL account. ``activities_synced`` is as for
    ``sync_run``.
    """
    if budget is None or budget < 0:
        raise ValueError("a per-account run needs a non-negative budget")
    run_ts = run_timestamp(run_ts)
    acts = no_activities(landing) if activities_synced else sync_activities(spark, landing, tables, run_ts)
    effs = sync_efforts(spark, landing, tables, budget, run_ts, by_account=True)
    spent = effs.batch.groupBy("account_id").agg(F.count_distinct("taken_id").alias("_n"))
    budgets = spent.select(
        "account_id", F.greatest(F.lit(budget) - F.col("_n"), F.lit(0)).alias("details_budget")
    )
    dets = sync_details(
        spark, landing, tables, budget, run_ts, by_account=True, account_budgets=budgets, cap=budget
    )
    return AccountRunOutcome(acts, effs, dets)
