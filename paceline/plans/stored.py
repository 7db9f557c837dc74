"""Reports over the four stored tables: counts, duplicates, gaps, broken chains, history."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.stamps import audit_stamp
from paceline.functions.timeparse import utc_date
from paceline.operators.ranking import rank_desc
from paceline.session import run_timestamp
from paceline.schemas import ACTIVITIES, DETAILS, EFFORTS, EFFORTS_LABEL, LEDGER, TABLE_KEYS


def _distinct_with_null(col: str) -> F.Column:
    """Distinct values of ``col`` with NULL counted once as a value."""
    return F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))


def restamp(efforts: DataFrame, label: str = EFFORTS_LABEL, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every activity_efforts row with a new label and the run's single timestamp."""
    out = efforts.select("effort_key", "effort_id", "activity_id")
    return audit_stamp(out, label, run_timestamp(run_ts))


def dedupe_rows(efforts: DataFrame) -> DataFrame:
    """One row per distinct (effort_id, activity_id), with its earliest stamp and copy count."""
    return efforts.groupBy("effort_id", "activity_id").agg(
        F.min(F.struct("ingested_at", "effort_key")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "effort_id",
        "activity_id",
        F.col("_first.effort_key").alias("effort_key"),
        F.col("_first.ingested_at").alias("ingested_at"),
        "copies",
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys (NULL once) and a has-rows flag per stored table."""
    parts = []
    for name in (LEDGER, ACTIVITIES, EFFORTS, DETAILS):
        key = TABLE_KEYS[name]
        parts.append(
            tables[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(_distinct_with_null(key), F.lit(0)).cast("bigint").alias("distinct_keys"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("has_rows", F.col("rows") > 0)


def sort_desc(activities: DataFrame) -> DataFrame:
    """Stored activities newest id first, with rank = 1 + rows with a larger id."""
    cols = ["activity_id", "start_date", "activity_name", "ingested_at"]
    ranked = rank_desc(activities.select(*cols), "activity_id", out="rank")
    return ranked.select("rank", *cols)


def head_rows(activities: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` stored activities by (activity_id, ingested_at): a top-k, not a window."""
    if n < 0:
        raise ValueError("n must be non-negative")
    return activities.orderBy("activity_id", "ingested_at").limit(n)


def stored_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys held by more than one stored row, with copies and distinct versions."""
    specs = [
        (LEDGER, ["activity_id"]),
        (ACTIVITIES, ["activity_id"]),
        (EFFORTS, ["activity_id", "effort_id"]),
        (DETAILS, ["effort_id"]),
    ]
    parts = []
    for name, keys in specs:
        df = tables[name]
        content = [c for c in df.columns if c != "ingested_at"]
        agg = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*content)).alias("versions"),
        ).filter(F.col("copies") > 1)
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                (F.col("activity_id") if "activity_id" in keys else F.lit(None).cast("bigint")).alias(
                    "activity_id"
                ),
                (F.col("effort_id") if "effort_id" in keys else F.lit(None).cast("bigint")).alias(
                    "effort_id"
                ),
                "copies",
                "versions",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def referential_check(ledger: DataFrame, efforts: DataFrame, details: DataFrame) -> DataFrame:
    """Rows that break the chain ledger -> activity_efforts -> effort_details."""
    led = ledger.select("activity_id").distinct()
    orphan_efforts = (
        efforts.select("activity_id", "effort_id")
        .join(led, "activity_id", "left_anti")
        .select(F.lit("effort_without_ledger").alias("problem"), "activity_id", "effort_id")
    )
    stored_ids = efforts.filter(F.col("effort_id").isNotNull()).select("effort_id").distinct()
    det = details.select("activity_id", "effort_id")
    orphan_details = det.join(stored_ids, "effort_id", "left_anti").select(
        F.lit("detail_without_effort").alias("problem"), "activity_id", "effort_id"
    )
    pairs = (
        efforts.filter(F.col("effort_id").isNotNull())
        .select("effort_id", "activity_id")
        .distinct()
    )
    known = det.join(stored_ids, "effort_id", "left_semi")
    wrong_parent = known.join(pairs, ["effort_id", "activity_id"], "left_anti")
    null_parent = det.filter(F.col("activity_id").isNull())
    mismatch = wrong_parent.unionByName(null_parent).select(
        F.lit("detail_activity_mismatch").alias("problem"), "activity_id", "effort_id"
    )
    return orphan_efforts.unionByName(orphan_details).unionByName(mismatch).distinct()


def ledger_gaps(ledger: DataFrame, activities: DataFrame) -> DataFrame:
    """Ids in exactly one of activities and the ledger."""
    led = ledger.select("activity_id").distinct().withColumn("_l", F.lit(True))
    act = activities.select("activity_id").distinct().withColumn("_a", F.lit(True))
    both = led.join(act, "activity_id", "full_outer")
    return both.filter(F.col("_l").isNull() | F.col("_a").isNull()).select(
        "activity_id",
        F.when(F.col("_l").isNull(), F.lit("missing_in_ledger"))
        .otherwise(F.lit("missing_in_activities"))
        .alias("gap"),
    )


def joint_key_collisions(efforts: DataFrame) -> DataFrame:
    """Stored effort keys shared by different (effort, activity) pairs."""
    return (
        efforts.groupBy("effort_key")
        .agg(
            F.count_distinct(F.struct("effort_id", "activity_id")).alias("pairs"),
            F.min("activity_id").alias("min_activity_id"),
            F.max("activity_id").alias("max_activity_id"),
        )
        .filter(F.col("pairs") >= 2)
    )


def run_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and keys each run (one ingested_at) added to each stored table."""
    parts = []
    for name in (LEDGER, ACTIVITIES, EFFORTS, DETAILS):
        key = TABLE_KEYS[name]
        parts.append(
            tables[name].groupBy("ingested_at").agg(
                F.lit(name).alias("table_name"),
                F.min("ingest_file_name").alias("ingest_file_name"),
                F.count(F.lit(1)).alias("rows"),
                _distinct_with_null(key).cast("bigint").alias("keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "ingested_at", "ingest_file_name", "rows", "keys"
    )


def detail_coverage(ledger: DataFrame, efforts: DataFrame, details: DataFrame) -> DataFrame:
    """Per synced activity: stored efforts, how many have details, and its placeholder flags."""
    pairs = efforts.select("activity_id", "effort_id").distinct()
    detailed = details.select("effort_id").distinct().withColumn("_d", F.lit(1))
    per = (
        pairs.join(detailed, "effort_id", "left")
        .groupBy("activity_id")
        .agg(
            F.count("effort_id").alias("efforts"),
            F.sum(F.when(F.col("effort_id").isNotNull(), F.coalesce(F.col("_d"), F.lit(0))).otherwise(0))
            .cast("bigint")
            .alias("detailed"),
            F.bool_or(F.col("effort_id").isNull()).alias("placeholder"),
        )
    )
    led = ledger.select("activity_id").distinct()
    return led.join(per, "activity_id", "left").select(
        "activity_id",
        F.coalesce(F.col("efforts"), F.lit(0)).cast("bigint").alias("efforts"),
        F.coalesce(F.col("detailed"), F.lit(0)).cast("bigint").alias("detailed"),
        F.coalesce(F.col("placeholder"), F.lit(False)).alias("placeholder"),
        F.col("efforts").isNotNull().alias("fetched"),
    )


def latest_details(details: DataFrame) -> DataFrame:
    """Per effort_id the row with the greatest ingested_at (ties: smallest activity_id).

    Rows still tied (same id, stamp and activity, different content) are
    resolved deterministically by their values, largest first, NULL last.
    """
    cols = list(details.columns)
    rest = [c for c in cols if c not in ("effort_id", "ingested_at", "activity_id")]
    order = F.struct("ingested_at", (-F.col("activity_id")).alias("_neg"), *rest)
    picked = details.groupBy("effort_id").agg(F.max_by(F.struct(*cols), order).alias("d"))
    return picked.select("d.*")


def latest_activities(activities: DataFrame) -> DataFrame:
    """Per activity_id the row with the greatest ingested_at.

    Rows with the same stamp but different content are resolved
    deterministically by their values, largest first, NULL last.
    """
    cols = list(activities.columns)
    rest = [c for c in cols if c not in ("activity_id", "ingested_at")]
    picked = activities.groupBy("activity_id").agg(
        F.max_by(F.struct(*cols), F.struct("ingested_at", *rest)).alias("a")
    )
    return picked.select("a.*")


def effort_view(activities: DataFrame, details: DataFrame) -> DataFrame:
    """One reporting row per detailed effort with its stored activity."""
    d = latest_details(details)
    a = latest_activities(activities).select("activity_id", "sport_type", "start_date", "distance")
    return d.join(a, "activity_id", "left").select(
        "effort_id",
        "activity_id",
        "segment_name",
        "segment_distance",
        "segment_pr_time",
        "segment_pr_date",
        "sport_type",
        "start_date",
        "distance",
        (F.col("segment_elevation_high") - F.col("segment_elevation_low")).alias("climb"),
    )


def pr_on_activity_day(details: DataFrame) -> DataFrame:
    """Whether each effort's segment record was set on the activity's UTC calendar day."""
    d = latest_details(details)
    return d.select(
        "effort_id",
        "activity_id",
        "segment_name",
        (F.col("segment_pr_date") == utc_date(F.col("activity_start_date"))).alias("pr_day"),
        F.col("segment_pr_time").alias("pr_time"),
    )


__all__ = [
    "dedupe_rows", "detail_coverage", "effort_view", "head_rows", "joint_key_collisions",
    "latest_activities", "latest_details", "ledger_gaps", "pr_on_activity_day",
    "referential_check", "restamp", "row_counts", "run_history", "sort_desc",
    "stored_duplicates",
]
