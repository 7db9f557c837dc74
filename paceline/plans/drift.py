"""Where the stored tables and the latest landed documents disagree.

The sync only inserts: edits made upstream after an activity was stored,
efforts that appear after a placeholder was written, and appends that
stopped half way are never repaired by it. These reports find them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.backlog import Landing
from paceline.operators.flatten import activity_extract, placeholder_rows
from paceline.operators.sets import keep_keys, missing_keys
from paceline.plans.stored import latest_activities

COMPARED = (
    "activity_name",
    "distance",
    "elapsed_time",
    "moving_time",
    "sport_type",
    "start_date",
    "total_elevation_gain",
)


def _valid_docs(landing: Landing) -> DataFrame:
    return landing.activity_docs.filter(F.col("has_valid")).select(
        "request_key", F.col("doc.payload").alias("payload"), F.col("doc.fetched_at").alias("fetched_at")
    )


def _landed_sets(landing: Landing) -> DataFrame:
    """Per activity with a valid document: distinct non-NULL element effort ids."""
    docs = _valid_docs(landing)
    return docs.select(
        F.col("request_key").alias("activity_id"),
        "fetched_at",
        F.size("payload").alias("_n_elements"),
        F.array_distinct(
            F.filter(F.transform("payload", lambda e: e["id"]), lambda x: x.isNotNull())
        ).alias("landed_ids"),
    )


def incomplete_efforts(landing: Landing, efforts: DataFrame) -> DataFrame:
    """Activities whose stored effort ids differ from their latest valid document's."""
    stored = (
        efforts.filter(F.col("effort_id").isNotNull())
        .select("activity_id", "effort_id")
        .distinct()
        .withColumn("_s", F.lit(True))
    )
    landed_sets = _landed_sets(landing).select("activity_id", "landed_ids")
    with_stored = landed_sets.join(stored.select("activity_id").distinct(), "activity_id", "left_semi")
    landed = with_stored.select(
        "activity_id", F.explode("landed_ids").alias("effort_id")
    ).withColumn("_l", F.lit(True))
    both = stored.join(with_stored.select("activity_id"), "activity_id", "left_semi").join(
        landed, ["activity_id", "effort_id"], "full_outer"
    )
    per = both.groupBy("activity_id").agg(
        F.count("_s").alias("stored"),
        F.count("_l").alias("landed"),
        F.count(F.when(F.col("_s").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("_l").isNull(), 1)).alias("extra"),
    )
    return per.filter((F.col("missing") > 0) | (F.col("extra") > 0)).select(
        "activity_id", "stored", "landed", "missing", "extra"
    )


def stale_placeholders(landing: Landing, efforts: DataFrame) -> DataFrame:
    """Placeholders whose activity's latest valid document now lists efforts."""
    placeholders = (
        efforts.filter(F.col("effort_id").isNull())
        .groupBy("activity_id")
        .agg(F.min("ingested_at").alias("placeholder_at"))
    )
    stored_counts = (
        efforts.filter(F.col("effort_id").isNotNull())
        .groupBy("activity_id")
        .agg(F.count_distinct("effort_id").alias("stored_efforts"))
    )
    sets = _landed_sets(landing).filter(F.col("_n_elements") > 0)
    return (
        placeholders.join(sets, "activity_id")
        .join(stored_counts, "activity_id", "left")
        .select(
            "activity_id",
            "placeholder_at",
            F.size("landed_ids").cast("bigint").alias("efforts_now"),
            F.coalesce(F.col("stored_efforts"), F.lit(0)).cast("bigint").alias("stored_efforts"),
            "fetched_at",
        )
    )


def upstream_changes(
    responses: DataFrame, activities: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Stored activities whose latest listed version differs, with the differing columns."""
    stored = latest_activities(activities).select("activity_id", *COMPARED)
    listed = activity_extract(responses, run_ts).select("activity_id", *COMPARED)
    s, l = stored.alias("s"), listed.alias("l")
    joined = s.join(l, "activity_id")
    diffs = [
        F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")), F.lit(c)) for c in sorted(COMPARED)
    ]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    out = joined.select(
        "activity_id",
        changed.alias("changed"),
        F.col("s.activity_name").alias("stored_name"),
        F.col("l.activity_name").alias("listed_name"),
    )
    return out.filter(F.size("changed") > 0)


def keep_listed_in_ledger(responses: DataFrame, ledger: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Listed activities (latest version) whose id is already in the ledger."""
    return keep_keys(activity_extract(responses, run_ts), ledger, "activity_id")


def unstored_effort_rows(responses: DataFrame, efforts: DataFrame) -> DataFrame:
    """placeholder_rows minus the stored effort ids, NULL matching NULL."""
    return missing_keys(efforts, placeholder_rows(responses), "effort_id").select(
        "activity_id", "effort_id"
    )


__all__ = [
    "incomplete_efforts", "keep_listed_in_ledger", "stale_placeholders",
    "unstored_effort_rows", "upstream_changes",
]
