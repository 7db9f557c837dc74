"""Bring stored rows in line with what is landed now, and leave one row per key.

The scheduled sync only adds rows. This job is the deliberate refresh: edited
activities and details take their latest values, the efforts of an activity
become exactly those of its latest valid document, and repeats go. Keys that the
landing zone does not show validly keep what is stored. New keys are left to the
sync. Columns that runs have added to a table stay as they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions.keys import joint_key
from paceline.operators.backlog import Landing, valid_documents
from paceline.operators.flatten import activity_columns, detail_columns, effort_pairs
from paceline.schemas import (
    ACTIVITIES,
    ACTIVITIES_LABEL,
    ACTIVITY_FIELDS,
    DETAIL_FIELDS,
    DETAILS,
    DETAILS_LABEL,
    EFFORTS,
    EFFORTS_LABEL,
)
from paceline.session import run_timestamp
from paceline.sources.tables import SyncTables, stage

def latest_values(
    stored: DataFrame, fresh: DataFrame, key: str, fields: list[str], label: str, run_ts: dt.datetime
) -> DataFrame:
    """One row per stored key, with ``change`` ('changed' or NULL) and the number of ``repeats`` it replaces.

    ``fresh`` has the fields at most once per key. A key none of whose latest
    stored rows has those values takes them over, stamped with this run. Every
    other key keeps its latest row, one with the fresh values first.
    """
    now = fresh.select(key, F.struct(*fields).alias("fresh"))
    same = F.struct(*fields).eqNullSafe(F.col("fresh")).alias("same")
    both = stored.withColumn("row", F.struct(*stored.columns)).join(now, key, "left")
    kept = both.groupBy(key).agg(
        F.max(F.struct("ingested_at", same, "row")).alias("last"),
        F.any_value("fresh").alias("fresh"),
        (F.count("*") - 1).alias("repeats"),
    )
    changed = F.col("fresh").isNotNull() & ~F.col("last.same")
    new = {c: F.col(f"fresh.{c}") for c in fields} | {"ingest_file_name": F.lit(label), "ingested_at": F.lit(run_ts)}
    last = {c: F.col(f"last.row.{c}") for c in stored.columns}
    rows = [(F.when(changed, new[c]).otherwise(last[c]) if c in new else last[c]).alias(c) for c in stored.columns]
    return kept.select(*rows, F.when(changed, "changed").alias("change"), "repeats")


def latest_pairs(stored: DataFrame, pairs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per effort and activity, with ``change`` ('added', 'removed' or NULL) and ``repeats``.

    Stored activities for which ``pairs`` has rows take exactly those; the others keep theirs.
    """
    old = stored.select("activity_id", "effort_id", F.struct("ingested_at", F.struct(*stored.columns).alias("row")).alias("last"))
    new = pairs.select("activity_id", "effort_id", F.lit(True).alias("landed"))
    every = old.unionByName(new, allowMissingColumns=True).groupBy("activity_id", "effort_id").agg(
        F.max("last").alias("last"), F.count("last").alias("n"), F.bool_or("landed").alias("landed")
    )
    activity = Window.partitionBy("activity_id")
    every = every.withColumn("is_stored", F.max("n").over(activity) > 0).withColumn("is_landed", F.bool_or("landed").over(activity))
    change = F.when(F.col("n") == 0, "added").when(F.col("is_landed") & F.col("landed").isNull(), "removed")
    fresh = {
        "activity_id": F.col("activity_id"), "effort_id": F.col("effort_id"),
        "effort_key": joint_key(F.col("effort_id"), F.col("activity_id")),
        "ingest_file_name": F.lit(EFFORTS_LABEL), "ingested_at": F.lit(run_ts),
    }
    last = {c: F.col(f"last.row.{c}") for c in stored.columns}
    rows = [(F.when(F.col("n") == 0, fresh[c]).otherwise(last[c]) if c in fresh else last[c]).alias(c) for c in stored.columns]
    return every.filter("is_stored").select(*rows, change.alias("change"), F.greatest(F.col("n") - 1, F.lit(0)).alias("repeats"))


def reconcile_tables(
    spark: SparkSession, landing: Landing, tables: SyncTables, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Refresh activities, activity_efforts and effort_details; return one row per difference.

    Columns: table_name, activity_id, effort_id (NULL for activities and
    placeholders) and change. A table without differences and repeats is not
    written, and a second call finds nothing to do.
    """
    run_ts = run_timestamp(run_ts)
    details = landing.effort_docs.filter("has_valid").groupBy(F.col("doc.payload.effort_id").alias("effort_id")).agg(
        F.max_by("doc.payload", F.struct("doc.fetched_at", "doc.response_id")).alias("payload")
    )
    documents = valid_documents(landing.activity_docs, "request_key")
    read = lambda name: tables.read_whole(spark, name)
    plans = {
        ACTIVITIES: latest_values(
            read(ACTIVITIES), landing.listed.select(*activity_columns()), "activity_id",
            ACTIVITY_FIELDS.fieldNames()[1:], ACTIVITIES_LABEL, run_ts,
        ),
        EFFORTS: latest_pairs(read(EFFORTS), effort_pairs(documents, placeholders=True), run_ts),
        DETAILS: latest_values(
            read(DETAILS), details.select(*detail_columns()), "effort_id",
            DETAIL_FIELDS.fieldNames()[1:], DETAILS_LABEL, run_ts,
        ),
    }
    found = []
    for name, plan in plans.items():
        rows = stage(spark, plan, f"reconciled-{name}")
        if not rows.filter("change IS NOT NULL OR repeats > 0").isEmpty():
            tables.replace(name, rows.filter("change IS NULL OR change <> 'removed'").drop("change", "repeats"))
        effort = F.lit(None).cast("bigint") if name == ACTIVITIES else F.col("effort_id")
        found.append(rows.filter("change IS NOT NULL").select(
            F.lit(name).alias("table_name"), "activity_id", effort.alias("effort_id"), "change"
        ))
    return reduce(DataFrame.unionByName, found)
