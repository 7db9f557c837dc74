"""Flattening of listings, activity documents and effort documents into stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paceline.functions.keys import joint_key
from paceline.functions.stamps import audit_stamp
from paceline.functions.timeparse import iso_timestamp
from paceline.operators.landing import latest_documents, latest_listed
from paceline.schemas import (
    ACTIVITIES_LABEL,
    ACTIVITY,
    DETAIL_FIELDS,
    EFFORT,
    LEDGER_LABEL,
    LISTING_ELEMENT,
)


def activity_columns(el: str = "el") -> list:
    """The eight stored activity fields from a parsed listing element."""
    return [
        F.col(f"{el}.id").alias("activity_id"),
        iso_timestamp(F.col(f"{el}.start_date")).alias("start_date"),
        F.col(f"{el}.name").alias("activity_name"),
        F.col(f"{el}.distance").alias("distance"),
        F.col(f"{el}.moving_time").alias("moving_time"),
        F.col(f"{el}.elapsed_time").alias("elapsed_time"),
        F.col(f"{el}.sport_type").alias("sport_type"),
        F.col(f"{el}.total_elevation_gain").alias("total_elevation_gain"),
    ]


def activity_extract(
    responses: DataFrame, run_ts: dt.datetime, element: StructType = LISTING_ELEMENT,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Every listed activity once, in its latest listed version, stamped for ``activities``.

    ``extra`` names further element members (present in ``element``) to carry
    after the stamps, for batches that bring new columns.
    """
    latest = latest_listed(responses, element)
    out = latest.select(*activity_columns(), *[F.col(f"el.{c}").alias(c) for c in extra])
    stamped = audit_stamp(out, ACTIVITIES_LABEL, run_ts)
    cols = [
        "activity_id", "start_date", "activity_name", "distance", "moving_time",
        "elapsed_time", "sport_type", "total_elevation_gain", "ingest_file_name", "ingested_at",
    ]
    return stamped.select(*cols, *extra)


def activity_ids(responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct listed activity ids, stamped as the ledger stores them."""
    ids = latest_listed(responses).select("activity_id")
    return audit_stamp(ids, LEDGER_LABEL, run_ts)


def with_placeholder(docs: DataFrame) -> DataFrame:
    """Replace an empty segment_efforts by one placeholder element keyed by the request."""
    element = docs.schema["payload"].dataType.elementType
    placeholder = F.array(
        F.struct(
            F.lit(None).cast("bigint").alias("id"),
            F.struct(F.col("request_key").alias("id")).alias("activity"),
            *[F.lit(None).alias(f.name) for f in element.fields[2:]],
        ).cast(element)
    )
    return docs.withColumn(
        "payload",
        F.when(F.size("payload") == 0, placeholder).otherwise(F.col("payload")),
    )


def effort_pairs(docs: DataFrame, placeholders: bool) -> DataFrame:
    """Distinct (effort id, activity id) pairs of activity documents.

    ``docs`` has one row per request_key with ``payload`` = the parsed
    segment_efforts array. Pairs are made distinct inside each document with
    ``array_distinct``, so no shuffle is needed. With ``placeholders`` an
    empty array yields one (NULL, request_key) row, the marker that the
    activity was fetched and has no efforts; without, it yields nothing.
    """
    if placeholders:
        docs = with_placeholder(docs)
    return docs.select(
        "request_key",
        F.explode(F.array_distinct("payload")).alias("e"),
    ).select(
        F.col("e.id").alias("effort_id"),
        F.col("e.activity.id").alias("activity_id"),
        "request_key",
    )


def effort_explode(responses: DataFrame) -> DataFrame:
    """(effort_id, activity_id, request_key) of every latest valid activity document."""
    return effort_pairs(latest_documents(responses, ACTIVITY), placeholders=False)


def placeholder_rows(responses: DataFrame) -> DataFrame:
    """Efforts of every validly fetched activity, or one NULL-effort placeholder.

    A pair that two documents list comes once.
    """
    pairs = effort_pairs(latest_documents(responses, ACTIVITY), placeholders=True)
    return pairs.select("activity_id", "effort_id").distinct()


def joint_key_rows(responses: DataFrame, sep: str = "") -> DataFrame:
    """placeholder_rows with the stored effort key."""
    rows = placeholder_rows(responses)
    return rows.select(
        joint_key(F.col("effort_id"), F.col("activity_id"), sep).alias("effort_key"),
        "effort_id",
        "activity_id",
    )


def detail_columns(payload: str = "payload") -> list:
    return [F.col(f"{payload}.{f.name}").alias(f.name) for f in DETAIL_FIELDS.fields]


def effort_detail_flatten(responses: DataFrame) -> DataFrame:
    """The thirteen detail columns of every effort key's latest valid document."""
    docs = latest_documents(responses, EFFORT)
    return docs.select(*detail_columns())
