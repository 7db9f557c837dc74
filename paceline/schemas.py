"""Fixed schemas of the landed responses, the payloads and the four stored tables.

Every table is typed explicitly so that an empty batch, a batch with only NULLs
in a column, or a first run with no stored table yet all produce the same
column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Endpoint names used in the landed responses.
LISTING = "listing"
ACTIVITY = "activity"
EFFORT = "effort"

# Labels written to ingest_file_name by each stored table.
LEDGER_LABEL = "activity_ids"
ACTIVITIES_LABEL = "activity_information"
EFFORTS_LABEL = "segment_efforts_ids"
DETAILS_LABEL = "segment_details"

# Table names as they appear in reports.
LEDGER = "activity_ledger"
ACTIVITIES = "activities"
EFFORTS = "activity_efforts"
DETAILS = "effort_details"
STORED_TABLES = (LEDGER, ACTIVITIES, EFFORTS, DETAILS)

# Default request budget of one scheduled run (keyed requests shared by the
# effort and detail stages) and the upstream quota windows.
DEFAULT_BUDGET = 99
QUOTA_PER_WINDOW = 100
QUOTA_PER_DAY = 1000

# Permanent-failure rules: a key whose latest landing has one of these is not
# worth asking for again.
PERMANENT_STATUSES = (404,)
PERMANENT_REASONS = ("wrong_shape", "null_member")


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RESPONSES = _struct(
    ("response_id", LongType()),
    ("account_id", LongType()),
    ("endpoint", StringType()),
    ("request_key", LongType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("fetched_at", TimestampType()),
)

LEDGER_SCHEMA = _struct(
    ("activity_id", LongType()),
    ("ingest_file_name", StringType()),
    ("ingested_at", TimestampType()),
)

ACTIVITY_FIELDS = _struct(
    ("activity_id", LongType()),
    ("start_date", TimestampType()),
    ("activity_name", StringType()),
    ("distance", DoubleType()),
    ("moving_time", LongType()),
    ("elapsed_time", LongType()),
    ("sport_type", StringType()),
    ("total_elevation_gain", DoubleType()),
)

ACTIVITIES_SCHEMA = StructType(ACTIVITY_FIELDS.fields + LEDGER_SCHEMA.fields[1:])

EFFORTS_SCHEMA = _struct(
    ("effort_key", StringType()),
    ("effort_id", LongType()),
    ("activity_id", LongType()),
    ("ingest_file_name", StringType()),
    ("ingested_at", TimestampType()),
)

DETAIL_FIELDS = _struct(
    ("effort_id", LongType()),
    ("segment_name", StringType()),
    ("activity_id", LongType()),
    ("activity_name", StringType()),
    ("activity_type", StringType()),
    ("segment_elevation_high", DoubleType()),
    ("segment_elevation_low", DoubleType()),
    ("segment_distance", DoubleType()),
    ("activity_max_speed", DoubleType()),
    ("activity_avg_speed", DoubleType()),
    ("activity_start_date", TimestampType()),
    ("segment_pr_date", DateType()),
    ("segment_pr_time", LongType()),
)

DETAILS_SCHEMA = StructType(DETAIL_FIELDS.fields + LEDGER_SCHEMA.fields[1:])

TABLE_SCHEMAS = {
    LEDGER: LEDGER_SCHEMA,
    ACTIVITIES: ACTIVITIES_SCHEMA,
    EFFORTS: EFFORTS_SCHEMA,
    DETAILS: DETAILS_SCHEMA,
}

# Key column(s) of each stored table.
TABLE_KEYS = {
    LEDGER: "activity_id",
    ACTIVITIES: "activity_id",
    EFFORTS: "effort_id",
    DETAILS: "effort_id",
}

@dataclass(frozen=True)
class AddedField:
    """One more stored column: its name and type, and where its value stands in the JSON object."""

    name: str
    type: str
    path: str


# --- payload schemas -------------------------------------------------------
# Only the members a job reads; from_json ignores every other member, so the
# parse prunes the payload as early as possible.

LISTING_ELEMENT = _struct(
    ("id", LongType()),
    ("start_date", StringType()),
    ("name", StringType()),
    ("distance", DoubleType()),
    ("moving_time", LongType()),
    ("elapsed_time", LongType()),
    ("sport_type", StringType()),
    ("total_elevation_gain", DoubleType()),
)

EFFORT_REF = _struct(("id", LongType()), ("activity", _struct(("id", LongType()))))
EFFORT_REFS = ArrayType(EFFORT_REF)

EFFORT_ACTIVITY = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("max_speed", DoubleType()),
    ("average_speed", DoubleType()),
    ("start_date", StringType()),
)

EFFORT_SEGMENT = _struct(
    ("elevation_high", DoubleType()),
    ("elevation_low", DoubleType()),
    ("distance", DoubleType()),
)

SEGMENT_STATS = _struct(("pr_date", StringType()), ("pr_elapsed_time", LongType()))
