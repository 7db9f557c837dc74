"""Reports for athletes: pace over time, segment rankings, weekly training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.timeparse import iso_timestamp, utc_date
from paceline.operators.flatten import activity_columns
from paceline.operators.guard import guarded
from paceline.operators.landing import landing_order, latest_listed
from paceline.schemas import EFFORT


def timed_efforts(responses: DataFrame) -> DataFrame:
    """Each effort's latest valid document: effort_id, account_id, segment_id, start_date, elapsed_time.

    Efforts without a readable segment or elapsed time are left out.
    """
    valid = guarded(responses.filter(F.col("endpoint") == F.lit(EFFORT))).filter(F.col("reject_reason").isNull())
    m = F.col("members")
    facts = F.struct(
        "account_id",
        F.get_json_object(m["segment"], "$.id").try_cast("bigint").alias("segment_id"),
        iso_timestamp(m["start_date"]).alias("start_date"),
        m["elapsed_time"].try_cast("bigint").alias("elapsed_time"),
    )
    latest = valid.groupBy(F.col("request_key").alias("effort_id")).agg(F.max_by(facts, landing_order()).alias("v"))
    return latest.select("effort_id", "v.*").filter("segment_id IS NOT NULL AND elapsed_time IS NOT NULL")


def effort_pace_trend(responses: DataFrame) -> DataFrame:
    """Successive efforts of every athlete on every segment, with the change in elapsed time."""
    in_time = Window.partitionBy("account_id", "segment_id").orderBy("start_date", "effort_id")
    return timed_efforts(responses).filter(F.col("start_date").isNotNull()).select(
        "account_id",
        "segment_id",
        "effort_id",
        "start_date",
        "elapsed_time",
        F.row_number().over(in_time).cast("bigint").alias("attempt"),
        (F.col("elapsed_time") - F.lag("elapsed_time").over(in_time)).alias("change"),
    )


def segment_leaderboard(responses: DataFrame) -> DataFrame:
    """Every athlete's best time on every segment and their position on it; equal times share one."""
    best = timed_efforts(responses).groupBy("segment_id", "account_id").agg(
        F.min(F.struct("elapsed_time", "effort_id")).alias("best"), F.count(F.lit(1)).alias("efforts")
    )
    on_segment = Window.partitionBy("segment_id").orderBy("best_time")
    return best.select(
        "segment_id",
        "account_id",
        F.col("best.elapsed_time").alias("best_time"),
        F.col("best.effort_id").alias("effort_id"),
        "efforts",
    ).withColumn("position", F.rank().over(on_segment).cast("bigint"))


def training_weeks(responses: DataFrame) -> DataFrame:
    """What every athlete did per week (from Monday, UTC) and sport, from the latest listed versions."""
    day = utc_date(F.col("start_date"))
    activities = latest_listed(responses).select("account_id", *activity_columns())
    return (
        activities.withColumn("week_start", F.date_sub(day, F.weekday(day)))
        .groupBy("account_id", "week_start", "sport_type")
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum("distance").alias("distance"),
            F.sum("moving_time").alias("moving_time"),
            F.sum("total_elevation_gain").alias("total_elevation_gain"),
        )
    )
