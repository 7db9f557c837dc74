"""Questions about the workouts themselves, answered from the stored details and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.timeparse import iso_timestamp
from paceline.operators.flatten import activity_columns
from paceline.operators.guard import guarded
from paceline.operators.landing import landing_order, latest_documents, latest_listed
from paceline.plans.stored import latest_details
from paceline.schemas import ACTIVITY, EFFORT

# Relative tolerance when comparing a segment's average speed with the
# activity's recorded top speed (both are rounded by the API).
SPEED_TOLERANCE = 1e-6


def effort_times(responses: DataFrame) -> DataFrame:
    """effort_id, began and elapsed_time (both s) of its latest valid effort document."""
    g = guarded(responses.filter(F.col("endpoint") == F.lit(EFFORT))).filter(
        F.col("reject_reason").isNull()
    )
    m = F.col("members")
    per = g.groupBy("request_key").agg(
        F.max_by(
            F.struct(
                m["id"].try_cast("bigint").alias("effort_id"),
                iso_timestamp(m["start_date"]).cast("bigint").alias("began"),
                m["elapsed_time"].try_cast("bigint").alias("elapsed_time"),
            ),
            landing_order(),
        ).alias("d")
    )
    return per.select("d.*").filter(F.col("effort_id").isNotNull())


def covered(spans: Column, began: Column, elapsed: Column) -> Column:
    """Whether (start, end) spans leave no second of the time after ``began`` open."""
    reached = F.aggregate(
        F.sort_array(spans),
        began,
        lambda until, s: F.when(s["start"] <= until, F.greatest(until, s["end"])).otherwise(until),
    )
    return (elapsed > 0) & (reached >= began + elapsed)


def top_speed_in_segment(responses: DataFrame, details: DataFrame) -> DataFrame:
    """Whether an activity's top speed certainly occurred inside, or outside, its segments.

    Only the top speed itself is stored, not a speed trace. The answer is

    * true when some effort's average speed over its segment reaches the top
      speed, or when the efforts' times cover the whole activity;
    * false when the latest activity document lists no efforts and none is
      stored;
    * NULL otherwise, as the data cannot tell.

    One row per activity with a detailed effort or with a document that lists
    none. The best segment speed and its effort are reported for inspection.
    """
    d = latest_details(details).select(
        "effort_id", "activity_id", "segment_distance", "activity_max_speed"
    )
    speeds = d.join(effort_times(responses), "effort_id", "left").withColumn(
        "speed",
        F.when(
            F.col("elapsed_time") > 0, F.col("segment_distance") / F.col("elapsed_time")
        ),
    )
    span = F.struct(F.col("began").alias("start"), (F.col("began") + F.col("elapsed_time")).alias("end"))
    per = speeds.groupBy("activity_id").agg(
        F.max("activity_max_speed").alias("activity_max_speed"),
        F.max_by(F.struct("speed", "effort_id"), F.struct("speed", (-F.col("effort_id")).alias("_t"))).alias("best"),
        F.count("speed").alias("efforts_measured"),
        F.collect_list(F.when(F.col("began").isNotNull() & F.col("elapsed_time").isNotNull(), span)).alias("spans"),
    )
    listed = latest_listed(responses).select(*activity_columns()).select(
        "activity_id", F.col("start_date").cast("bigint").alias("began"), "elapsed_time"
    )
    without = latest_documents(responses, ACTIVITY).filter(F.size("payload") == 0).select(
        F.col("request_key").alias("activity_id"), F.lit(True).alias("no_efforts")
    )
    reached = F.col("best.speed") >= F.col("activity_max_speed") * (1 - SPEED_TOLERANCE)
    inside = reached | covered(F.col("spans"), F.col("began"), F.col("elapsed_time"))
    return per.join(listed, "activity_id", "left").join(without, "activity_id", "full").select(
        "activity_id",
        "activity_max_speed",
        F.col("best.speed").alias("best_segment_speed"),
        F.col("best.effort_id").alias("best_effort_id"),
        F.coalesce("efforts_measured", F.lit(0)).alias("efforts_measured"),
        F.when(inside, F.lit(True))
        .when(F.col("no_efforts") & F.col("best").isNull(), F.lit(False))
        .alias("top_speed_in_segment"),
    )
