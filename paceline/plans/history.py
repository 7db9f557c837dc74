"""How listed activities changed between the landings that show them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.flatten import activity_columns
from paceline.operators.landing import listing_elements


def activity_versions(responses: DataFrame) -> DataFrame:
    """Every version of every listed activity, with the time span in which it was the listed one.

    Valid listing landings that show an activity are taken in the order they
    were fetched. Successive ones with equal fields form one version; a return to
    earlier values is a new one. Landings that do not show the activity change
    nothing. ``valid_to`` is NULL for the last version.
    """
    elements = listing_elements(responses).filter(F.col("el.id").isNotNull())
    # An id may stand twice in a page, and a response may be delivered twice.
    shown = elements.groupBy(F.col("el.id").alias("id"), "response_id", "fetched_at").agg(F.max_by("el", "position").alias("el"))
    fields = activity_columns()[1:]
    seen = shown.select("id", "response_id", "fetched_at", F.struct(*fields).alias("fields"))
    order = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    before = F.lag("fields").over(order)
    starts = seen.withColumn("new", before.isNull() | ~before.eqNullSafe(F.col("fields"))).filter("new")
    return starts.select(
        F.col("id").alias("activity_id"),
        F.row_number().over(order).cast("bigint").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        "fields.*",
    )
