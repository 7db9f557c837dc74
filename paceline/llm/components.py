"""Connected components of a link table, by alternating star operations.

Each step hangs every node's neighbours on the smallest of them, which halves
paths and ends in one star per component. The links stay a distributed table
throughout, written to the shared folder after each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.sources.tables import stage


def hang_on_smallest(links: DataFrame, whole: bool) -> DataFrame:
    """One star step over links (a > b).

    With ``whole`` every neighbour larger than the node moves to the smallest
    neighbour; without, only the node and its smaller neighbours do.
    """
    turned = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if whole else links
    smallest = turned.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = turned.join(smallest, "a").filter(F.col("b") > F.col("a") if whole else F.lit(True))
    stars = moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not whole:
        stars = stars.unionByName(smallest.select("a", F.col("root").alias("b")))
    return stars.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every linked node but the roots.

    ``links`` has integer columns a and b; direction, repeats and links of a
    node with itself do not matter.
    """
    spark = links.sparkSession
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    current = stage(spark, ordered, "links")
    mark = None
    while True:
        current = stage(spark, hang_on_smallest(hang_on_smallest(current, True), False), "links")
        seen = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = seen
