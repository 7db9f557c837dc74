"""Mix sources to target weights by weighted fair queueing.

Every shuffled document gets a virtual finish time: the words its source has
sent up to and including it, divided by the source's target. Taking documents
in the order of finish times serves all sources in proportion to their targets
at every moment, so the mix is cut where the total budget is reached.

No source and no stretch of time is handled by one task: running totals are
taken inside slices of the shuffled order, on top of the sums of the slices
before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.sources.tables import stage

SLICE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def document_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, source and size in words; exact repeats of a row are one document."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size")).distinct()


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """source, source_size and target: words each source should give to the mix.

    Sources in code point order (null last) take the weights in turn and share
    ``share`` times all words. A target stops at ``max_copies`` times its
    source; what it cannot take goes to the others by weight. That is one water
    level: every target is the smaller of its limit and weight times level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
        .withColumn("limit", (F.col("source_size") * max_copies).cast("double"))
    )
    # Sources reach their limits in the order of limit / weight.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onwards = rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    return (
        per_source.withColumn("level", level)
        .withColumn("place", F.row_number().over(rising))
        # The level of the first source that stays below its limit holds for all.
        .withColumn("open", F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("place", "level")))
        .withColumn("final_level", F.min("open").over(everything)["level"])
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("final_level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def with_running_total(
    rows: DataFrame, value: str, group: list[str], part: str, order: list[Column], name: str
) -> DataFrame:
    """Add the running sum of ``value`` per group, ordered by ``part``, then ``order``.

    The sums of the parts are few; each row then needs only its own part.
    """
    earlier = Window.partitionBy(*(group or [F.lit(1)])).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, part).agg(F.sum(value).alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    offsets = sums.select(*[F.col(c).alias(f"_{c}") for c in [*group, part]], before)
    joined = rows.join(offsets, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, part]])
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(*rows.columns, (F.col("_before") + F.sum(value).over(inside)).alias(name))


def mix_sources(
    sizes: DataFrame, targets: DataFrame, max_copies: int = 2, seed: int = 7
) -> DataFrame:
    """The mix: doc_id, source, size, copy and finish, one row for each copy taken.

    ``sizes`` has doc_id, source and size, ``targets`` source and target. A
    source is passed through at most ``max_copies`` times; its order depends on
    the ids and ``seed`` alone, so reruns agree. Documents without words and
    sources without a target are never taken.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    wanted = targets.select(F.col("source").alias("_source"), "target").filter("target > 0")
    copies = (
        sizes.filter("size > 0")
        .join(wanted, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "source", "size", "target", place.alias("place"))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
        .withColumn("slice", F.shiftrightunsigned("place", 64 - SLICE_BITS) + F.col("copy") * (1 << SLICE_BITS))
    )
    sent = with_running_total(copies, "size", ["source"], "slice", [F.col("place"), F.col("doc_id")], "sent")
    finish = F.col("sent") / F.col("target")
    # Time slices: even up to the planned end at 1, then by powers of two.
    scale = 1 << SLICE_BITS
    moment = F.floor(F.least(F.col("finish"), F.lit(1.0)) * scale) + F.floor(
        F.log2(F.greatest(F.col("finish"), F.lit(1.0))) * 256
    )
    timed = sent.withColumn("finish", finish).withColumn("moment", moment)
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    order = [F.col("finish"), F.col("source"), F.col("doc_id"), F.col("copy")]
    queue = with_running_total(timed, "size", [], "moment", order, "total")
    return queue.filter(F.col("total") <= budget + 1e-6).select("doc_id", "source", "size", "copy", "finish")


def words_taken(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document what the mix takes of it: doc_id, size, source_size, target, taken.

    A null or blank text has size 0 and is not taken. Exact repeats of a row are
    one document; a null source is a source of its own.
    """
    spark = docs.sparkSession
    sizes = stage(spark, document_sizes(docs, text), "mix-sizes")
    targets = stage(spark, source_targets(sizes), "mix-targets")
    taken = mix_sources(sizes, targets).select("doc_id", "source", "size", F.col("size").alias("taken"))
    none = sizes.select("doc_id", "source", "size", F.lit(0).cast("long").alias("taken"))
    per_doc = taken.unionByName(none).groupBy("doc_id", "source", "size").agg(F.sum("taken").alias("taken"))
    facts = targets.withColumnRenamed("source", "_source")
    return per_doc.join(facts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "taken"
    )
