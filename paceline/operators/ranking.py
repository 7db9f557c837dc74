"""Ordering, numbering and limits that never send a whole group to one task.

A ranking window partitioned by a hot key (one account may hold a large
share of all rows) or not partitioned at all runs in a single task. The
numbering here range-partitions the rows on the group and order keys instead,
so a hot group is split across many tasks, numbers rows inside each task from
``monotonically_increasing_id`` (consecutive within a partition once sorted),
and adds the row counts of earlier partitions. Only a table of one row per
(partition, group) block is aggregated and windowed, and it is small: at most
the partition count plus the group count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.sources.tables import stage

# Spark limits the rows of a group before the shuffle up to this rank
# (the default of spark.sql.optimizer.windowGroupLimitThreshold).
TOP_K = 1000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def number_within(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    out: str = "r",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group in ``order``.

    Equivalent to ``row_number() over (partition by by order by order) - 1``,
    but skew-safe (see module doc). ``by`` may be empty for a global
    numbering. Rows equal in every key get consecutive numbers in arbitrary
    order.
    """
    n = _partitions(df, partitions)
    keys = [F.col(c) for c in by] + list(order)
    # Written once: Spark samples the range boundaries anew each time it plans
    # them, and rows and block counts must come from the same partitions.
    tagged = stage(
        df.sparkSession,
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "numbered",
    )
    blocks = tagged.groupBy("_part", *by).agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    b = blocks.alias("_b")
    t = tagged.alias("_t")
    joined = t.join(b, _null_safe_on(t, b, ["_part", *by]), "inner")
    cols = [F.col(f"_t.{c}") for c in df.columns]
    return joined.select(
        *cols,
        (F.col("_b._before") + F.col("_t._mono") - F.col("_b._first")).alias(out),
    )


def take_smallest(
    df: DataFrame,
    key: str,
    n: int | None,
    by: list[str] | None = None,
    rank: str | None = None,
) -> DataFrame:
    """At most ``n`` rows with the smallest ``key`` (per ``by`` group when given).

    ``n=None`` takes everything; ``rank`` names an optional 1-based rank
    column. Up to ``TOP_K`` rows, each task keeps its own n smallest (per
    group), so at most that many rows per task meet in one. A larger or open
    ``n`` is cut from a numbering that splits hot groups over many tasks.
    """
    if n is not None and n < 0:
        raise ValueError(f"budget must be None or non-negative, got {n}")
    if n is None and not rank:
        return df
    if n is None or n > TOP_K:
        position = number_within(df, by or [], [F.col(key)], out="_rank")
        ranked = position.withColumn("_rank", F.col("_rank") + 1)
    elif by:
        ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(F.col(key))))
    else:
        taken = df.orderBy(F.col(key)).limit(n)
        return taken.withColumn(rank, F.row_number().over(Window.orderBy(F.col(key)))) if rank else taken
    if n is not None:
        ranked = ranked.filter(F.col("_rank") <= F.lit(n))
    return ranked.withColumnRenamed("_rank", rank) if rank else ranked.drop("_rank")


def take_within_budget(
    df: DataFrame,
    key: str,
    by: list[str],
    budgets: DataFrame,
    budget_col: str,
    cap: int | None,
) -> DataFrame:
    """Per ``by`` group, the smallest rows up to that group's own budget.

    ``budgets`` holds one row per group with ``budget_col``; groups absent from
    it get ``cap``. Every budget is at most ``cap``, so the literal cap is
    applied first as a partial group limit and the per-group budget then only
    trims already bounded groups.
    """
    capped = take_smallest(df, key, cap, by=by, rank="_rank")
    b = budgets.select(*by, F.col(budget_col).alias("_budget")).alias("_bud")
    c = capped.alias("_cap")
    joined = c.join(b, _null_safe_on(c, b, by), "left")
    limit = F.coalesce(F.col("_bud._budget"), F.lit(cap) if cap is not None else F.lit(None))
    keep = joined.filter(limit.isNull() | (F.col("_cap._rank") <= limit))
    return keep.select(*[F.col(f"_cap.{c}") for c in df.columns])


def rank_desc(df: DataFrame, key: str, out: str = "rank") -> DataFrame:
    """``out`` = 1 + number of rows with a larger ``key`` (ties share a rank).

    A global ``rank()`` window would run in one task; this numbers the rows
    skew-safely and gives each tie group its first position.
    """
    numbered = number_within(df, [], [F.col(key).desc()], out="_pos")
    ties = Window.partitionBy(key)
    return numbered.withColumn(out, F.min("_pos").over(ties) + F.lit(1)).drop("_pos")
