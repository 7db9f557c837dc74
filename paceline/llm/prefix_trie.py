"""The tree of conversation prefixes, with totals of every subtree.

Two conversations share a node for as long as their turns are the same. A node
is known by the hashes of its turns, each mixed with its place and combined so
that any part of a conversation can be hashed on its own.

Totals rise through bands of BAND levels. Inside a band every node adds its own
figures to its few ancestors there. The top nodes of the bands then form a tree
that is BAND times lower, whose totals come about in the same way, and each
completed top adds its total to the band above. A node is thus copied at most
BAND times a round, and conversations of a million turns take seven rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.operators.ranking import number_within
from paceline.sources.tables import stage

BAND = 8
# Turns of a conversation that are hashed in one task.
STRETCH = 1_000
# Ids that are joined to one text before it is hashed.
IDS = 500
NODE = ["depth", "a", "b"]


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text: turns by ``turn``, null first, then by role and text.

    Null roles and texts become empty. A conversation may be longer than a task can hold.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return number_within(filled, ["conv_id"], order, "place").drop("turn")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation: conv_id, depth, a, b, those of its parent, and bytes of its last text."""
    hashes = F.xxhash64("place", "role", "text").alias("turn_a"), F.xxhash64("text", "role", "place").alias("turn_b")
    stretch = F.floor(F.col("place") / STRETCH).alias("stretch")
    hashed = turns.select("conv_id", "place", stretch, *hashes, F.octet_length("text").cast("bigint").alias("bytes"))
    sofar = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    within = hashed.select("*", *[F.bit_xor(f"turn_{x}").over(sofar).alias(x) for x in "ab"])
    whole = hashed.groupBy("conv_id", "stretch").agg(F.bit_xor("turn_a").alias("all_a"), F.bit_xor("turn_b").alias("all_b"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(
        "conv_id", "stretch", *[F.coalesce(F.bit_xor(f"all_{x}").over(earlier), F.lit(0)).alias(f"before_{x}") for x in "ab"]
    )
    both = within.join(before, ["conv_id", "stretch"])
    full = {x: F.col(x).bitwiseXOR(F.col(f"before_{x}")) for x in "ab"}
    found = both.select(
        "conv_id", (F.col("place") + 1).alias("depth"), full["a"].alias("a"), full["b"].alias("b"),
        full["a"].bitwiseXOR(F.col("turn_a")).alias("up_a"), full["b"].bitwiseXOR(F.col("turn_b")).alias("up_b"), "bytes",
    )
    zero = F.lit(0).cast("bigint")
    start = conversations.select("conv_id").distinct()
    return found.unionByName(start.select("conv_id", *[zero.alias(c) for c in found.columns[1:]]))


def ends(paths: DataFrame) -> DataFrame:
    """The nodes at which conversations end, with a hash of the ids: decimal, ascending, comma-joined.

    The ids of a node are joined in portions, which one task then hashes in a row,
    so it never holds more than a few of them.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    numbered = number_within(last, NODE, [F.col("conv_id")], "r")
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    portions = numbered.groupBy(*NODE, F.floor(F.col("r") / IDS).alias("portion")).agg(joined)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, portion, ids in batch.itertuples(index=False):
                if key != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256()
                running.update((("," if portion else "") + ids).encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends_sha256"])

    sorted_ = portions.repartition(*NODE).sortWithinPartitions(*NODE, "portion")
    return sorted_.mapInPandas(digest, "depth bigint, a bigint, b bigint, ends_sha256 string")


def subtree_totals(paths: DataFrame, own: DataFrame, height: int) -> DataFrame:
    """``own`` (conv_id, depth, a, b, leaves, saved) with both figures summed over each node's subtree.

    ``conv_id`` is a node's smallest member, whose path leads to all ancestors;
    ``paths`` has conv_id, depth, a and b of every prefix.
    """
    spark = paths.sparkSession
    band = lambda depth: F.floor(depth / BAND)
    steps = F.sort_array(F.collect_list(F.struct(*NODE))).alias("steps")
    routes = paths.groupBy("conv_id", band(F.col("depth")).alias("band")).agg(steps)

    def raised(rows: DataFrame, levels) -> DataFrame:
        """Rows copied to the first ``levels`` nodes of their conversation in their ``band``."""
        met = rows.withColumn("levels", levels).join(routes, ["conv_id", "band"])
        step = F.explode(F.slice("steps", F.lit(1), F.col("levels").cast("int"))).alias("node")
        return met.select("conv_id", "leaves", "saved", step).select("conv_id", "node.*", "leaves", "saved")

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*NODE).agg(*[f(c).alias(c) for f, c in ((F.min, "conv_id"), (F.sum, "leaves"), (F.sum, "saved"))])

    inside = raised(own.withColumn("band", band(F.col("depth"))), F.col("depth") % BAND + 1)
    inside = stage(spark, summed(inside), "band-totals")
    if height < BAND:
        return inside
    top = F.col("depth") % BAND == 0
    lower = lambda rows: rows.filter(top).withColumn("depth", band(F.col("depth")))
    tops = subtree_totals(lower(paths), lower(inside), height // BAND)
    below = raised(tops.filter("depth > 0").withColumn("band", F.col("depth") - 1), F.lit(BAND))
    return stage(spark, summed(inside.unionByName(below)), "subtree-totals")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` has conv_id, place (0, 1, ... in each conversation), role and text;
    ``conversations`` names all conversations, also those without turns. Each node
    has conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (bytes of shared texts that need no second copy) and
    ends_sha256 of the members that end there. Without conversations there is no node.
    """
    spark = turns.sparkSession
    paths = stage(spark, prefixes(turns, conversations), "prefixes")
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("up_a", "up_b", "bytes")],
    )
    nodes = stage(spark, nodes, "trie-nodes")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.filter("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    nodes = stage(spark, nodes, "trie-nodes")

    own = nodes.select(
        "conv_id", *NODE, (F.col("n_children") == 0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
    )
    height = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(paths.select("conv_id", *NODE), own, height).drop("conv_id")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id")
    )
    every = nodes.join(totals, NODE).join(ends(paths), NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
    return every.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
