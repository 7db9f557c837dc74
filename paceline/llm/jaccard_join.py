"""Exact Jaccard join of documents on word shingles, using relations between sets.

Sets are sorted by shingle hash, a random order. Two sets that share 85% of
their union have about half of their blocks of 4 neighbours in that order (taken
as a circle) in common; at 80% these are blocks of 3. The index lists a set under
its lowest block hashes, not under single shingles, so a passage that many texts
quote brings few of them together.

Links are found through relations instead of all pairs of a list:

* equal sets are one set; the copies take over its answers;
* a set is compared with leaders of its lists. A set linked to a leader takes
  over the leader's component, and a list whose sets all share one component is
  skipped as a whole. A first turn over a few lists of each set settles large
  groups of near copies, before the other lists are written at all;
* every set carries a bitmap that bounds how much two sets can share, so sets
  that only quote the same passage are told apart inside the list;
* lists that still hold several components get new leaders at random, two each,
  until a turn links few sets;
* at last every pair of a list that is still in two components, and that sizes
  and bitmaps allow, is compared. No link is left then. Two sets that share many
  lists skip all but the first of them.

Two similar sets share dozens of lists, most of them with few others, unless
they lie among many sets that are similar to both.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.batches import slices
from paceline.llm.components import connected_components
from paceline.llm.shingles import chain, shingle_set
from paceline.sources.tables import passing_tables, stage

# Lists of each set. A third or more of the blocks that either of two linked sets has are
# in both, so their lowest ones all differ with a chance of about 1e-11 at most. Sets of up
# to this size are listed under all their blocks, which cannot miss a link.
LISTS = 64
# Lists of each set in the first turn: those with its lowest keys, of which copies mostly share some.
FIRST_LISTS = 8
# 64-bit words of a set's bitmap. It tells sets of up to some 2,000 shingles apart; with 4
# words, most pairs of texts that share 60 or 70% passed, and these grow with the square of a group.
BITMAP = 16
# Shingles with the lowest hashes, cut to 16 bits, stand for a set in a first comparison.
SKETCH = 128
# Lowest keys of each set by which two sets find the first list they share.
LOWEST = 16
# Sets of a long list that meet in one piece of work.
BLOCK = 500
# Pairs whose sets are brought together at once.
PAIRS_AT_ONCE = 1_000_000


def block_length(percent: int) -> int:
    """The longest block of neighbours of which two linked sets have half in common.

    Each shingle of only one set ends a run of common ones, so there is a run of
    at least percent / (100 - percent) of them, which is no shorter than a block.
    """
    return int(math.log(0.5) / math.log(percent / 100))


def block_keys(shingles: np.ndarray, length: int) -> np.ndarray:
    """The lowest hashes of runs of neighbours in the sorted set, the last followed by the first."""
    if len(shingles) < length:  # one shingle more or less already breaks the threshold
        return np.empty(0, np.uint64)
    return np.unique(chain([np.roll(shingles, -i) for i in range(length)]))[:LISTS]


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of 1,024 hash values: whether an odd number of shingles has it.

    A shingle that only one of two sets has changes one bit, so the bitmaps
    differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((shingles & np.uint64(64 * BITMAP - 1)).astype(np.int64), minlength=64 * BITMAP) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest and bitmap of the set, and its block keys."""
    length = block_length(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t.as_py(), size) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
                    pa.array([block_keys(s, length).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bits", "keys"],
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bits array<bigint>, keys array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(sign, schema)


def full_sets(docs: DataFrame, text: str, size: int) -> DataFrame:
    """doc_id, its whole shingle set and the sketch of it."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t.as_py(), size).view(np.int64) for t in batch.column(1)]
            # Sorted as unsigned numbers, so the lowest come first.
            sketches = [s[:SKETCH].astype(np.int16) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int16()))],
                ["doc_id", "shingles", "sketch"],
            )

    schema = "doc_id bigint, shingles array<bigint>, sketch array<smallint>"
    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(expand, schema)


def open_lists(entries: DataFrame) -> DataFrame:
    """key and doc_id of the entries whose list has sets of several components."""
    ends = entries.groupBy("key").agg(F.min("root").alias("r0"), F.max("root").alias("r1"))
    return entries.join(ends.filter("r0 <> r1").select("key"), "key").select("key", "doc_id")


def may_link(one: str, two: str, percent: int) -> Column:
    """Whether the sets of two aliased tables are in different components and sizes and bitmaps allow a link.

    Sets with a union u differ in at most (100 - percent)% of u, and their sizes
    add up to at most (100 + percent)% of it.
    """
    of = lambda name: (F.col(f"{one}.{name}"), F.col(f"{two}.{name}"))
    sizes, bits, roots = of("n_shingles"), of("bits"), of("root")
    changed = sum(F.bit_count(bits[0][i].bitwiseXOR(bits[1][i])) for i in range(BITMAP))
    return (
        (roots[0] != roots[1])
        & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        & ((100 + percent) * changed <= (100 - percent) * (sizes[0] + sizes[1]))
    )


def leader_pairs(lists: DataFrame, known: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs (a < b) of sets to compare: sets and leaders of their lists in other components.

    ``lists`` has key and doc_id, ``known`` doc_id, n_shingles, bits and root. A
    leader is the set that comes first, or last, when the ids are mixed with the
    list's key: another one for each list and turn, found without bringing the
    list together. Sets whose sizes or bitmaps differ too much for a link never meet.
    """
    mask = F.xxhash64("key", F.lit(turn))
    mixed = F.col("doc_id").bitwiseXOR(mask)
    leaders = (
        lists.groupBy("key")
        .agg(F.min(mixed).alias("low"), F.max(mixed).alias("high"))
        .select("key", F.explode(F.array("low", "high")).alias("mixed"))
        .select("key", F.col("mixed").bitwiseXOR(mask).alias("doc_id"))
        .join(known, "doc_id")
    )
    one, two = lists.join(known, "doc_id").alias("one"), leaders.alias("two")
    met = one.join(two, (F.col("one.key") == F.col("two.key")) & may_link("one", "two", percent))
    ids = F.col("one.doc_id"), F.col("two.doc_id")
    return met.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def remaining_pairs(lists: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """All pairs (a < b) of sets that share a list, are in different components and may be linked.

    ``lists`` and ``known`` are as for the leaders, the latter with the lowest
    keys of each set. If two sets have some of these in common, they meet in the
    list of the first one only. Long lists are dealt into blocks, and every two
    blocks of a list meet on their own, so no task gets a whole list.
    """
    still_open = open_lists(lists.join(known.select("doc_id", "root"), "doc_id"))
    blocks = still_open.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = still_open.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    meetings = dealt.select("key", "doc_id", "block", other.alias("other")).select(
        "key", "doc_id", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    # Both sides are the same table, so it is shuffled once.
    placed = meetings.join(known, "doc_id")
    of = lambda name: (F.col(f"one.{name}"), F.col(f"two.{name}"))
    key, i, j, block, ids = of("key"), of("i"), of("j"), of("block"), of("doc_id")
    same = (key[0] == key[1]) & (i[0] == i[1]) & (j[0] == j[1])
    once = (block[1] - block[0] == j[0] - i[1]) & ((i[0] < j[1]) | (ids[0] < ids[1]))
    # Both are in ascending order, so the first one in common is the lowest.
    shared = F.array_intersect("one.lowest", "two.lowest")
    here = F.coalesce(F.get(shared, F.lit(0)) == key[0], F.lit(True))
    met = placed.alias("one").join(placed.alias("two"), same & once & may_link("one", "two", percent) & here)
    return met.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least ``percent`` of their union.

    The sketches rule out most others first. At least ``percent`` of the larger
    set's sketch is expected in the other; that it falls short by 30 points has
    a chance below 1e-10.
    """
    agreeing = percent / 100 - 0.3
    hopeful = with_both(pairs, sets, "sketch").filter(
        F.size(F.array_intersect("sketch_a", "sketch_b")) >= agreeing * F.least(F.size("sketch_a"), F.size("sketch_b")) - 2
    )
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return with_both(hopeful.select("a", "b"), sets, "shingles").filter(100 * shared >= percent * union).select("a", "b")


def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of ``sets`` for either side."""
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col(column).alias(f"{column}_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def with_roots(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs with the components of either side, a_root and b_root."""
    side = lambda s: roots.select(F.col("doc_id").alias(s), F.col("root").alias(f"{s}_root"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def joined_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id and root after the links: components that one joins take over the smallest of their roots."""
    with passing_tables(roots.sparkSession) as keep:
        joined = with_roots(links, roots).select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
        moved = connected_components(joined).select(F.col("node").alias("root"), F.col("root").alias("new_root"))
        renamed = roots.join(moved, "root", "left").select("doc_id", F.coalesce("new_root", "root").alias("root"))
        return keep(renamed, "roots")


def similar_documents(docs: DataFrame, text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts with fewer than ``size`` words are one shingle. Null and blank texts
    have an empty set and are linked with nothing. Repeated ids come back once
    each. ``percent`` lies between 50 and 99; the lower, the longer the lists.
    """
    if not 50 <= percent <= 99:
        raise ValueError(f"percent must lie between 50 and 99, not {percent}")
    with passing_tables(docs.sparkSession) as keep:
        return keep(grouped(docs, text, size, percent), "similar-documents")


def grouped(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """The groups, read from tables that are staged on the way."""
    spark = docs.sparkSession
    signed = stage(spark, signatures(docs, text, size, percent), "signatures")
    filled = signed.filter("n_shingles > 0")
    classes = stage(spark, filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "set-classes")

    # One member of each class stands for it.
    heads = filled.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    lowest = F.slice("keys", 1, LOWEST).alias("lowest")
    about = stage(spark, heads.select("doc_id", "n_shingles", "bits", lowest), "set-facts")
    roots = about.select("doc_id", F.col("doc_id").alias("root"))
    first = about.select("doc_id", F.col("doc_id").alias("root"), F.explode(F.slice("lowest", 1, FIRST_LISTS)).alias("key"))
    lists = stage(spark, open_lists(first), "index-lists")

    def links_among(pairs: DataFrame) -> DataFrame:
        with passing_tables(spark) as keep:
            met = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
            sets = stage(spark, full_sets(docs.join(met, "doc_id", "left_semi"), text, size), "shingle-sets")
            return keep(linked(pairs, sets, percent), "found-links")

    n_sets = roots.count()
    turn = 0
    while True:
        known = about.drop("lowest").join(roots, "doc_id")
        pairs = stage(spark, leader_pairs(lists, known, percent, turn), "pairs")
        found = links_among(pairs)
        roots = joined_roots(roots, found)
        if turn == 0:
            entries = heads.join(roots, "doc_id").select("doc_id", "root", F.explode("keys").alias("key"))
            lists = stage(spark, open_lists(entries), "index-lists")
        elif 100 * found.count() <= n_sets:
            break
        turn += 1

    # What the leaders left, in portions; pairs that an earlier portion joined need no comparison.
    pairs = stage(spark, remaining_pairs(lists, about.join(roots, "doc_id"), percent), "pairs")
    portions = -(-pairs.count() // PAIRS_AT_ONCE)
    for portion in range(portions):
        now = pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(portions)) == portion)
        apart = with_roots(now, roots).filter("a_root <> b_root").select("a", "b")
        roots = joined_roots(roots, links_among(stage(spark, apart, "pairs")))

    by_class = classes.join(roots, F.col("first_id") == F.col("doc_id"), "left").select(
        "digest", F.coalesce("root", "first_id").alias("root")
    )
    return signed.join(by_class, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id")
    )
