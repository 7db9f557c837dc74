"""Phrases whose words stand together more often than chance, by prefix-free parsing.

Texts are cut where the words themselves say so: a cut lies before every pair of
words whose hash has a certain form. The same passage is thus cut alike wherever
it stands, and its chunks are counted instead of kept. Chunks overlap by the words
that a phrase starting at their end still needs, and name how many words that are,
so every phrase is inside a chunk and starts in exactly one.

Phrases are then counted inside distinct chunks only, each as often as its chunk
occurs. They grow by one word a turn, from frequent phrases only, as a phrase is no
more frequent than its parts. A bitmap of bounded size tells which parts are
frequent; where it is wrong, a phrase is counted in vain, but none is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.batches import slices
from paceline.llm.shingles import STEP, chain, scramble, word_letters
from paceline.sources.tables import stage

LONGEST = 5
# One pair of words in so many begins a chunk; repetitive text is cut after so many words.
CHUNK_WORDS = 32
MOST_WORDS = 512
# Bits of the bitmap for each frequent phrase, and bits at most (32 MB).
BITS_EACH = 32
MOST_BITS = 2**28
# Groups that choose their best phrases before the best of each language are chosen.
HEATS = 64

KIND = np.zeros(256, np.uint8)  # 0: part of a word, 1: space between words, 2: end of a piece
KIND[[0x20, 0x09]] = 1
KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The given stretches of a UTF-8 buffer, which may overlap."""
    to = np.concatenate(([0], np.cumsum(ends - starts)))
    bytes_ = data[np.arange(to[-1]) + np.repeat(starts - to[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(to.astype(np.int32)), pa.py_buffer(bytes_))


@dataclass
class Words:
    """All words of a column of texts: row, start and end of each in ``data``, and their hashes.

    ``joined`` tells whether a word stands in one piece with the next one.
    """

    data: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        texts = texts.fill_null("") if len(texts) else pa.array([""])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets -= offsets[0]
        kind = KIND[data]
        # A word also ends where its text does.
        inside = np.concatenate(([False], kind == 0, [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        row = np.searchsorted(offsets, starts, "right") - 1
        breaks = np.concatenate(([0], np.cumsum(kind == 2)))
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (row[1:] == row[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
        hashes = word_letters(data[kind == 0], ends - starts) if len(starts) else np.empty(0, np.uint64)
        return cls(data, row, starts, ends, joined, hashes)


def chunks_of(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray, np.ndarray, np.ndarray]:
    """Row, text, own and extra words of every chunk; the extra ones at its end belong to the next chunk too.

    Words are lower-cased (A-Z) and joined by one space, pieces by a line break.
    """
    words = Words.of(texts)
    n = len(words.row)
    if not n:
        none = np.empty(0, np.int64)
        return none, pa.array([], pa.string()), none, none
    lengths = words.ends - words.starts
    to = np.concatenate(([0], np.cumsum(lengths + 1)))
    plain = np.empty(to[-1], np.uint8)
    plain[np.arange(lengths.sum()) + np.repeat(np.arange(n), lengths)] = LOWER[words.data[KIND[words.data] == 0]]
    plain[to[1:] - 1] = np.where(words.joined, ord(" "), ord("\n"))

    new_row = np.diff(words.row, prepend=-1) > 0
    pairs = scramble(words.hashes[:-1] * STEP + words.hashes[1:])
    cut = new_row.copy()
    cut[:-1] |= (pairs % np.uint64(CHUNK_WORDS) == 0) & ~new_row[1:]
    first = np.flatnonzero(cut)
    cut |= (np.arange(n) - first[np.cumsum(cut) - 1]) % MOST_WORDS == 0
    first = np.flatnonzero(cut)
    last = np.append(first[1:], n)
    # The words after a chunk that are still in the piece of its last word.
    piece = np.concatenate(([0], np.cumsum(~words.joined[:-1]), [-1] * LONGEST))
    extra = (piece[last[:, None] + np.arange(LONGEST - 1)] == piece[last - 1, None]).sum(1)
    return words.row[first], strings(plain, to[first], to[last + extra] - 1), last - first, extra


def parse(docs: DataFrame, text: str = "text", group: str = "lang") -> DataFrame:
    """The dictionary of distinct chunks: lang, chunk, own, extra and how often each occurs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, chunks, own, extra = chunks_of(batch.column(1))
            columns = [batch.column(0).take(pa.array(rows)), chunks, pa.array(own, pa.int32()), pa.array(extra, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "own", "extra"])

    named = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    found = named.mapInArrow(cut, "lang string, chunk string, own int, extra int")
    return found.groupBy("lang", "chunk", "own", "extra").agg(F.count("*").alias("times"))


def run_hashes(words: Words, langs: pa.StringArray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words and its language, also of runs that are no phrases."""
    of_lang = {name: zlib.crc32(name.encode()) for name in langs.unique().to_pylist()}
    own = np.array([of_lang[name] for name in langs.to_pylist()], np.uint64)[words.row]
    count = max(0, len(own) - size + 1)
    return chain([own[:count], *(words.hashes[i : i + count] for i in range(size))])


def bitmap_of(phrases: DataFrame, size: int) -> np.ndarray:
    """One bit for each hash of the phrases, all of ``size`` words, in a bitmap for that many."""
    bits = int(min(MOST_BITS, max(2**16, 2 ** (phrases.count() * BITS_EACH).bit_length())))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch.column(1))
            # One phrase a row: the runs that begin a row are whole phrases.
            hashes = run_hashes(words, batch.column(0), size)[::size] % np.uint64(bits)
            places = hashes.astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places >> 3), pa.array(1 << (places & 7))], ["byte", "bit"])

    marked = phrases.select("lang", "phrase").mapInArrow(mark, "byte bigint, bit bigint")
    found = marked.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(bits // 8, np.uint8)
    out[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def count_phrases(dictionary: DataFrame, size: int, parts: np.ndarray | None) -> DataFrame:
    """lang, phrase and f of runs of ``size`` words whose parts (one word shorter) are in the bitmap."""
    known = dictionary.sparkSession.sparkContext.broadcast(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, chunks, own, times = batch.columns
            words = Words.of(chunks)
            n = len(words.row) - size + 1
            if n < 1:
                continue
            place = np.arange(len(words.row)) - np.searchsorted(words.row, np.arange(len(chunks)))[words.row]
            phrase = (place < own.to_numpy()[words.row])[:n]
            for i in range(size - 1):
                phrase &= words.joined[i : i + n]
            if size > 1:
                hashes = run_hashes(words, lang, size - 1) % np.uint64(8 * len(known.value))
                frequent = known.value[hashes >> np.uint64(3)] >> (hashes & np.uint64(7)).astype(np.uint8) & 1 == 1
                phrase &= frequent[:-1] & frequent[1:]
            at = np.flatnonzero(phrase)
            rows = pa.array(words.row[at])
            found = pa.table({
                "lang": lang.take(rows), "phrase": strings(words.data, words.starts[at], words.ends[at + size - 1]),
                "times": times.take(rows),
            })
            summed = found.group_by(["lang", "phrase"], use_threads=False).aggregate([("times", "sum")])
            yield from summed.rename_columns(["lang", "phrase", "times"]).combine_chunks().to_batches()

    found = dictionary.select("lang", "chunk", "own", "times").mapInArrow(count, "lang string, phrase string, times bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("times").alias("f"))


def frequent_phrases(dictionary: DataFrame, least: int) -> list[DataFrame]:
    """For one to LONGEST words: lang, phrase and f of the phrases that occur ``least`` times."""
    found: list[DataFrame] = []
    for size in range(1, LONGEST + 1):
        parts = bitmap_of(found[-1], size - 1) if found else None
        counted = count_phrases(dictionary, size, parts).filter(F.col("f") >= least)
        found.append(stage(dictionary.sparkSession, counted, f"phrases-{size}"))
    return found


def without_parts(found: list[DataFrame]) -> DataFrame:
    """Phrases of two words or more that no longer one contains each time they occur.

    A phrase inside a longer one is also inside one that is longer by one word
    and at least as frequent.
    """
    cut = lambda phrase, first, n: F.array_join(F.slice(F.split(phrase, " "), first, n), " ")
    kept = []
    for size in range(2, LONGEST + 1):
        own = found[size - 1]
        if size < LONGEST:
            parts = F.explode(F.array(cut("phrase", 1, size), cut("phrase", 2, size)))
            longer = found[size].select("lang", parts.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("inside"))
            own = own.join(longer, ["lang", "phrase"], "left").filter("inside IS NULL OR inside < f")
        kept.append(own.select("lang", "phrase", F.col("f").alias("a"), F.lit(size).alias("size")))
    return reduce(DataFrame.unionByName, kept)


def lowest_cuts(phrases: DataFrame, found: list[DataFrame], totals: DataFrame) -> DataFrame:
    """Phrases with l, r, n and score of the cut at which their parts attract each other least."""
    words = F.split("phrase", " ")
    join = lambda first, n: F.array_join(F.slice(words, first, n), " ")
    k = F.col("k")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", join(F.lit(1), k)).withColumn("rest", join(k + 1, F.col("size") - k))
    known = reduce(DataFrame.unionByName, found[:-1])
    left = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    both = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    exact = "CAST(a AS DECIMAL(19)) * 1000 * CAST(n AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"
    scored = both.withColumn("score", F.expr(exact).cast("bigint"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("at"))
    return lowest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2_000, text: str = "text", group: str = "lang") -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases of 2 to 5 words.

    Pieces of text end at ``.,;:!?`` and line ends, words at spaces and tabs. A
    phrase must occur ``a >= least`` times; it scores 1000 * a * n / (l * r),
    rounded down, where n counts the language's words and l and r its two parts, cut
    where that is lowest. Phrases that always stand inside a longer one are left
    out. Ties rank by a, then by phrase. Null texts have no words, a null
    language is ``und``, and repeated rows count each time.
    """
    spark = docs.sparkSession
    dictionary = stage(spark, parse(docs, text, group), "text-chunks")
    found = frequent_phrases(dictionary, least)
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    scored = stage(spark, lowest_cuts(without_parts(found), found, totals), "scored-phrases")
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    heat = F.pmod(F.xxhash64("phrase"), F.lit(HEATS))
    best = scored.withColumn("heat", heat).withColumn("place", F.row_number().over(Window.partitionBy("lang", "heat").orderBy(*order)))
    ranked = best.filter(F.col("place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
