"""Exact top-k search by inner product, pruned a block of documents at a time.

Documents lie in blocks of neighbouring ids. A block's largest and smallest
value of every term bound the score that any document in it can reach. Each
query visits the blocks in falling order of its bounds, scores them through the
block's own vectors, and stops where the bound falls below its k-th score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 128
VECTORS_PER_GROUP = 8_192
QUERIES_PER_GROUP = 4_096
RESULT = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """Neither null nor with a null, infinite or undefined component."""
    limit = F.lit(float("inf"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == limit)
    return vector.isNotNull() & ~F.exists(vector, lambda x: bad(x.cast("double")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole-number components; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def exact_numbers(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Doubles multiply faster, and exactly while sums stay below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float), b.astype(float)) if largest < 2**53 else (a, b)


def best_of_group(queries: pd.DataFrame, docs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best documents of this group for each query, ties to smaller ids."""
    if queries.empty or docs.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    docs = docs.sort_values("vec_id")
    width = max(map(len, [*queries["vector"], *docs["vector"]]))
    q, d = exact_numbers(matrix(queries["vector"], width), matrix(docs["vector"], width))
    own, ids = queries["vec_id"].to_numpy(), docs["vec_id"].to_numpy()
    starts = np.arange(0, len(d), BLOCK)
    high, low = np.maximum.reduceat(d, starts), np.minimum.reduceat(d, starts)
    bound = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    floor = -(2**62)
    score = np.full((len(q), k), floor)
    found = np.full((len(q), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_ = bound[np.arange(len(q)), block] >= score[:, -1]
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            rows = np.flatnonzero(open_ & (block == b))
            part = slice(starts[b], starts[b] + BLOCK)
            new = (q[rows] @ d[part].T).astype(np.int64)
            new[own[rows][:, None] == ids[part][None, :]] = floor
            hopeful = (new >= score[rows, -1:]).any(axis=1)
            rows, new = rows[hopeful], new[hopeful]
            all_scores = np.hstack([score[rows], new])
            all_ids = np.hstack([found[rows], np.broadcast_to(ids[part], new.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            score[rows] = np.take_along_axis(all_scores, top, 1)
            found[rows] = np.take_along_axis(all_ids, top, 1)
    real = score > floor
    return pd.DataFrame({"query_id": np.repeat(own, real.sum(1)), "vec_id": found[real], "score": score[real]})


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score: the k best other vectors of every query.

    Both tables have vec_id and ``vector`` (whole numbers). Queries and vectors
    meet in groups of bounded size, each of which returns k rows a query. Equal
    scores rank by vec_id. A query with fewer than k others gets them all; rows
    that share the query's id count as itself. Shorter vectors end in zeros.
    """
    parts = max(1, math.ceil(vectors.count() / VECTORS_PER_GROUP))
    chunks = max(1, math.ceil(queries.count() / QUERIES_PER_GROUP))
    split = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    docs = vectors.select("vec_id", "vector", split(parts).alias("part"), each(chunks).alias("chunk"))
    asked = queries.select("vec_id", "vector", each(parts).alias("part"), split(chunks).alias("chunk"))
    best = asked.groupBy("part", "chunk").cogroup(docs.groupBy("part", "chunk")).applyInPandas(
        lambda a, b: best_of_group(a, b, k), RESULT
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components as floor(scale * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
