"""Approximate nearest neighbours by inner product, on pruned neighbour graphs.

Vectors are dealt into shards of bounded size. Each shard becomes a directed
graph: the search for a new vector among those already linked proposes its
neighbours, and of these only ones in different directions stay, as a neighbour
that lies much closer to a kept one can be reached through it. Every query walks
every shard from a few entry points, always on from the best vectors met so far.

Equal vectors share one node, so thousands of copies neither fill a
neighbourhood nor hide what lies behind them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.sources.tables import stage

# Distinct vectors of a shard, and queries that walk it in one piece of work.
SHARD = 8_192
QUERIES_AT_ONCE = 4_096
# Edges of a node, vectors that a walk keeps in view when linking and when asked, and nodes it leaves at once.
DEGREE = 32
LINKING_VIEW = 64
ASKING_VIEW = 128
STEP = 4
# A candidate goes if a kept neighbour is nearer to it than the node is by this factor.
RELAXED = 1.2
# Rows of a matrix that are worked on together.
TOGETHER = 512
NODES = "part int, node int, ids array<bigint>, vector array<double>, edges array<int>"
FOUND = "query_id bigint, vec_id bigint, score double"


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def on_a_sphere(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled and with one more component that makes them equally long.

    Then the nearest points of a query are those with the largest inner product.
    """
    scaled = vectors / np.abs(vectors).max(initial=1e-300)
    squares = (scaled**2).sum(1)
    longest = squares.max(initial=1e-300)
    rest = np.sqrt(np.maximum(longest - squares, 0))
    return (np.column_stack([scaled, rest]) / math.sqrt(longest)).astype(np.float32)


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own list of points."""
    return np.matmul(points, queries[:, :, None])[:, :, 0]


def walk(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, view: int) -> np.ndarray:
    """For each query, the best nodes met on its walk through the graph, best first; -1 fills up.

    Walks start at the best of the first nodes.
    """
    size, count = len(edges), len(queries)
    entries = min(view, size)
    close = queries @ points[:entries].T
    order = np.argsort(-close, axis=1)
    best = np.full((count, view), -1)
    score = np.full((count, view), -np.inf, np.float32)
    best[:, :entries], score[:, :entries] = order, np.take_along_axis(close, order, 1)
    # A last column takes the marks of missing edges.
    seen = np.zeros((count, size + 1), bool)
    seen[:, :entries] = seen[:, size] = True
    # Most entry points are far off; only the best of them are left along their edges.
    left = np.zeros((count, view), bool)
    left[:, STEP * 2 :] = True
    left[:, entries:] = True
    going = np.arange(count)
    while len(going):
        open_ = ~left[going]
        turn = np.argsort(left[going], axis=1, kind="stable")[:, :STEP]
        real = np.take_along_axis(open_, turn, 1)
        nodes = np.where(real, np.take_along_axis(best[going], turn, 1), size)
        left[going[:, None], turn] = True
        beyond = np.vstack([edges, np.full((1, edges.shape[1]), -1, edges.dtype)])[nodes].reshape(len(going), -1)
        beyond = np.sort(np.where(beyond < 0, size, beyond), axis=1)
        new = ~seen[going[:, None], beyond]
        new[:, 1:] &= beyond[:, 1:] != beyond[:, :-1]
        seen[going[:, None], beyond] = True
        found = np.where(new, products(queries[going], points[np.minimum(beyond, size - 1)]), -np.inf)
        every = np.hstack([score[going], found])
        top = np.argsort(-every, axis=1, kind="stable")[:, :view]
        score[going] = np.take_along_axis(every, top, 1)
        ids = np.take_along_axis(np.hstack([best[going], beyond]), top, 1)
        best[going] = np.where(np.isfinite(score[going]), ids, -1)
        left[going] = np.take_along_axis(np.hstack([left[going], ~new]), top, 1)
        going = going[~left[going].all(axis=1)]
    return best


def diverse(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most DEGREE of each node's candidates (-1: none), near ones in different directions first."""
    out = np.full((len(nodes), DEGREE), -1, np.int32)
    for at in range(0, len(nodes), TOGETHER):
        own = nodes[at : at + TOGETHER]
        some = np.sort(candidates[at : at + TOGETHER], axis=1)
        bad = (some < 0) | (some == own[:, None])
        bad[:, 1:] |= some[:, 1:] == some[:, :-1]
        there = points[np.maximum(some, 0)]
        far = np.where(bad, np.inf, 1 - products(points[own], there))
        rows = np.arange(len(own))
        alive = ~bad
        for place in range(DEGREE):
            pick = np.where(alive, far, np.inf).argmin(axis=1)
            real = alive[rows, pick]
            if not real.any():
                break
            out[at + rows[real], place] = some[rows, pick][real]
            between = 1 - products(there[rows, pick], there)
            alive &= ~((RELAXED**2 * between <= far) & real[:, None])
            alive[rows, pick] = False
    return out


def link_back(points: np.ndarray, edges: np.ndarray, sources: np.ndarray) -> None:
    """Give every new edge its opposite; nodes with too many edges keep diverse ones."""
    source = np.repeat(sources, DEGREE)
    target = edges[sources].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = (points[source] * points[target]).sum(1)
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    # Of very many new edges to one node the nearest are candidates.
    kept = place < 3 * DEGREE
    extra = np.full((len(nodes), min(3 * DEGREE, counts.max(initial=0))), -1)
    extra[np.repeat(np.arange(len(nodes)), counts)[kept], place[kept]] = source[kept]
    edges[nodes] = diverse(points, nodes, np.hstack([edges[nodes], extra]))


def linked(points: np.ndarray) -> np.ndarray:
    """The graph over the points: DEGREE edges of each node, -1 where it has fewer."""
    size = len(points)
    edges = np.full((size, DEGREE), -1, np.int32)
    done = min(size, LINKING_VIEW)
    start = np.arange(done)
    edges[:done] = diverse(points, start, np.tile(start, (done, 1)))
    while done < size:
        # As many again as are linked already, so that the graph is good enough to search.
        new = np.arange(done, min(size, 2 * done, done + 2 * TOGETHER))
        for at in range(0, len(new), TOGETHER):
            some = new[at : at + TOGETHER]
            edges[some] = diverse(points, some, walk(points, edges[:done], points[some], LINKING_VIEW))
        link_back(points, edges, new)
        done = new[-1] + 1
    return edges


def shard_graph(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one shard with their edges: long vectors first, which many queries look for, then in random order."""
    rows = rows.sort_values("ids", key=lambda ids: ids.str[0])
    rows = rows.iloc[np.random.default_rng(0).permutation(len(rows))]
    points = on_a_sphere(matrix(rows["vector"], rows["vector"].str.len().max()))
    # The last component grows as vectors get shorter.
    long = np.argsort(points[:, -1], kind="stable")[: ASKING_VIEW // 2]
    order = np.concatenate([long, np.setdiff1d(np.arange(len(rows)), long)])
    rows, points = rows.iloc[order], points[order]
    return rows.assign(node=np.arange(len(rows)), edges=list(linked(points)))[["part", "node", "ids", "vector", "edges"]]


def build_graphs(vectors: DataFrame, copies: int) -> DataFrame:
    """The index of a table with vec_id and ``vector``: part, node, ids, vector and edges.

    A node stands for all rows with its vector and names the ``copies`` smallest
    of their ids, which is all that a search for fewer neighbours can return.
    Rows must have a vector of finite numbers, not all of them zero.
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("vector").orderBy("vec_id")
    named = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).distinct()
    named = named.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= copies)
    distinct = named.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = stage(spark, distinct, "distinct-vectors")
    parts = max(1, math.ceil(distinct.count() / SHARD))
    dealt = distinct.withColumn("part", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(parts)).cast("int"))
    return stage(spark, dealt.groupBy("part").applyInPandas(shard_graph, NODES), "vector-graphs")


def ask_shard(queries: pd.DataFrame, nodes: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a shard for each query, with exact scores."""
    none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    if queries.empty or nodes.empty:
        return none
    nodes = nodes.sort_values("node")
    width = max(nodes["vector"].str.len().max(), queries["vector"].str.len().max())
    exact, asked = matrix(nodes["vector"], width), matrix(queries["vector"], width)
    edges, points = np.stack(nodes["edges"]), on_a_sphere(exact)
    ids, own = nodes["ids"].to_list(), queries["vec_id"].to_numpy()
    # The length of a query does not change which vectors are nearest to it.
    flat = np.pad(asked / np.abs(asked).max(axis=1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
    found = []
    for at in range(0, len(asked), TOGETHER):
        part = slice(at, at + TOGETHER)
        for query, q, best in zip(own[part], asked[part], walk(points, edges, flat[part], max(ASKING_VIEW, 4 * k))):
            best = best[best >= 0][: 2 * k]
            scores = (exact[best] * q).sum(1)
            rows = [(-s, i) for s, b in zip(scores, best) for i in ids[b] if i != query]
            found += [(query, i, -s) for s, i in sorted(rows)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]) if found else none


def nearest_by_graph(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: about the k nearest other vectors of every query.

    Both tables have vec_id and ``vector`` (finite numbers, not all zero). Scores
    are exact inner products in double precision; equal ones rank by vec_id. Rows
    that share the query's id count as itself, repeated rows count once. A query
    with fewer than k others gets them all.
    """
    graphs = build_graphs(vectors, k + 1)
    parts = (graphs.agg(F.max("part")).first()[0] or 0) + 1
    chunks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).distinct().select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), each(parts).alias("part")
    )
    nodes = graphs.select("*", each(chunks).alias("chunk"))
    best = asked.groupBy("part", "chunk").cogroup(nodes.groupBy("part", "chunk")).applyInPandas(
        lambda a, b: ask_shard(a, b, k), FOUND
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
