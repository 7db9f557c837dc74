"""Search on vector graphs against all inner products."""

from __future__ import annotations

import numpy as np

from paceline.llm import vector_graph
from paceline.llm.vector_graph import nearest_by_graph

SCHEMA = "vec_id bigint, vector array<float>"


def best(vectors, query, k):
    scores = {i: sum(a * b for a, b in zip(vectors[query], v)) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_most_neighbours_are_found_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 1_500)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(4_000, 24)) * rng.uniform(0.5, 2, (4_000, 1))
    data[1_000:2_000] = 5 * data[1_000]  # a large group of copies, nearest to one another
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], SCHEMA)
    got = nearest_by_graph(table, table.filter("vec_id % 20 = 0"), 20).collect()
    data = data.astype(np.float32).astype(float)
    found = {}
    for r in got:
        assert r.query_id != r.vec_id and abs(r.score - data[r.query_id] @ data[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    scores = data @ data.T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for q in range(0, 4_000, 20):
        assert sorted(found[q]) == list(range(1, 21))
        floor = np.sort(scores[q])[-20]
        hits += sum(scores[q, v] >= floor - 1e-9 for v in found[q].values())
    assert hits >= 0.9 * 20 * 200
    copies = [found[1_000][r] for r in range(1, 21)]
    assert copies == best({1_000: data[1_000], **{i: data[i] for i in range(1_001, 2_000)}}, 1_000, 20)


def test_few_and_repeated_vectors(spark):
    rows = {0: [1.0, 0.0], 1: [1.0, 0.0], 2: [1.0], 3: [-1.0, 2.0], 7: [0.5, 0.5]}
    table = spark.createDataFrame([*rows.items(), (0, [1.0, 0.0])], SCHEMA)
    got = {}
    for r in nearest_by_graph(table, table, 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    padded = {i: [*v, 0.0][:2] for i, v in rows.items()}
    assert {q: [v for _, v in sorted(r)] for q, r in got.items()} == {q: best(padded, q, 20) for q in rows}
    assert nearest_by_graph(table.limit(0), table.limit(0)).count() == 0
