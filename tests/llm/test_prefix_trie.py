"""The tree of conversation prefixes against one built with dictionaries."""

from __future__ import annotations

import hashlib
import random

from paceline.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, n_convs string"


def expected(conversations):
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
            if d:
                children.setdefault(turns[: d - 1], set()).add(turns[:d])
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, ())),
            sum(n not in children for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up_conversations():
    """Short turns, so that prefixes meet; one long conversation, and a copy of it that goes on."""
    rng = random.Random(6)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "é", "yes", "no"]))
    found = {i: tuple(turn() for _ in range(rng.choice([0, 1, 2, 3, 9, 20]))) for i in range(120)}
    found |= {i: found[7] for i in range(200, 260)}
    found[300] = tuple(turn() for _ in range(150))
    found[-5] = found[300][:70] + found[3]
    return found


def test_every_node_and_its_totals(spark, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 40)
    monkeypatch.setattr(trie, "IDS", 7)
    conversations = made_up_conversations()
    rows = [
        (c, None if i == 0 else i * 3, role or None, text or None, "x")
        for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = trie.prefix_trie(trie.in_order(spark.createDataFrame(rows, SCHEMA)), ids).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(conversations)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(trie.in_order(none), none).count() == 0
