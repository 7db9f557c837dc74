"""Phrase mining against counting every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from paceline.llm.phrases import chunks_of, collocations

SCHEMA = "doc_id bigint, text string, lang string, rank int, f int"
ODD = [None, "", " \t\n", ".,;", "É A.b\tc", "word " * 3_000]


def made_up_texts(n):
    """Texts of few words, some of which like to stand together; every tenth text comes twice."""
    rng = random.Random(5)
    words = ["A", "b", "c", "dd", "é", "New", "york", "city"]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts.append(rng.choice(["new York city", "dd é", *words]))
            parts.append(rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]))
        texts.append("".join(parts))
    return texts + texts[::10]


def expected(rows, least, top):
    found = {}
    for text, lang in rows:
        f = found.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            f.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        many = {p: c for p, c in f.items() if c >= least}
        scored = []
        for p, a in many.items():
            inside = any(c >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in many.items())
            if len(p) > 1 and not inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -s))
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    texts = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(made_up_texts(300) + ODD)]
    docs = spark.createDataFrame([(i, t, lang, 0, 0) for i, (t, lang) in enumerate(texts)], SCHEMA)
    for least, top in ((20, 2_000), (5, 30)):
        got = sorted(tuple(r) for r in collocations(docs, least, top).collect())
        assert got and got == expected(texts, least, top)


def test_chunks_hold_every_word_once():
    texts = [*made_up_texts(50), *ODD]
    row, chunks, own, extra = chunks_of(pa.array(texts))
    for i, text in enumerate(texts):
        words = []
        for c, n, e in zip(*(np.asarray(x)[row == i] for x in (chunks, own, extra))):
            assert len(c.split()) == n + e
            words += c.split()[:n]
        assert words == re.findall(r"[^ \t.,;:!?\n-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_of_nothing(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
