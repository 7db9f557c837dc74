"""Vector search against brute force, and main text of pages laid out here."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.llm.html_blocks import blocks_of, extract_pages, features, trained_labeller
from paceline.llm.top_products import top_products, usable, whole_numbers


def test_top_products_match_brute_force(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.integers(-9, 9, (700, 6)).tolist()
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    got = top_products(table, table.filter("vec_id % 50 = 0"), 5).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    for q in range(0, 700, 50):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, -s) for s, i in scores]


def test_few_and_unusable_vectors(spark):
    rows = [(0, [0.5, 1.0]), (50, [0.1, -0.1]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").filter(usable(F.col("embedding")))
    vectors = table.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    got = top_products(vectors, vectors, 5).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in got} == {(0, 50, 128 * 25 - 256 * 26), (50, 0, 128 * 25 - 256 * 26)}
    assert top_products(vectors.limit(0), vectors.limit(0), 5).count() == 0


@pytest.fixture(scope="module")
def labeller():
    return trained_labeller()


def test_main_text(spark, labeller):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)).capitalize() + "."
    title, one, two = text(5), text(40), text(25)
    page = f"""<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body>
      <nav><ul><li><a href="/a">News</a></li><li><a href="/b">Shop</a></li></ul></nav><!-- <p>no</p> -->
      <div class="ad">{text(6)}</div><article><h1>{title}</h1><p>{one.replace(" ", "&nbsp; ", 1)}<p>{two} &amp; &lt;</p></article>
      <div class="comments"><h3>Comments</h3><p>{text(12)}</p></div><footer>&copy; {text(4)}</footer></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div <<p></")], "page_id bigint, html string")
    got = {r.page_id: r for r in extract_pages(pages, labeller).collect()}
    assert got[1].text == f"{title}\n{one}\n{two} & <" and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""


ONE = "The council met on Tuesday to discuss the new bridge. Several members asked for more time."
TWO = "Engineers expect the work to take two years. Until then, buses will use the old road along the river."
HAND_WRITTEN = {
    "no class names": (
        f"<div><a href=/>Home</a> <a href=/n>News</a> <a href=/s>Sport</a></div><div><h1>New bridge delayed</h1><p>{ONE}</p>"
        f"<p>{TWO}</p><ul><li>Cost: 3 million<li>Length: 200 m</ul></div><div>© 2021 The Daily</div>",
        ["New bridge delayed", ONE, TWO, "Cost: 3 million", "Length: 200 m"],
    ),
    "table layout, open cells": (
        f"<table width=800><tr><td><a href=/>Home</a><br><a href=/n>News</a><br><a href=/s>Sport</a><td><font size=5>"
        f"New bridge delayed</font><p>{ONE}<p>{TWO}<tr><td colspan=2>Copyright 2003 The Daily</table>",
        ["New bridge delayed", ONE, TWO],
    ),
    "joined names": (
        f'<div id="siteNav"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div id=bodyContent>'
        f'<h1>New bridge delayed</h1><p>{ONE}</p><h2>Schedule</h2><p>{TWO}</p></div><div id="footer">Last edited on 3 May</div>',
        ["New bridge delayed", ONE, "Schedule", TWO],
    ),
    "only text": (f"<h1>New bridge delayed</h1><p>{ONE}</p><p>{TWO}</p>", ["New bridge delayed", ONE, TWO]),
}


@pytest.mark.parametrize("layout", HAND_WRITTEN)
def test_pages_the_training_layouts_did_not_make(layout, labeller):
    """Made-up news pages."""
    body, expected = HAND_WRITTEN[layout]
    blocks = blocks_of(f"<html><body>{body}</body></html>")
    kept = labeller.label([features(blocks)])[0]
    assert [b.text for b, k in zip(blocks, kept) if k] == expected


@pytest.mark.parametrize("piece", ["<a ", "<li>x", "<tr><td>x", '<a "> " ', "<!-", "<div>", "<div></b></p>", "<a href='", "<svg><p>x"])
def test_reading_time_grows_with_length(piece):
    def seconds(size):
        html = piece * (size // len(piece))
        start = time.process_time()
        blocks_of(html)
        return time.process_time() - start

    assert seconds(1_600_000) < 40 * max(seconds(200_000), 0.01)


def test_left_out_end_tags():
    blocks = blocks_of("<ul class=menu><li>a<li>b</ul><table><tr><td><p>c<td>d<tr><td>e</table><svg><text>no</text><p>f")
    assert [(b.text, b.tag) for b in blocks] == [("a", "li"), ("b", "li"), ("c", "p"), ("d", "td"), ("e", "td"), ("f", "p")]
    assert blocks[0].path == blocks[1].path and blocks[3].path == blocks[4].path


def test_broken_markup_is_read_to_the_end():
    assert [b.text for b in blocks_of("<p>a < b<p>c <b>d<script>x<y")] == ["a < b", "c d"]
    assert blocks_of('<a title="x > y">z</a>')[0].text == "z"
