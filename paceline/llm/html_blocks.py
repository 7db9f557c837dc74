"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each block is described by hashed vectors
of its tag path (tags, classes, ids) and of its words, and a bidirectional LSTM
in numpy reads the whole sequence before it labels every block as main text or
not. It is trained on pages that ``page_samples`` lays out in many ways, with
labels known from the layout.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.batches import slices
from paceline.llm.page_samples import sample_page
from paceline.llm.shingles import word_hashes

# Elements whose text runs on inside the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
UNSEEN = frozenset("script style template noscript title textarea select svg math iframe object".split())
# Unseen elements that end, when left open, where a block of the page begins.
BROKEN_OFF = frozenset("select svg math".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote center div dl fieldset figure footer form header hr main nav ol p pre section table ul".split()
)
# The innermost open elements that an opening tag ends, as their end tags may be left out.
IMPLIED_ENDS = (
    dict.fromkeys(BLOCKS, frozenset(["p"]))
    | dict.fromkeys(HEADINGS, HEADINGS | {"p"})
    | {"li": frozenset(["li", "p"]), "option": frozenset(["option"])}
    | dict.fromkeys(["dt", "dd"], frozenset(["dt", "dd", "p"]))
    | dict.fromkeys(["td", "th"], frozenset(["td", "th", "p"]))
    | {"tr": frozenset(["td", "th", "tr", "p"])}
    | dict.fromkeys(["thead", "tbody", "tfoot"], frozenset(["td", "th", "tr", "thead", "tbody", "tfoot", "p"]))
)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A comment, a tag with its attributes, or another declaration. Quoted values may hold ">". What is left open
# runs to the end of the page, so that no character is read again from a later "<".
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
RIGHTS = re.compile("©|copyright", re.IGNORECASE)
# Elements whose content is no markup.
RAW = {tag: re.compile(f"</{tag}\\b", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe")}
PATH_SIZE, WORD_SIZE, NUMBERS, HIDDEN = 256, 32, 8, 16
WIDTH = PATH_SIZE + WORD_SIZE + NUMBERS
CELLS = 32_768  # blocks, padding included, that are labelled together


class Block(NamedTuple):
    path: int  # one bit for each hashed tag and name of the elements around the text
    text: str
    link_chars: int
    tag: str


class OpenElement(NamedTuple):
    tag: str
    path: int


@lru_cache(maxsize=20_000)
def path_bits(tag: str, names: str) -> int:
    bits = 0
    for word in (tag, *(n.lower() for n in NAME.findall(names))):
        bits |= 1 << zlib.crc32(word.encode()) % PATH_SIZE
    return bits


class BlockReader:
    """Collects every block of text with the elements around it, in page order.

    Time grows with the length of the page, however deep or broken its markup is.
    """

    def __init__(self) -> None:
        self.open: list[OpenElement] = []
        self.n_open: Counter[str] = Counter()
        self.unseen = 0
        self.in_link = False
        self.parts: list[str] = []
        self.link_chars = 0
        self.blocks: list[Block] = []

    def read(self, html: str) -> list[Block]:
        at = 0
        while found := MARKUP.search(html, at):
            self.text(html[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if found[1]:
                self.end(tag)
            elif tag:
                self.start(tag, found[3])
                if tag in RAW:
                    close = RAW[tag].search(html, at)
                    at = close.start() if close else len(html)
        self.text(html[at:])
        self.finish_block()
        return self.blocks

    def finish_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            around = self.open[-1] if self.open else OpenElement("", 0)
            self.blocks.append(Block(around.path, text, self.link_chars, around.tag))
        self.parts, self.link_chars = [], 0

    def close_innermost(self) -> str:
        tag = self.open.pop().tag
        self.n_open[tag] -= 1
        self.unseen -= tag in UNSEEN
        return tag

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "a":
                self.in_link = "href" in attributes.lower()
            return
        self.finish_block()
        if self.unseen and tag in BLOCKS:
            while any(self.n_open[t] for t in BROKEN_OFF):
                self.close_innermost()
        ended = IMPLIED_ENDS.get(tag, ())
        while self.open and self.open[-1].tag in ended:
            self.close_innermost()
        if tag in VOID:
            return
        names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
        path = self.open[-1].path if self.open else 0
        self.open.append(OpenElement(tag, path | path_bits(tag, names)))
        self.n_open[tag] += 1
        self.unseen += tag in UNSEEN

    def end(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        self.finish_block()
        if self.n_open[tag]:
            while self.close_innermost() != tag:
                pass

    def text(self, data: str) -> None:
        if data and not self.unseen:
            self.parts.append(data)
            self.link_chars += len(data) * self.in_link


def blocks_of(html: str) -> list[Block]:
    return BlockReader().read(html)


@lru_cache(maxsize=20_000)
def path_vector(path: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(path.to_bytes(PATH_SIZE // 8, "little"), np.uint8), bitorder="little")


def features(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), WIDTH), np.float32)
    if not blocks:
        return out
    n_words = np.array([b.text.count(" ") + 1 for b in blocks])
    hashes = word_hashes("\n".join([b.text for b in blocks]).encode("utf-8", "surrogatepass"))
    codes = (hashes >> np.uint64(59)).astype(np.int64)
    places = np.repeat(np.arange(len(blocks)), n_words) * WORD_SIZE + codes
    counts = np.bincount(places, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / n_words[:, None]
    for row, (path, text, link_chars, tag), n in zip(out, blocks, n_words):
        row[:PATH_SIZE] = path_vector(path)
        row[-NUMBERS:] = (
            min(n, 200) ** 0.5 / 14,
            min(1, link_chars / len(text)),
            text[-1] in ".!?",
            bool(RIGHTS.search(text)),
            tag in HEADINGS,
            tag == "p",
            tag == "li",
            1,
        )
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as (time, page, width), and where they have a block."""
    steps = max(map(len, rows))
    x = np.zeros((steps, len(rows), WIDTH), np.float32)
    real = np.zeros((steps, len(rows), 1), np.float32)
    for i, r in enumerate(rows):
        x[: len(r), i], real[: len(r), i] = r, 1
    return x, real


class BlockLabeller:
    """Two LSTMs, one for each direction, and a logistic layer on both states."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.15, shape).astype(np.float32)
        self.weights = {"out": draw(2 * HIDDEN + 1)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_x": draw(WIDTH, 4 * HIDDEN), f"{way}_h": draw(HIDDEN, 4 * HIDDEN)}

    def run(self, way: str, x: np.ndarray, real: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after every block, and into ``trace`` what gradients need; padding leaves the state at zero."""
        wx, wh = self.weights[f"{way}_x"], self.weights[f"{way}_h"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        inputs = x @ wx
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            z = inputs[t] + h @ wh
            gates = sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before_h, before_c = h, c
            c = (f * c + i * g) * real[t]
            top = np.tanh(c)
            h = o * top
            states[t] = h
            if trace is not None:
                trace.append((t, i, f, o, g, before_h, before_c, top))
        return states

    def scores(self, x: np.ndarray, real: np.ndarray, traces: dict[str, list]) -> tuple[np.ndarray, np.ndarray]:
        ways = [self.run(way, x, real, traces.get(way)) for way in ("ahead", "back")]
        both = np.concatenate([*ways, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        return sigmoid(both @ self.weights["out"]), both

    def gradients(self, x: np.ndarray, real: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        traces: dict[str, list] = {"ahead": [], "back": []}
        score, both = self.scores(x, real, traces)
        error = (score - label) * real[..., 0] / real.sum()
        grads = {"out": np.einsum("tp,tpk->k", error, both)}
        for n, (way, trace) in enumerate(traces.items()):
            into = error[..., None] * self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
            wh = self.weights[f"{way}_h"]
            steps, before = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros((*x.shape[:2], HIDDEN), np.float32)
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, i, f, o, g, before_h, before_c, top in reversed(trace):
                dh = dh + into[t]
                dc = (dc + dh * o * (1 - top**2)) * real[t]
                dz = np.concatenate(
                    [dc * g * i * (1 - i), dc * before_c * f * (1 - f), dh * top * o * (1 - o), dc * i * (1 - g**2)], axis=1
                )
                steps[t], before[t] = dz, before_h
                dh, dc = dz @ wh.T, dc * f
            steps = steps.reshape(-1, 4 * HIDDEN)
            grads |= {f"{way}_x": x.reshape(-1, WIDTH).T @ steps, f"{way}_h": before.reshape(-1, HIDDEN).T @ steps}
        return grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int, seed: int = 6) -> None:
        """Adam over batches of pages given as (features, labels)."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            # Pages of a batch are alike in length, which saves padding.
            lengths = np.array([len(p) for p, _ in pages]) * random.uniform(0.7, 1.4, len(pages))
            batches = np.array_split(np.argsort(lengths), max(1, len(pages) // 32))
            for batch in (batches[i] for i in random.permutation(len(batches))):
                x, real = padded([pages[i][0] for i in batch])
                label = np.zeros(x.shape[:2], np.float32)
                for n, i in enumerate(batch):
                    label[: len(pages[i][1]), n] = pages[i][1]
                step += 1
                rate = 0.01 * (1 - epoch / epochs)
                for k, g in self.gradients(x, real, label).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                    self.weights[k] -= rate * mean[k] / (1 - 0.9**step) / size

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks are main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: -len(pages[i]))
        at = 0
        while at < len(order):
            part = order[at : at + max(1, min(64, CELLS // len(pages[order[at]])))]
            at += len(part)
            score, _ = self.scores(*padded([pages[i] for i in part]), {})
            for n, i in enumerate(part):
                out[i] = score[: len(pages[i]), n] > 0.5
        return out


def trained_labeller(n_pages: int = 3_000, epochs: int = 10, seed: int = 1) -> BlockLabeller:
    """A labeller fitted on ``n_pages`` sample pages."""
    random = Random(seed)
    pages = []
    for _ in range(n_pages):
        html, main = sample_page(random)
        blocks = blocks_of(html)
        pages.append((features(blocks), np.array([b.text in main for b in blocks], np.float32)))
    labeller = BlockLabeller()
    labeller.fit(pages, epochs)
    return labeller


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The main blocks of a page, one a line; empty if there are none, or for null.

    White space inside a block becomes one space, character references are
    decoded, and broken markup is read as far as it goes.
    """

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in slices(batches):
            blocks = [blocks_of(p or "") for p in pages]
            keep = labeller.label([features(b) for b in blocks])
            texts = ["\n".join(b.text for b, k in zip(bs, ks) if k) for bs, ks in zip(blocks, keep)]
            yield pd.Series(texts, dtype=object)

    return run(html)


def extract_pages(pages: DataFrame, labeller: BlockLabeller, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, its main text, and ``n_chars``, the code points of that."""
    return pages.withColumn("text", main_text(F.col(html), labeller)).withColumn("n_chars", F.length("text").cast("long"))
