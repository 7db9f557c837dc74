"""Byte-pair encoding and decoding with word ends, merged in batched numpy rounds.

The symbols of many words lie in one flat array. Each round looks all
neighbouring pairs up by binary search in the sorted pair keys, and merges in
every word the pair of lowest rank. Words are encoded once per task and then
remembered.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.llm.batches import slices

WORD_END = "</w>"
WORDS_AT_ONCE = 50_000
WORDS_REMEMBERED = 150_000
NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabularies of this kind."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary read from the text of a tokenizer file.

    Texts are brought to NFC and lower case, split by the file's own pattern
    and encoded word by word. Strings of special tokens are cut out first.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", object)
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + WORD_END] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, np.ndarray] = {t: np.array([i], np.int32) for t, i in self.special.items()}

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each (non-empty) word."""
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data])
        raw = np.frombuffer(b"".join(data), np.uint8)
        ids = self.inner[raw]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self.final[raw[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_owner = [], []
        while len(ids):
            rank = np.full(len(ids), NONE)
            if len(ids) > 1:
                key = ids[:-1] << 32 | ids[1:]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = (self.keys[at] == key) & (owner[:-1] == owner[1:])
                rank[:-1] = np.where(found, self.ranks[at], NONE)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            over = best == NONE
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            # Of overlapping equal pairs, as in a run of one letter, every second one merges.
            chosen = (rank == best) & ~over
            index = np.arange(len(ids))
            run_start = np.maximum.accumulate(np.where(chosen, 0, index + 1))
            chosen &= (index - run_start) % 2 == 0
            ids[chosen] = self.merged[rank[chosen]]
            stay = ~over
            stay[1:] &= ~chosen[:-1]
            ids, owner = ids[stay], owner[stay]
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        ids = ids[np.argsort(owner, kind="stable")].astype(np.int32)
        return np.split(ids, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def words_of(self, text: str) -> list[str]:
        words: list[str] = []
        for i, piece in enumerate(self.cut.split(text)):
            if i % 2:
                words.append(piece)
            elif piece:
                # Lower case letter by letter: a capital sigma does not become a final one.
                lower = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                words += self.split.findall(lower)
        return words

    def learn(self, words: set[str]) -> None:
        fresh = [w for w in words if w not in self.known]
        for i in range(0, len(fresh), WORDS_AT_ONCE):
            part = fresh[i : i + WORDS_AT_ONCE]
            self.known.update(zip(part, self.encode_words(part)))

    def encode(self, text: str) -> np.ndarray:
        words = self.words_of(text)
        self.learn(set(words))
        return np.concatenate([self.known[w] for w in words]) if words else np.empty(0, np.int32)

    def encode_all(self, texts: list[str], chars_at_once: int = 1_000_000) -> list[np.ndarray]:
        """Encode texts in groups, so that their new words are merged together."""
        out: list[np.ndarray] = []
        group: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(self.words_of(text))
            size += len(text)
            if size >= chars_at_once or i == len(texts) - 1:
                self.learn({w for words in group for w in words})
                out += [np.concatenate([self.known[w] for w in ws]) if ws else np.empty(0, np.int32) for ws in group]
                group, size = [], 0
                if len(self.known) > WORDS_REMEMBERED:
                    self.known = {t: np.array([i], np.int32) for t, i in self.special.items()}
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, as the vocabulary has no decoder of its own."""
        return " ".join(self.names[ids])


@lru_cache(maxsize=2)
def loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text; it travels to the tasks inside the functions below."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, definition: str) -> Column:
    """Token ids (array of int) of a text; a null or blank text has none."""

    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = loaded(definition)
        for texts in slices(batches):
            yield pd.Series(model.encode_all(["" if t is None else t for t in texts]), dtype=object)

    return run(text)


def decode(ids: Column, definition: str) -> Column:
    """The text of token ids; no ids, or null, give the empty text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = loaded(definition)
        for rows in slices(batches):
            yield pd.Series(["" if r is None or not len(r) else model.decode(r) for r in rows], dtype=object)

    return run(ids)
