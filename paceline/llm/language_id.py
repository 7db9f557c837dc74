"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed three-byte subwords; a
linear layer and a softmax turn it into one probability per language. The model
is trained by stochastic gradient descent on a bounded sample of labelled
texts. Confidence is calibrated on texts that training has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.batches import slices

BUCKETS = 1 << 13
LETTER = regex.compile(r"\p{L}")
# ASCII bytes that are not letters separate words; bytes of other scripts stay.
PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
BYTES_AT_ONCE = 1_000_000
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """Buckets of all three-byte pieces of the lower-cased text, word borders included."""
    words = b" ".join((" " + text.lower() + " ").encode().translate(PLAIN).split())
    raw = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    code = raw[:-2] * np.uint32(0x1F35) + raw[1:-1] * np.uint32(0x2B0D1) + raw[2:] * np.uint32(0x9E3779B1)
    return (code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS)


def shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text has subwords in, and the share of its subwords in each."""
    codes = subwords(text)
    counts = np.bincount(codes, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found.astype(np.uint16), counts[found].astype(np.float32) / np.float32(max(1, len(codes)))


def averages(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row with all buckets for each text; only few texts at once fit in memory like this."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (found, share) in zip(rows, texts):
        row[found] = share
    return rows


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class LanguageModel:
    """Languages, the score of each subword for each of them, and the calibration."""

    def __init__(self, texts: list[str], langs: list[str], dim: int = 16, epochs: int = 12, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        self.languages = sorted(set(langs))
        if not texts:
            return
        target = np.searchsorted(self.languages, langs)
        # Short pieces next to whole texts, so that short texts are learnt too.
        pieces, owner = list(texts), list(range(len(texts)))
        for i, text in enumerate(texts):
            words = text.split()
            for size in (2, 6, 20):
                at = int(random.integers(0, max(1, len(words) - size + 1)))
                pieces.append(" ".join(words[at : at + size]))
                owner.append(i)
        owner = np.array(owner)
        unseen = owner % 5 == 0
        x, y = [shares(piece) for piece in pieces], target[owner]
        embed = random.normal(0, 1, (BUCKETS, dim)).astype(np.float32)
        layer = np.zeros((dim, len(self.languages)), np.float32)
        rows = np.flatnonzero(~unseen)
        for epoch in range(epochs):
            rate = 2.0 * (1 - epoch / epochs)
            for batch in np.array_split(random.permutation(rows), max(1, len(rows) // 64)):
                seen = averages([x[i] for i in batch])
                hidden = seen @ embed
                error = softmax(hidden @ layer)
                error[np.arange(len(batch)), y[batch]] -= 1
                error /= max(1, len(batch))
                back = error @ layer.T
                layer -= rate * hidden.T @ error
                embed -= 50 * rate * seen.T @ back
        self.table = (embed @ layer).astype(np.float32)
        parts = np.array_split(np.flatnonzero(unseen), 1 + len(x) // 1_000)
        scores = np.concatenate([averages([x[i] for i in part]) @ self.table for part in parts])
        self.sharpness = self.calibrated(scores, y[unseen])

    @staticmethod
    def calibrated(scores: np.ndarray, target: np.ndarray) -> float:
        """The factor on the scores under which unseen labels are most likely."""
        if not len(target):
            return 1.0
        loss = lambda s: -np.log(softmax(scores * s)[np.arange(len(target)), target] + 1e-9).mean()
        return float(min(np.geomspace(0.1, 30, 40), key=loss))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return langs, scores
        for i, text in enumerate(texts):
            if text is None or not LETTER.search(text):
                continue
            codes = subwords(text)
            parts = [self.table[codes[a : a + BYTES_AT_ONCE]].sum(axis=0) for a in range(0, len(codes), BYTES_AT_ONCE)]
            chances = softmax((np.sum(parts, axis=0) / len(codes) * self.sharpness)[None, :])[0]
            best = int(chances.argmax())
            langs[i], scores[i] = self.languages[best], float(chances[best])
        return langs, scores


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_rows: int = 2_000) -> LanguageModel:
    """Fit on at most ``max_rows`` labelled texts, picked by the hash of their id.

    Rows with a null text or language do not count. Without any labelled text,
    the model knows no language and answers ``und``.
    """
    order = [F.xxhash64("doc_id", F.lit(11)), F.col("doc_id"), F.col(text), F.col(lang)]
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    chosen = rows.select("doc_id", F.xxhash64("doc_id", F.lit(11)).alias("_order")).orderBy("_order", "doc_id").limit(max_rows)
    sample = rows.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    found = sample.orderBy(*order).select(text, lang).limit(max_rows).collect()
    return LanguageModel([r[0] for r in found], [r[1] for r in found])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    A text is rejected if it has no letter (null included) or if the calibrated
    chance of its likeliest language is below ``min_score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            langs, scores = shared.value.predict(list(texts))
            yield pd.DataFrame({"lang": langs, "score": scores})

    rejected: Column = (F.col("lang_pred") == UNKNOWN) | (F.col("lang_score") < min_score)
    return (
        docs.withColumn("_found", run(F.col(text)))
        .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")})
        .withColumn("lang_rejected", rejected)
        .drop("_found")
    )
