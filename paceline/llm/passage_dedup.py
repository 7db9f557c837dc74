"""Remove passages that repeat across documents, by hashing lines and their clauses.

A unit is what a line break or a punctuation mark ends, as a repeated passage
may start and end inside a line. Units are normalised and
hashed, the digests are grouped over all documents, and the earliest document
that holds a unit keeps it. Elsewhere, runs of repeated units go once they are
long enough; short phrases that any text may use stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paceline.llm.batches import slices
from paceline.sources.tables import passing_tables, stage

ROWS_AT_ONCE = 100_000
UNIT_END = re.compile(r"(?<=[.!?,;:])\s+|\n\s*")


def units_of(text: str) -> list[tuple[int, int]]:
    """Start and end of every unit, with the white space after it."""
    cuts = [0, *(m.end() for m in UNIT_END.finditer(text)), len(text)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def normalised(unit: str) -> str:
    return " ".join(unit.lower().split())


def unit_rows(docs: DataFrame, text: str) -> DataFrame:
    """doc_id, unit, digest and n_chars for the first of each distinct unit of a document."""

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            rows: list[tuple[int, int, int, int]] = []
            for doc_id, body in zip(frame["doc_id"], frame[text]):
                seen = {""}
                for i, (a, b) in enumerate(units_of(body)):
                    unit = normalised(body[a:b])
                    if unit not in seen:
                        seen.add(unit)
                        rows.append((doc_id, i, xxhash.xxh3_64_intdigest(unit) - 2**63, len(unit)))
                if len(rows) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "unit", "digest", "n_chars"]
    rows = docs.filter(F.col(text).isNotNull()).select(F.col("doc_id").cast("bigint"), text)
    return rows.mapInPandas(split, "doc_id bigint, unit int, digest bigint, n_chars int")


def cut_repeats(text: str, repeated: set[int], min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """The text without its long runs of repeated units, and the spans that stay."""
    seen: set[str] = set()
    kept: list[tuple[int, int]] = []
    run: list[tuple[int, int]] = []
    run_words = 0
    for i, (a, b) in enumerate([*units_of(text), (len(text), len(text))]):
        unit = normalised(text[a:b])
        # White space before the first word goes or stays with what follows.
        if a < b and (not unit or i in repeated or unit in seen):
            seen.add(unit)  # ``repeated`` has only its first place
            run.append((a, b))
            run_words += len(unit.split())
            continue
        seen.add(unit)
        if run_words < min_words:
            kept += run
        run, run_words = [], 0
        kept.append((a, b))
    spans: list[tuple[int, int]] = []
    for a, b in kept:
        if spans and spans[-1][1] == a:
            spans[-1] = (spans[-1][0], b)
        elif a < b:
            spans.append((a, b))
    return "".join(text[a:b] for a, b in spans), spans


def remove_repeated_passages(docs: DataFrame, text: str = "text", min_words: int = 25) -> DataFrame:
    """``docs`` with the text cut, and ``kept_spans``: where its pieces stood in the original.

    Documents rank by doc_id: the smallest that holds a unit keeps it. A run of
    repeated units is removed if it has at least ``min_words`` words. Offsets
    count code points. A document that is removed as a whole keeps its row with
    an empty text and no spans; null texts stay null with null spans. Rows that
    repeat an id count as one document.
    """
    spark = docs.sparkSession
    key = ["digest", "n_chars"]
    with passing_tables(spark) as keep:
        units = stage(spark, unit_rows(docs, text), "units")
        first = units.groupBy(*key).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        later = (
            units.join(first.filter("first_id < last_id").drop("last_id"), key)
            .filter("doc_id > first_id")
            .groupBy("doc_id")
            .agg(F.collect_set("unit").alias("_repeated"))
            .withColumnRenamed("doc_id", "_doc_id")
        )
        later = keep(later, "repeated-units")
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    result = StructType([StructField("text", docs.schema[text].dataType), StructField("spans", ArrayType(span))])

    @F.pandas_udf(result)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in slices(batches):
            rows = [
                (None, None) if t is None else cut_repeats(t, set() if r is None else set(r), min_words)
                for t, r in zip(texts, repeated)
            ]
            yield pd.DataFrame(rows, columns=["text", "spans"])

    joined = docs.join(later, F.col("doc_id") == F.col("_doc_id"), "left").withColumn("_cut", cut(text, "_repeated"))
    return joined.withColumns({text: F.col("_cut.text"), "kept_spans": F.col("_cut.spans")}).select(
        *docs.columns, "kept_spans"
    )
