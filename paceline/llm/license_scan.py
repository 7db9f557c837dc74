"""Find licence names and notices in texts by diagonal voting.

Every pair of neighbouring words is joined to the places where a template has
that pair. Matches of one template that belong together lie on one diagonal:
the place in the text minus the place in the template is the same. Diagonals
are counted, neighbouring ones merged (a word more or less shifts the rest by
one), and the spans with enough votes stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 2

# Names that count wherever they stand in full: phrase, label.
NAMES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

# Openings of public licence notices, matched with small differences: text, label.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("you may not use this file except in compliance with the license", "apache"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this work is licensed under a creative commons attribution", "cc"),
]


def templates(spark: SparkSession, names: list = NAMES, notices: list = NOTICES) -> DataFrame:
    """One row for each word pair of each template: template, label, exact, pairs, at, gram."""
    rows = [(i, label, i < len(names), text) for i, (text, label) in enumerate([*names, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, phrase string")
    words = F.split("phrase", " ")
    return table.select(
        "template", "label", "exact", (F.size(words) - GRAM + 1).alias("pairs"), F.posexplode(grams(words))
    ).withColumnsRenamed({"pos": "at", "col": "gram"})


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters a-z, digits and anything beyond ASCII."""
    return F.filter(F.split(F.lower(text), WORD_BREAK), lambda w: w != "")


def grams(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words."""
    return F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.xxhash64(a, b),
    )


def license_spans(docs: DataFrame, text: str = "text", max_shift: int = 2, min_votes: float = 0.6) -> DataFrame:
    """Verified spans: doc_id, template, label, exact, first_word, last_word, coverage.

    ``first_word`` and ``last_word`` are where the span starts and where its
    last word pair starts, counting the text's words from 0.
    """
    pairs = docs.select("doc_id", words_of(F.col(text)).alias("words")).select("doc_id", F.posexplode(grams(F.col("words"))))
    hits = pairs.join(F.broadcast(templates(docs.sparkSession)), F.col("col") == F.col("gram"))
    diagonals = (
        hits.withColumn("diagonal", F.col("pos") - F.col("at"))
        .groupBy("doc_id", "template", "label", "exact", "pairs", "diagonal")
        .agg(F.size(F.collect_set("at")).alias("votes"), F.min("pos").alias("low"), F.max("pos").alias("high"))
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along)
    fresh = F.when(F.col("exact") | gap.isNull() | (gap > max_shift), 1).otherwise(0)
    merged = (
        diagonals.withColumn("fresh", fresh)
        .withColumn("span", F.sum("fresh").over(along))
        .groupBy("doc_id", "template", "label", "exact", "pairs", "span")
        .agg(F.sum("votes").alias("votes"), F.min("low").alias("first_word"), F.max("high").alias("last_word"))
    )
    coverage = F.least(F.col("votes") / F.col("pairs"), F.lit(1.0))
    return merged.withColumn("coverage", coverage).filter(
        F.when(F.col("exact"), F.col("votes") == F.col("pairs")).otherwise(F.col("coverage") >= min_votes)
    )


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: word count, named licences, all labels and a score.

    ``n_base`` counts the places of the plain names, ``first_word`` and
    ``last_word`` are the smallest and largest of them, ``base_labels`` and
    ``labels`` list labels of the names and of everything found. ``score`` is
    the best coverage of a template. Without a match, labels are empty, the
    places null and the score 0; so it is for null and empty texts, which have
    no words. Repeated ids are scanned as one document with one count.
    """
    n_words = F.size(words_of(F.coalesce(F.col(text), F.lit(""))))
    counted = docs.groupBy("doc_id").agg(F.max(n_words.cast("long")).alias("n_words"))
    named = F.col("exact")
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = license_spans(docs.select("doc_id", text), text).groupBy("doc_id").agg(
        F.count_if(named).alias("n_base"),
        F.min(F.when(named, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(named, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("coverage").alias("score"),
    )
    return counted.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
