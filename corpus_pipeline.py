"""A training corpus from documents, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bpe, language_id
from paceline.llm.batches import send_small_batches
from paceline.llm.jaccard_join import similar_documents
from paceline.llm.passage_dedup import remove_repeated_passages
from paceline.llm.queries import WORD_TOKENIZER, table, tokenizer_file
from paceline.llm.source_mix import document_sizes, mix_sources, source_targets
from paceline.sources.tables import stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the label ``lang`` stays as it is."""
    send_small_batches(spark)
    judged = language_id.identify(docs, language_id.train(docs))
    return judged.filter(~F.col("lang_rejected")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group whose texts share 80% of their five-word shingles."""
    send_small_batches(spark)
    groups = similar_documents(docs, size=5, percent=80)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document holds; documents left empty go."""
    send_small_batches(spark)
    cut = remove_repeated_passages(docs)
    return (
        cut.filter(F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*docs.columns)
    )


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    sizes = stage(spark, document_sizes(docs), "mix-sizes")
    targets = stage(spark, source_targets(sizes), "mix-targets")
    copies = mix_sources(sizes, targets).select("doc_id")
    return docs.join(copies, "doc_id").select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, next to its id, source and language."""
    send_small_batches(spark)
    definition = tokenizer_file(WORD_TOKENIZER)
    ids = docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), definition).alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("source_mix", mixed_by_source),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
