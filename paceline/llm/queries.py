"""Each operator applied to its whole table in a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bpe, language_id, top_products
from paceline.llm.chat_format import conversation_digests, format_conversations
from paceline.llm.html_blocks import extract_pages, trained_labeller
from paceline.llm.jaccard_join import similar_documents
from paceline.llm.license_scan import scan_licenses
from paceline.llm.passage_dedup import remove_repeated_passages
from paceline.llm.phrases import collocations
from paceline.llm.quality_rules import apply_quality_rules
from paceline.llm.source_mix import words_taken
from paceline.llm.vector_graph import nearest_by_graph

WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = apply_quality_rules(table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kept_text_share",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    return extract_pages(pages, trained_labeller()).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return words_taken(table(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal sets of word shingles."""
    return similar_documents(table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = tokenizer_file(WORD_TOKENIZER)
    encoded = table(spark, data_dir, "documents").select("doc_id", bpe.encode(F.col("text"), definition).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), definition))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    rows = table(spark, data_dir, "embeddings").filter(top_products.usable(F.col("embedding")))
    vectors = rows.select("vec_id", top_products.whole_numbers(F.col("embedding")).alias("vector"))
    return top_products.top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold already."""
    docs = table(spark, data_dir, "documents")
    return remove_repeated_passages(docs).select("doc_id", "text", "kept_spans")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the result."""
    definition = tokenizer_file(CHAT_TOKENIZER)
    return conversation_digests(format_conversations(turns, definition), definition)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases whose words attract each other most."""
    return collocations(table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one, by inner product."""
    rows = table(spark, data_dir, "embeddings").filter(top_products.usable(F.col("embedding")))
    vectors = rows.filter(F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_graph(vectors, vectors.filter("vec_id % 20 = 0"), 20)
