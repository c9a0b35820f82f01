"""The text jobs over a folder of tables, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import language, lattice, lines, mixing, near_text, phrases, quality, search, secrets, tokens, warc, web_text
from tidemark.llm.common import table


def quality_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_verdicts(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of every document, and when."""
    return mixing.mix_report(table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines removed that other documents also hold."""
    return lines.line_digests(table(spark, folder, "documents"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to archives and listed from them."""
    return warc.archived_pages(table(spark, folder, "pages"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return web_text.page_texts(table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.held_out_predictions(table(spark, folder, "documents"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return lattice.near_duplicate_vectors(table(spark, folder, "embeddings"))


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_text.near_duplicate_groups(table(spark, folder, "documents")).drop("doc_key")


def word_tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document, encoded and decoded again."""
    return tokens.token_digests(table(spark, folder, "documents"), word_tokenizer_path())


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return secrets.secret_digests(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases whose words stand together more often than chance, by language."""
    return phrases.collocations(table(spark, folder, "documents"))
