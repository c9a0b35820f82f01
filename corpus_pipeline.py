"""From raw documents to a tokenized training mix, stage by stage.

Each stage takes the documents the one before has kept; ``run`` writes every
stage's result as a table in the shared working folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, lines, mixing, near_text, tokens
from tidemark.llm.common import stored, table, with_places
from tidemark.llm.jobs import word_tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language; fill in the predicted one where none is given."""
    found = language.identified(docs, language.fit(docs))
    return (
        found.filter(F.col("lang_pred") != language.UNDETERMINED)
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*docs.columns)
    )


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that other documents hold too; documents left without a letter or digit go."""
    kept = lines.drop_duplicate_lines(docs).filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_text.one_per_group(docs)


def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight, one row per copy, in training order."""
    return mixing.training_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix, in its stored order: ``doc_id`` and ``ids``."""
    placed, order = with_places(docs)
    return tokens.encoded(placed, word_tokenizer_path(), order)


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near copies", one_of_near_copies),
    ("mix", training_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
