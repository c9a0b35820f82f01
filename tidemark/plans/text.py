"""Jobs over free-text notes: reading, tokenising and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text as TX
from ..session import configure
from ..sources.tables import note_lines

# Java-style split on the single space as a SQL expression over ``{col}``.
SPLIT_SQL = (
    "CASE WHEN {col} = '' THEN array('') "
    "WHEN rtrim({col}) = '' THEN CAST(array() AS array<string>) "
    "ELSE split(rtrim({col}), ' ', -1) END"
)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all note lines."""
    configure(spark)
    return TX.word_count(note_lines(spark, folder))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """At every word occurrence, the count of that word so far."""
    configure(spark)
    return TX.running_word_count(note_lines(spark, folder))


def udtf_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split by a table function called laterally from SQL."""
    configure(spark)
    note_lines(spark, folder).createOrReplaceTempView("note_lines_for_split")
    return spark.sql(
        f"""
        SELECT n.line_id, CAST(t.pos AS INT) AS pos, t.word,
               CAST(octet_length(encode(t.word, 'UTF-16BE')) / 2 AS INT) AS length
        FROM note_lines_for_split n,
             LATERAL posexplode({SPLIT_SQL.format(col='n.line')}) AS t(pos, word)
        """
    )


def udtf_left_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``udtf_lateral`` but keeping lines with no token; outputs
    renamed ``a`` (the token) and ``b`` (its length)."""
    configure(spark)
    note_lines(spark, folder).createOrReplaceTempView("note_lines_for_split")
    return spark.sql(
        f"""
        SELECT line_id, CAST(pos AS INT) AS pos, a,
               CAST(octet_length(encode(a, 'UTF-16BE')) / 2 AS INT) AS b
        FROM note_lines_for_split
        LATERAL VIEW OUTER posexplode({SPLIT_SQL.format(col='line')}) t AS pos, a
        """
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the notes files, with file name and line number."""
    configure(spark)
    return note_lines(spark, folder).select("file_name", "line_no", "line")


def tokens_with_length(spark: SparkSession, folder: str) -> DataFrame:
    """Token rows with UTF-16 length, through the DataFrame API."""
    configure(spark)
    return TX.words_with_length(note_lines(spark, folder)).select(
        "line_id", "pos", "word", F.col("length")
    )
