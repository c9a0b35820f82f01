"""Tokenising and counting words of text lines.

Tokens follow Java's ``split(" ")``: split on the single space, keep leading
and inner empty tokens, drop trailing ones.  Words are compared exactly
(case and Unicode form matter).  Counting aggregates partially before the
shuffle, so a very frequent word never gathers its raw occurrences in one
task; the running count per word is a bucketed prefix scan for the same
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import split_tokens, utf16_length
from .scan import Scan, bucket_width, prefix_scan


def tokens(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(split_tokens(text)).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return (
        df.select(F.explode(split_tokens(text)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def running_word_count(
    df: DataFrame, text: str = "line", line_order: str = "line_id", width: int | None = None
) -> DataFrame:
    """At each token occurrence, how often its word was seen so far, in
    (line, position) order."""
    t = tokens(df, text, (line_order,))
    w = width if width is not None else bucket_width(df, line_order)
    out = prefix_scan(
        t, ["word"], [F.col(line_order), F.col("pos")], line_order, [Scan("cnt", "count", F.lit(1))], w
    )
    return out.select(line_order, "pos", "word", F.col("cnt").cast("long"))


def words_with_length(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Token rows with their length in UTF-16 code units."""
    return tokens(df, text, keep).withColumn("length", utf16_length("word"))
