"""Line deduplication: lines that many documents share stay in one of them.

Only hashes of lines are shuffled.  They are range-partitioned, sorted by
document and line number, and read as a stream in which each document's first
occurrence of a line counts once.  The outcome per document is a keep bitmap,
run-length compressed: the runs of lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import ASCII_SPACES, document_key, lower_ascii, stored, text_or_empty

# A line held by very many documents is spread over this many slices.
SLICES = 32


def line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to be compared: hash, document, line number."""
    lines = docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    key = F.btrim("line", F.lit(ASCII_SPACES))
    return (
        lines.filter(F.char_length("line") >= min_chars)
        .withColumn("key", key)
        .filter(F.char_length("key") >= min_chars)
        .select(
            F.xxhash64(lower_ascii(F.col("key"))).alias("hash"), "doc_id", "doc_key", "line_no"
        )
    )


def shared_lines(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Hashes found in at least ``min_docs`` documents, with the largest doc_id holding each."""
    sliced = occurrences.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    in_order = Window.partitionBy("hash", "slice").orderBy(F.desc("doc_id"), "line_no")
    first_in_document = F.row_number().over(in_order) == 1
    changed = ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(in_order))
    return (
        sliced.select("hash", "slice", "doc_id", "line_no")
        .repartitionByRange("hash", "slice")
        .withColumn("opens", first_in_document | changed)
        .filter("opens")
        .groupBy("hash", "slice")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .groupBy("hash")
        .agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
        .filter(F.col("n") >= min_docs)
        .select("hash", "keeper")
    )


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """Runs of kept lines as (start, length), from the sorted dropped line numbers.

    Lines count from 1.
    """
    edges = F.concat(F.array(F.lit(0)), dropped, F.array(n_lines + 1))
    return F.transform(
        F.array(edges),
        lambda e: F.filter(
            F.transform(
                F.sequence(F.lit(1), F.size(e) - 1),
                lambda i: F.struct(
                    (F.get(e, i - 1) + 1).alias("start"),
                    (F.get(e, i) - F.get(e, i - 1) - 1).alias("length"),
                ),
            ),
            lambda run: run["length"] > 0,
        ),
    )[0]


def duplicate_line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``doc_key`` and the sorted line numbers to drop.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased.  Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines except in the largest doc_id
    holding them.  Documents without an id count as one document that never
    keeps a shared line unless no other holds it.
    """
    occurrences = stored(line_occurrences(docs, min_chars), "line-hashes")
    shared = shared_lines(occurrences, min_docs)
    return (
        occurrences.join(shared, "hash")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "doc_key")
        .agg(F.sort_array(F.collect_set(F.col("line_no") + 1)).alias("dropped"))
    )


def drop_duplicate_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Documents with their shared lines removed from ``text``.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``keep_bitmap``, the
    runs of lines that stay; other columns pass through, except earlier ones of
    these three names, which are replaced.  A null text has one empty line, and
    stays null.
    """
    found = duplicate_line_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("__id"), F.col("doc_key").alias("__key"), F.col("dropped").alias("__dropped")
    )
    rest = docs.drop("n_lines", "n_dropped", "keep_bitmap")
    joined = rest.withColumn("__doc_key", document_key()).join(
        found,
        (F.col("__doc_key") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id")),
        "left",
    )
    text = text_or_empty()
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    marked = joined.withColumns(
        {
            "n_lines": n_lines.cast("long"),
            "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
            "keep_bitmap": kept_runs(
                F.coalesce("__dropped", F.array().cast("array<int>")), n_lines.cast("int")
            ),
        }
    )
    kept_text = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.array_join(
            F.flatten(
                F.transform("keep_bitmap", lambda run: F.slice(lines, run["start"], run["length"]))
            ),
            "\n",
        ),
    )[0]
    return marked.withColumn(
        "text", F.when(F.col("n_dropped") > 0, kept_text).otherwise(F.col("text"))
    ).drop("__id", "__key", "__dropped", "__doc_key")


def line_digests(docs: DataFrame) -> DataFrame:
    """Per document the line counts and a digest of the text that stays."""
    return drop_duplicate_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty(), 256).alias("kept_sha256")
    )
