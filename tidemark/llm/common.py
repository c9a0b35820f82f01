"""Helpers shared by the text jobs: word patterns, document keys, stored tables."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

# White space inside ASCII: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACES = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, as stored."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def count_words(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space)."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.

    Pure ASCII text takes the fast built-in path; other text is translated
    letter by letter, because ``lower`` would also change É or Ü.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a row's id and text.

    Joined together with the id it tells rows apart even where ids repeat or
    are null; rows equal in both are interchangeable.
    """
    return F.xxhash64(F.col(id_col), F.col(text_col))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared working folder and read it back.

    Later steps then start from files that survive a lost executor, and none
    of them computes ``df`` again.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_places(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add each row's place in the stored table ``docs``, and name the columns to sort by.

    Spark numbers a table's files in the order of the rows written; from 100,000
    files on, the numbers differ in length.
    """
    name = F.col("_metadata.file_name")
    number = F.lpad(F.regexp_extract(name, r"^part-(\d+)", 1), 10, "0")
    places = {"__file": F.concat(number, name), "__row": F.col("_metadata.row_index")}
    return docs.withColumns(places), list(places)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand so many rows at once to Python in the jobs that run inside, to bound the workers' memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def freed_after(results: Iterator) -> Iterator:
    """Pass on what a task's Python function yields, and give its memory back to the system at the end.

    Spark keeps Python workers for later tasks. Their allocators keep what was freed, which an
    executor then lacks in stages that run no Python at all.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
