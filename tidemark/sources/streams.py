"""Streaming readers for the sensor feeds.

Streams are read from folders of files with a declared schema (never an
inferred one).  The file source records every file it has read in the
query's checkpoint, so a restarted query continues with the files it has
not seen yet; ``max_files_per_trigger`` bounds the size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds
from .tables import SCHEMAS


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    ``file_pattern`` selects files by name (for a folder holding several
    tables, e.g. ``readings.parquet``); by default every file is read.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(folder)


def with_event_time(df: DataFrame, ts: str = "ts", disorder_seconds: int = 3) -> DataFrame:
    """Attach ``event_time`` (ts seconds as a timestamp, null unless ts has
    ten digits) and declare the tolerated disorder as a watermark."""
    event_time = F.when(valid_epoch_seconds(F.col(ts)), F.timestamp_seconds(F.col(ts)))
    out = df.withColumn("event_time", event_time)
    if df.isStreaming:
        out = out.withWatermark("event_time", f"{disorder_seconds} seconds")
    return out


def readings_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    stamp_arrival: bool = False,
) -> DataFrame:
    """The readings feed as a stream with its declared schema.

    With ``stamp_arrival`` the ``ingest_time`` of every row becomes the time at
    which its micro-batch was read.  Spark logs that time with the batch, so later
    steps, and a batch that runs again after a failure, see the same one.
    """
    stream = stream_table(spark, folder, "readings", max_files_per_trigger, file_pattern)
    return stream.withColumn("ingest_time", F.current_timestamp()) if stamp_arrival else stream
