"""Text-line file sinks bucketed by arrival hour.

Each reading becomes the UTF-8 line ``id,ts,vc`` in the folder of its
arrival hour (UTC, ``yyyy-MM-dd HH``).  Files roll by line count, which
approximates a size limit.  Spark's commit protocol makes files visible only
when a job (or, for streams, a micro-batch) commits, and the streaming file
sink's log lets a restarted query skip batches it already wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalars import reading_line

ROLL_BYTES = 1 << 20
# Typical line length of ``id,ts,vc``; sets the rows per file for ~1 MiB.
TYPICAL_LINE_BYTES = 32

HOURLY_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("bucket", T.StringType())]
)


def hour_bucket(time_col: str = "ingest_time"):
    """The UTC hour of a timestamp as ``yyyy-MM-dd HH``."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(time_col).cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, "yyyy-MM-dd HH")


def hourly_lines(df: DataFrame, time_col: str = "ingest_time") -> DataFrame:
    """Readings as (bucket, value) text lines."""
    return df.select(hour_bucket(time_col).alias("bucket"), reading_line().alias("value"))


def write_hourly(df: DataFrame, path: str, roll_bytes: int = ROLL_BYTES, order: str = "seq") -> None:
    """Batch write: one folder per hour, files rolled at about ``roll_bytes``.

    Rows are grouped by hour and by runs of consecutive arrivals of about
    one file's worth, so each task writes whole files of one hour and a
    busy hour is spread over many tasks instead of one.
    """
    rows_per_file = max(1, roll_bytes // TYPICAL_LINE_BYTES)
    chunk = (F.col(order) / F.lit(rows_per_file)).cast("long")
    lines = df.select(
        hour_bucket().alias("bucket"), reading_line().alias("value"), chunk.alias("__chunk")
    )
    (
        lines.repartition("bucket", "__chunk")
        .drop("__chunk")
        .write.mode("append")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("bucket")
        .text(path)
    )


def stream_hourly(stream: DataFrame, path: str, checkpoint: str, roll_bytes: int = ROLL_BYTES, trigger=None):
    """Streaming write of the same layout; exactly once through the file
    sink's commit log in ``path``."""
    writer = (
        hourly_lines(stream)
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max(1, roll_bytes // TYPICAL_LINE_BYTES))
        .partitionBy("bucket")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Read the written folders back: one row per line with its bucket."""
    return (
        spark.read.schema(HOURLY_SCHEMA)
        .option("basePath", path)
        .text(path)
        .select("bucket", F.col("value").alias("line"))
    )
