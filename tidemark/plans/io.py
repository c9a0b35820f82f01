"""Sink jobs: message shaping, hourly text files, user-written sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, new_work_dir, ship_package
from ..operators.topics import committed_messages
from ..sinks import custom, files, replay, topic
from ..sources.tables import readings, topic_log

READING_JSON_SCHEMA = "seq bigint, id string, ts bigint, vc int"


def readings_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as an unkeyed message (its text line as bytes)."""
    configure(spark)
    return topic.message_values(readings(spark, folder))


def readings_to_keyed_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as a message keyed by its sensor text."""
    configure(spark)
    return topic.keyed_messages(readings(spark, folder))


def readings_to_hourly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings as text lines per arrival hour, then read them back."""
    configure(spark)
    out = new_work_dir(spark, "hourly-lines")
    files.write_hourly(readings(spark, folder), out)
    return files.read_hourly(spark, out)


def custom_sink_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Hand every reading to a user-written per-task sink, then read what
    it received."""
    configure(spark)
    ship_package(spark)
    out = new_work_dir(spark, "custom-sink")
    sink = custom.JsonLinesFileSink(out, ["seq", "id", "ts", "vc"])
    custom.write_with_sink(readings(spark, folder).select("seq", "id", "ts", "vc"), sink)
    return spark.read.schema(READING_JSON_SCHEMA).json(out).select(
        "seq", "id", F.col("ts").cast("long"), F.col("vc").cast("int")
    )


def consume_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the topic's log that a consumer of committed transactions sees."""
    configure(spark)
    return committed_messages(topic_log(spark, folder))


def replay_in_event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all messages once in the order of event time, then read the files back."""
    configure(spark)
    out = f"{new_work_dir(spark, 'replay')}/messages"
    replay.write_replay(readings(spark, folder), out)
    return replay.read_replay(spark, out)
