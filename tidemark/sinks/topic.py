"""Publishing readings as messages to a topic.

Records are shaped with column expressions (``key`` / ``value`` as UTF-8
bytes) and written with Spark's Kafka sink when its connector is on the
class path.  Spark's Kafka sink delivers at least once: a retried batch may
publish a message again, which consumers must tolerate (or deduplicate on
the carried ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import reading_line


def message_values(df: DataFrame) -> DataFrame:
    """Unkeyed messages: ``value`` = UTF-8 bytes of the line ``id,ts,vc``."""
    return df.select("seq", F.encode(reading_line(), "UTF-8").alias("value"))


def keyed_messages(df: DataFrame) -> DataFrame:
    """Keyed messages: ``key`` = the line up to its first comma (the id, or
    the text ``null``), ``value`` = the whole line, both UTF-8 bytes."""
    line = reading_line()
    return df.select(
        "seq",
        F.encode(F.substring_index(line, ",", 1), "UTF-8").alias("key"),
        F.encode(line, "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a batch of shaped messages to ``topic``."""
    (
        messages.drop("seq")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str, trigger_seconds: int = 2):
    """Publish a stream of shaped messages; progress lives in ``checkpoint``
    so a restart resumes after the last published batch."""
    return (
        messages.drop("seq")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
