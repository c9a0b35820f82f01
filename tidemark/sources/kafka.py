"""Reading message topics as streams.

Uses Spark's Kafka source when its connector is on the class path.  With
``committed_only`` the consumer reads with ``read_committed`` isolation and
sees only messages of committed producer transactions.
"""

from __future__ import annotations

from pyspark.sql import functions as F


def read_topic(spark, servers: str, topics: str, committed_only: bool = False, starting: str = "latest"):
    """Read a topic as a stream of string values; with ``committed_only``
    only messages of committed producer transactions are seen."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    return reader.load().select(
        F.col("value").cast("string").alias("value"), "topic", "partition", "offset", "timestamp"
    )
