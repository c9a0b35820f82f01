"""Operational summaries of the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import floor_to, valid_epoch_seconds, valid_ts_or_null
from .lateness import with_max_ts_before

MESSAGE_KEY = ["source", "kafka_partition", "kafka_offset"]


def deduplicate_messages(df: DataFrame, order: str = "seq") -> DataFrame:
    """One row per message (source, partition, offset): its first arrival.

    Re-deliveries carry a later ``seq`` and are dropped.  Keeping the first
    arrival (not any copy) makes the result deterministic even if copies
    disagree.  The aggregate is hashed on the message key, which spreads
    evenly, and combines partially before the shuffle.
    """
    others = [c for c in df.columns if c not in MESSAGE_KEY and c != order]
    first = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in others])).alias("__first")
    return df.groupBy(*MESSAGE_KEY).agg(first).select(
        *MESSAGE_KEY, *[F.col(f"__first.{c}").alias(c) for c in [order, *others]]
    )


def hourly_stats(df: DataFrame) -> DataFrame:
    """Per sensor and event-time hour: messages and level statistics."""
    needed = df.select(*MESSAGE_KEY, "seq", "id", "ts", "vc")
    kept = deduplicate_messages(needed).where(F.col("id").isNotNull() & valid_epoch_seconds("ts"))
    return kept.groupBy("id", floor_to(F.col("ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc"),
    )


def sensor_activity(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2) -> DataFrame:
    """Per sensor: deliveries, distinct messages, re-deliveries, bad times,
    missing levels, too-late rows and the valid event-time range."""
    d = with_max_ts_before(df).where(F.col("id").isNotNull())
    valid = valid_epoch_seconds("ts")
    end = floor_to(F.col("ts"), size) + size
    too_late = valid & (F.col("max_ts_before") - delay >= end + lateness)
    return d.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*MESSAGE_KEY).alias("messages"),
        (F.count(F.lit(1)) - F.count_distinct(*MESSAGE_KEY)).alias("redelivered"),
        F.count(F.when(~F.coalesce(valid, F.lit(False)), 1)).alias("bad_ts"),
        F.count(F.when(F.col("vc").isNull(), 1)).alias("null_vc"),
        F.count(F.when(F.coalesce(too_late, F.lit(False)), 1)).alias("too_late"),
        F.min(valid_ts_or_null("ts")).alias("first_ts"),
        F.max(valid_ts_or_null("ts")).alias("last_ts"),
    )
