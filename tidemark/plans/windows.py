"""Windowed aggregates of the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds
from ..operators import windows as W
from ..session import configure
from ..sources.tables import readings


def window_tumbling(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Rows and level sum per sensor in tumbling event-time windows."""
    configure(spark)
    return W.window_count_sum(readings(spark, folder), size=size)


def window_sliding(spark: SparkSession, folder: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Rows and level sum per sensor in sliding event-time windows."""
    configure(spark)
    return W.window_count_sum(readings(spark, folder), size=size, slide=slide)


def window_tumbling_ingest(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Rows and level sum per sensor in tumbling arrival-time windows."""
    configure(spark)
    return W.window_arrival_time(readings(spark, folder), size=size)


def window_sliding_ingest(spark: SparkSession, folder: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Rows and level sum per sensor in sliding arrival-time windows."""
    configure(spark)
    return W.window_arrival_time(readings(spark, folder), size=size, slide=slide)


def window_session(spark: SparkSession, folder: str, gap: int = 5) -> DataFrame:
    """Per-sensor sessions closed by ``gap`` seconds without a reading."""
    configure(spark)
    r = readings(spark, folder)
    r = r.where(F.col("id").isNotNull() & valid_epoch_seconds("ts"))
    return W.sessions(r, gap=gap).select("id", "session_start", "session_end", "cnt", "sum_vc")


def window_session_dynamic(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor sessions where each reading's level sets its gap."""
    configure(spark)
    r = readings(spark, folder)
    r = r.where(F.col("id").isNotNull() & valid_epoch_seconds("ts") & (F.col("vc") > 0))
    return W.sessions(r, gap=F.col("vc"), measure=None).select(
        "id", "session_start", "session_end", "cnt"
    )


def window_all(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Unkeyed tumbling windows over all sensors."""
    configure(spark)
    return W.window_all(readings(spark, folder), size=size)


def window_reduce(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per sensor and window: latest-arrived ts and summed level."""
    configure(spark)
    return W.window_reduce(readings(spark, folder), size=size)


def window_aggregate(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per sensor and window: the level sum written as text."""
    configure(spark)
    return W.window_aggregate_text(readings(spark, folder), size=size)


def window_process(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per sensor and window: every row with the window bounds."""
    configure(spark)
    return W.window_rows(readings(spark, folder), size=size)


def window_aggregate_process(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Per sensor and window: incremental count and sum, labelled."""
    configure(spark)
    return W.window_count_sum(readings(spark, folder), size=size)
