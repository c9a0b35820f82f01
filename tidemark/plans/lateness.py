"""Watermark, lateness and timer jobs over the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import epoch_micros_floor_to_ts
from ..operators import lateness as L
from ..session import configure
from ..sources.tables import readings


def watermark_trace(spark: SparkSession, folder: str, delay: int = 3) -> DataFrame:
    """Each reading with the watermark it met and whether it was late."""
    configure(spark)
    return L.lateness_audit(readings(spark, folder), delay=delay).select(
        "seq", "id", "ts", "wm_ms", "late"
    )


def event_time_monotonic(spark: SparkSession, folder: str) -> DataFrame:
    """10 s windows closing as soon as event time passes them."""
    configure(spark)
    return L.windows_dropping_late(readings(spark, folder), delay=0).select(
        "id", "window_start", "window_end", "cnt", "sum_vc"
    )


def event_time_bounded(spark: SparkSession, folder: str, delay: int = 3) -> DataFrame:
    """10 s windows waiting ``delay`` seconds for stragglers."""
    configure(spark)
    return L.windows_dropping_late(readings(spark, folder), delay=delay).select(
        "id", "window_start", "window_end", "cnt", "sum_vc"
    )


def late_data_output(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive after their window closed (lateness included)."""
    configure(spark)
    return L.too_late_rows(readings(spark, folder)).select("seq", "id", "ts", "vc", "wm")


def window_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """On-time firing and one re-firing per revision of each window."""
    configure(spark)
    return L.allowed_lateness_firings(readings(spark, folder))


def sliding_top_levels(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Two most frequent levels per sliding window, late rows left out."""
    configure(spark)
    counts = L.sliding_level_counts(readings(spark, folder))
    return L.top_levels_per_window(counts, n=n).select(
        "window_end", F.col("rnk").cast("int"), "vc", "cnt"
    )


def window_all_top_n(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """One report per sliding window: its top levels as an array."""
    configure(spark)
    counts = L.sliding_level_counts(readings(spark, folder))
    ranked = L.top_levels_per_window(counts, n=n)
    report = ranked.groupBy("window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("rnk", "vc", "cnt"))).alias("__r")
    )
    return report.select(
        "window_start",
        "window_end",
        F.transform("__r", lambda e: F.struct(e["vc"].alias("vc"), e["cnt"].alias("cnt"))).alias("top"),
    )


def event_time_deadline(spark: SparkSession, folder: str, delay: int = 5, wait: int = 3) -> DataFrame:
    """Per-sensor event-time timers fired by the final watermark."""
    configure(spark)
    return L.event_time_deadlines(readings(spark, folder), delay=delay, wait=wait)


def ingest_time_deadline(spark: SparkSession, folder: str, delay: int = 5) -> DataFrame:
    """Per-sensor follow-ups ``delay`` seconds after each arrival."""
    configure(spark)
    return L.arrival_deadlines(readings(spark, folder), delay=delay)


def source_progress(spark: SparkSession, folder: str, idle: int = 5) -> DataFrame:
    """Event-time progress and idleness per feed."""
    configure(spark)
    return L.source_progress(readings(spark, folder), idle=idle)


def late_rate_per_source(spark: SparkSession, folder: str, delay: int = 3) -> DataFrame:
    """Per feed and arrival hour: readings and how many were late."""
    configure(spark)
    audit = L.lateness_audit(readings(spark, folder), delay=delay)
    return audit.groupBy("source", epoch_micros_floor_to_ts("ingest_time", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("late"), 1)).alias("late")
    )


def write_windows_with_late_output(spark: SparkSession, folder: str, windows_path: str, late_path: str) -> None:
    """Write the window firings and, separately, the too-late readings."""
    configure(spark)
    r = readings(spark, folder)
    L.allowed_lateness_firings(r).write.mode("overwrite").parquet(windows_path)
    L.too_late_rows(r).select("seq", "id", "ts", "vc", "wm").write.mode("overwrite").parquet(late_path)
