"""Per-row running results over the readings feed.

Each job reads a folder of sensor tables and returns the result DataFrame.
Rows are processed in arrival order (``seq``), one output per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import running as R
from ..sources.tables import readings
from ..session import configure


def running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each sensor's levels so far, at every reading."""
    configure(spark)
    return R.running_sum(readings(spark, folder))


def running_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Average of each sensor's levels so far, at every reading."""
    configure(spark)
    return R.running_avg(readings(spark, folder))


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest level so far; ts stays as in the sensor's first reading."""
    configure(spark)
    return R.running_max(readings(spark, folder))


def running_min(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest level so far; ts stays as in the sensor's first reading."""
    configure(spark)
    return R.running_min(readings(spark, folder))


def running_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """The reading holding the sensor's highest level so far."""
    configure(spark)
    return R.running_max_by(readings(spark, folder))


def running_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """The reading holding the sensor's lowest level so far."""
    configure(spark)
    return R.running_min_by(readings(spark, folder))


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Fold of each sensor's readings: latest ts, summed level."""
    configure(spark)
    return R.running_reduce(readings(spark, folder))


def running_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The changed (level, count) entry of each sensor's level histogram."""
    configure(spark)
    return R.running_histogram(readings(spark, folder))


def running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records seen so far on each (feed, partition) shard."""
    configure(spark)
    return R.running_count(readings(spark, folder))


def running_top_k(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The sensor's k highest levels so far at every reading."""
    configure(spark)
    return R.running_top_k(readings(spark, folder), k=k)


def level_jump_alerts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Readings whose level jumps by more than ``limit`` from the previous."""
    configure(spark)
    return R.level_jumps(readings(spark, folder), limit=limit)


def last_value_ttl(spark: SparkSession, folder: str, ttl: int = 5, level: int = 10) -> DataFrame:
    """Last stored high level per sensor, expiring after ``ttl`` idle seconds."""
    configure(spark)
    return R.last_value_ttl(readings(spark, folder), ttl_seconds=ttl, level=level)


def table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog (+I, -U, +U) of the running level sum per sensor."""
    configure(spark)
    return R.changelog(readings(spark, folder))


def window_global(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Endless per-sensor window firing at levels above ``limit``."""
    configure(spark)
    return R.global_window_firings(readings(spark, folder), limit=limit)


def window_count_tumbling(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Sums over consecutive groups of ``n`` readings per sensor."""
    configure(spark)
    return R.count_window_tumbling(readings(spark, folder), size=n)


def window_count_sliding(spark: SparkSession, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading, the sum over the last ``size``."""
    configure(spark)
    return R.count_window_sliding(readings(spark, folder), size=size, slide=slide)


def sensor_gap_report(spark: SparkSession, folder: str, min_gap_seconds: int = 300) -> DataFrame:
    """Per sensor, arrivals after a silence of at least ``min_gap_seconds``."""
    configure(spark)
    return R.arrival_gaps(readings(spark, folder), min_gap_seconds=min_gap_seconds)
