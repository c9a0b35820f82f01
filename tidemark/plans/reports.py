"""Feed-quality reports and the landed-line ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest as I
from ..operators import levels
from ..operators import reports as RP
from ..session import configure
from ..sources.tables import reading_lines, readings


def deduplicated_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and event-time hour, statistics over distinct messages."""
    configure(spark)
    return RP.hourly_stats(readings(spark, folder))


def sensor_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: deliveries, re-deliveries, bad times, gaps, late rows."""
    configure(spark)
    return RP.sensor_activity(readings(spark, folder))


def landing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, landings, valid and rejected lines."""
    configure(spark)
    return I.landing_quality(reading_lines(spark, folder))


def ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines parsed into typed readings (rejected lines left out)."""
    configure(spark)
    valid, _rejected = I.ingest(reading_lines(spark, folder))
    return valid


def quarantined_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that fail parsing, with the reason."""
    configure(spark)
    _valid, rejected = I.ingest(reading_lines(spark, folder))
    return rejected


def write_ingested(valid: DataFrame, rejected: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Append typed readings and quarantined lines to their tables."""
    valid.write.mode("append").parquet(readings_path)
    rejected.write.mode("append").parquet(quarantine_path)


def level_history(spark: SparkSession, folder: str) -> DataFrame:
    """One level per sensor and second, from the stream or else from landed files."""
    configure(spark)
    return levels.level_history(readings(spark, folder), reading_lines(spark, folder))


def daily_mean_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's mean level per day, weighted by how long each level stood."""
    configure(spark)
    return levels.daily_mean_levels(readings(spark, folder))
