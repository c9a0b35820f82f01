"""Joins between the level feed, the flow feed, rules and the site registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds
from ..operators import joins as J
from ..operators import asof, sites
from ..operators.aggregates import weighted_average
from ..session import configure
from ..sources.tables import flow_readings, readings, sensor_sites, thresholds


def join_unbounded(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with every registry link of its sensor."""
    configure(spark)
    links = sensor_sites(spark, folder).select(
        F.col("sensor_id").alias("id"), "link_id", "site_id"
    )
    r = readings(spark, folder).where(F.col("id").isNotNull()).select("seq", "id", "vc")
    return r.join(links, "id").select("seq", "link_id", "id", "vc", "site_id")


def join_window(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """Levels and flows of one sensor in the same event-time window."""
    configure(spark)
    pairs = J.window_pairs(readings(spark, folder), flow_readings(spark, folder), size)
    return pairs.select("id", "window_start", "left_seq", "left_ts", "right_seq", "right_ts", "flow")


def join_interval(spark: SparkSession, folder: str, lo: int = -2, hi: int = 2) -> DataFrame:
    """Each level with the flows of its sensor within [lo, hi] seconds."""
    configure(spark)
    pairs = J.level_flow_pairs(readings(spark, folder), flow_readings(spark, folder), lo, hi)
    return pairs.select("id", "left_seq", "left_ts", "right_seq", "right_ts", "flow")


def join_interval_late(spark: SparkSession, folder: str) -> DataFrame:
    """Interval join of on-time rows, late rows of each side diverted."""
    configure(spark)
    return J.interval_join_diverting_late(readings(spark, folder), flow_readings(spark, folder))


def dynamic_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings above the threshold rule in force at their event time."""
    configure(spark)
    return J.threshold_alerts(readings(spark, folder), thresholds(spark, folder))


def rejected_threshold_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold rules whose value is not a usable integer."""
    configure(spark)
    return J.rejected_rules(thresholds(spark, folder))


def alerts_with_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold alerts with the sites of their sensor (kept without one)."""
    configure(spark)
    alerts = J.threshold_alerts(readings(spark, folder), thresholds(spark, folder))
    links = sensor_sites(spark, folder).select(
        F.col("sensor_id").alias("id"), "link_id", "site_id", "site_name"
    )
    return alerts.join(links, "id", "left").select(
        "seq", "id", "vc", "threshold", "link_id", "site_id", "site_name"
    )


def udaf_weighted_avg(spark: SparkSession, folder: str, lo: int = -2, hi: int = 2) -> DataFrame:
    """Per sensor, the flow-weighted average level over paired readings."""
    configure(spark)
    pairs = J.level_flow_pairs(readings(spark, folder), flow_readings(spark, folder), lo, hi)
    kept = pairs.where(F.col("vc").isNotNull() & F.col("flow").isNotNull())
    return weighted_average(kept, "id", "vc", "flow")


def site_hourly_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and event-time hour: readings, sensors and mean level."""
    configure(spark)
    links = sensor_sites(spark, folder).select(F.col("sensor_id").alias("id"), "site_id").distinct()
    r = readings(spark, folder).where(F.col("id").isNotNull() & valid_epoch_seconds("ts"))
    hour = (F.col("ts") - F.pmod("ts", F.lit(3600))).alias("hour_start")
    # One row per sensor and hour before the join, so that it multiplies no readings.
    hourly = r.groupBy("id", hour).agg(
        F.count(F.lit(1)).alias("n"), F.count("vc").alias("n_vc"), F.sum(F.col("vc").cast("long")).alias("sum_vc")
    )
    return (
        hourly.join(links, "id")
        .groupBy("site_id", "hour_start")
        .agg(
            F.sum("n").alias("cnt"),
            F.count(F.lit(1)).alias("sensors"),
            F.try_divide(F.sum("sum_vc"), F.sum("n_vc")).alias("avg_vc"),
        )
    )


def rule_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per threshold rule in force: validity range, readings and alerts."""
    configure(spark)
    return J.rule_coverage(readings(spark, folder), thresholds(spark, folder))


def levels_with_latest_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the latest flow that its sensor had measured by then."""
    configure(spark)
    return asof.levels_with_latest_flow(readings(spark, folder), flow_readings(spark, folder))


def site_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold alerts put together into incidents of each site."""
    configure(spark)
    return sites.incidents(readings(spark, folder), thresholds(spark, folder), sensor_sites(spark, folder))


def gauge_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far the hourly levels of every two sensors of a site are apart."""
    configure(spark)
    return sites.gauge_differences(readings(spark, folder), sensor_sites(spark, folder))
