"""What the sensors of one site report together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import floor_to, valid_epoch_seconds
from ..session import materialize
from .joins import threshold_alerts
from .reports import MESSAGE_KEY, deduplicate_messages
from .scan import Scan, prefix_scan

# Seconds of one site's history that one task looks at.
SITE_RANGE = 1 << 17


def site_links(sites: DataFrame) -> DataFrame:
    """Each sensor and site that belong together, once."""
    return sites.select(F.col("sensor_id").alias("id"), "site_id").distinct()


def incidents(
    readings: DataFrame, rules: DataFrame, sites: DataFrame, gap: int = 900, width: int = SITE_RANGE
) -> DataFrame:
    """Threshold alerts of each site, put together while they follow within ``gap`` seconds.

    A re-delivered message counts once.  Alerts of a sensor go to all its sites, and
    those of sensors without a site are left out.  Alerts are first reduced to one row
    per site, second and sensor.  Where an incident begins, and which one a row belongs
    to, are scans over ranges of time, so a busy site is spread over tasks.
    """
    messages = deduplicate_messages(readings.select(*MESSAGE_KEY, "seq", "id", "ts", "vc"))
    alerts = threshold_alerts(messages.where(F.col("id").isNotNull() & valid_epoch_seconds("ts")), rules)
    per_second = (
        alerts.groupBy("id", "ts")
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("vc").alias("max_vc"))
        .join(site_links(sites), "id")
    )
    in_order = ["ts", "id"]
    before = Scan("__before", "max", F.col("ts"), inclusive=False)
    rows = materialize(prefix_scan(per_second, ["site_id"], in_order, "ts", [before], width, keep_bucket=True))
    begins = F.col("__before").isNull() | (F.col("ts") - F.col("__before") > gap)
    start = Scan("start_ts", "max", F.when(begins, F.col("ts")))
    return (
        prefix_scan(rows, ["site_id"], in_order, "ts", [start], width)
        .groupBy("site_id", "start_ts", "id")
        .agg(F.max("ts").alias("end_ts"), F.sum("alerts").alias("alerts"), F.max("max_vc").alias("max_vc"))
        .groupBy("site_id", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("alerts").alias("alerts"),
            F.count(F.lit(1)).alias("sensors"),
            F.max("max_vc").alias("max_vc"),
        )
    )


def gauge_differences(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean and largest difference of the hourly levels of every two sensors of a site.

    Only hours in which both have readings count.  Levels are reduced to one row per
    sensor and hour before sensors are compared.
    """
    counted = readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull() & valid_epoch_seconds("ts"))
    hourly = counted.groupBy("id", floor_to("ts", 3600).alias("hour")).agg(F.avg("vc").alias("level"))
    links = site_links(sites)
    first, second = links.toDF("sensor_a", "site_id"), links.toDF("sensor_b", "site_id")
    pairs = first.join(second, "site_id").where("sensor_a < sensor_b")
    difference = F.abs(F.col("level_a") - F.col("level_b"))
    return (
        pairs.join(hourly.toDF("sensor_a", "hour", "level_a"), "sensor_a")
        .join(hourly.toDF("sensor_b", "hour", "level_b"), ["sensor_b", "hour"])
        .groupBy("site_id", "sensor_a", "sensor_b")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(difference).alias("mean_diff"),
            F.max(difference).alias("max_diff"),
        )
    )
