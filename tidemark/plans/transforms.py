"""Maps, filters, routing, unions, layout and scalar functions on readings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import java_string_hash
from ..functions.udfs import register_string_hash
from ..operators import transform as X
from ..session import configure, ship_package
from ..sources.tables import flow_readings, readings, thresholds

HOT_SENSOR = "wl-00-00001"
SECOND_SENSOR = "wl-00-00002"


def map_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading mapped to its sensor name."""
    configure(spark)
    return X.project_ids(readings(spark, folder))


def filter_rows(spark: SparkSession, folder: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Readings of one sensor."""
    configure(spark)
    return X.keep_sensor(readings(spark, folder), sensor)


def flat_map(spark: SparkSession, folder: str, one: str = HOT_SENSOR, two: str = SECOND_SENSOR) -> DataFrame:
    """Zero, one or two values per reading by sensor."""
    configure(spark)
    return X.flat_map_levels(readings(spark, folder), one, two)


def split_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Even-level and odd-level branches of the readings."""
    configure(spark)
    return X.parity_branches(readings(spark, folder))


def route_side_outputs(
    spark: SparkSession, folder: str, one: str = HOT_SENSOR, two: str = SECOND_SENSOR
) -> DataFrame:
    """Each reading with the one output it is routed to."""
    configure(spark)
    return X.route_by_sensor(readings(spark, folder), one, two).select("seq", "id", "route")


def threshold_alerts(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Every reading on 'main', plus a 'warning' for levels above limit."""
    configure(spark)
    return X.with_warnings(readings(spark, folder), limit)


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Levels and flows merged into one measurement stream."""
    configure(spark)
    return X.union_measurements(readings(spark, folder), flow_readings(spark, folder))


def connect_map(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and threshold rules as one labelled text stream."""
    configure(spark)
    return X.connect_readings_and_rules(readings(spark, folder), thresholds(spark, folder))


def partition_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Readings in n partitions, each sensor in one of them."""
    configure(spark)
    return X.partition_by_key(readings(spark, folder).select("seq", "id"), "id", n)


def rebalance(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Readings spread evenly over n partitions regardless of sensor."""
    configure(spark)
    return X.rebalance(readings(spark, folder).select("seq"), n)


def partition_custom(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Readings placed in partition kafka_partition mod n."""
    configure(spark)
    return X.partition_by_rule(readings(spark, folder).select("seq", "kafka_partition"), "kafka_partition", n)


class _BatchCounter:
    """Example per-task resource: counts the batches a task mapped."""

    def __init__(self, partition_id: int):
        self.partition_id = partition_id
        self.batches = 0
        self.closed = False

    def close(self) -> None:
        self.closed = True


def _increment_levels(batch: pd.DataFrame, counter: _BatchCounter) -> pd.DataFrame:
    counter.batches += 1
    return pd.DataFrame({"seq": batch["seq"], "value": batch["vc"].astype("Int32") + 1})


def map_with_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Levels mapped to level + 1 with per-task set-up and tear-down."""
    configure(spark)
    ship_package(spark)
    return X.map_with_lifecycle(
        readings(spark, folder).select("seq", "vc"),
        _increment_levels,
        "seq long, value int",
        _BatchCounter,
        lambda counter: counter.close(),
    )


def hash_column(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sensor name with its 32-bit string hash."""
    configure(spark)
    ids = readings(spark, folder).where(F.col("id").isNotNull()).select("id").distinct()
    return ids.select("id", java_string_hash("id").alias("hash"))


def udf_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """The string hash registered as a named function, called from SQL."""
    configure(spark)
    name = register_string_hash(spark)
    readings(spark, folder).createOrReplaceTempView("readings_for_hash")
    return spark.sql(f"SELECT seq, id, {name}(id) AS id_hash FROM readings_for_hash")


def write_routed_outputs(spark: SparkSession, folder: str, path: str) -> None:
    """Write each route (one, two, main) to its own folder in one pass."""
    configure(spark)
    X.write_routes(X.route_by_sensor(readings(spark, folder), HOT_SENSOR, SECOND_SENSOR), path)


def write_main_and_warnings(spark: SparkSession, folder: str, path: str, limit: int = 10) -> None:
    """Write the main output and the warnings to their own folders."""
    configure(spark)
    X.write_routes(X.with_warnings(readings(spark, folder), limit), path, column="output")
