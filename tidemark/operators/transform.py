"""Row-level maps, filters, routing and unions.

These are narrow transformations: no shuffle, and all of them stay inside
whole-stage code generation except ``map_with_lifecycle``, whose purpose is
to run user code with per-task set-up and tear-down (Arrow batches, not
rows, cross into Python).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_ids(df: DataFrame) -> DataFrame:
    """One output per reading: its sensor name."""
    return df.select("seq", "id")


def keep_sensor(df: DataFrame, sensor: str) -> DataFrame:
    """Readings of one sensor, compared exactly (case and spaces matter)."""
    return df.where(F.col("id") == F.lit(sensor)).select("seq", "id", "ts", "vc")


def flat_map_levels(df: DataFrame, one: str, two: str) -> DataFrame:
    """Zero, one or two values per reading depending on its sensor: sensor
    ``one`` gives its level, sensor ``two`` gives its ts then its level."""
    values = (
        F.when(F.col("id") == F.lit(one), F.array(F.col("vc").cast("long")))
        .when(F.col("id") == F.lit(two), F.array(F.col("ts"), F.col("vc").cast("long")))
        .otherwise(F.array().cast("array<bigint>"))
    )
    return df.select("seq", F.posexplode(values).alias("pos", "value")).select(
        "seq", F.col("pos").cast("int"), "value"
    )


def split_by_parity(df: DataFrame) -> dict[str, DataFrame]:
    """Two branches from independent predicates on one input.

    ``%`` keeps the sign, so negative odd levels (remainder -1) and null
    levels fall in neither branch.
    """
    return {
        "even": df.where(F.col("vc") % 2 == 0),
        "odd": df.where(F.col("vc") % 2 == 1),
    }


def parity_branches(df: DataFrame) -> DataFrame:
    """The branches of ``split_by_parity`` as one tagged table."""
    branch = F.when(F.col("vc") % 2 == 0, "even").when(F.col("vc") % 2 == 1, "odd")
    return df.select("seq", branch.alias("branch"), "vc").where(F.col("branch").isNotNull())


def route_by_sensor(df: DataFrame, one: str, two: str) -> DataFrame:
    """Each reading routed to exactly one output: 'one', 'two' or 'main'."""
    route = (
        F.when(F.col("id") == F.lit(one), "one")
        .when(F.col("id") == F.lit(two), "two")
        .otherwise("main")
    )
    return df.withColumn("route", route)


def write_routes(routed: DataFrame, path: str, fmt: str = "parquet", column: str = "route") -> None:
    """Write every route to its own folder (``<column>=<name>``) in one pass."""
    routed.write.mode("overwrite").partitionBy(column).format(fmt).save(path)


def with_warnings(df: DataFrame, limit: int = 10) -> DataFrame:
    """Every row once on 'main', plus a 'warning' row for levels above
    ``limit``; a generator keeps it to one pass over the input."""
    outputs = F.when(F.col("vc") > limit, F.array(F.lit("main"), F.lit("warning"))).otherwise(
        F.array(F.lit("main"))
    )
    return df.select("seq", F.explode(outputs).alias("output"), "id", "vc")


def union_measurements(levels: DataFrame, flows: DataFrame) -> DataFrame:
    """Levels and flows as one stream of measurements, every row kept."""
    return levels.select("seq", "id", "ts", F.col("vc").alias("value")).unionByName(
        flows.select("seq", "id", "ts", F.col("flow").alias("value"))
    )


def connect_readings_and_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Two differently typed streams mapped to one text stream, labelled."""
    a = readings.select(
        F.lit("reading").alias("origin"), F.col("seq").alias("ref"), F.col("vc").cast("string").alias("text")
    )
    b = rules.select(F.lit("rule").alias("origin"), F.col("rule_seq").alias("ref"), F.col("value").alias("text"))
    return a.unionByName(b)


def partition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys share one."""
    return df.repartition(n, F.col(key)).withColumn("partition", F.spark_partition_id())


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin into ``n`` partitions regardless of key (skew-proof)."""
    return df.repartition(n).withColumn("partition", F.spark_partition_id())


def partition_by_rule(df: DataFrame, key: str, n: int) -> DataFrame:
    """Place each row in partition ``key mod n`` (never negative) exactly."""
    target = F.pmod(F.col(key), F.lit(n)).cast("int")
    return df.repartitionById(n, target).withColumn("partition", F.spark_partition_id())


def map_with_lifecycle(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object], pd.DataFrame],
    schema: str,
    open_resource: Callable[[int], object],
    close_resource: Callable[[object], None],
) -> DataFrame:
    """Map batches with per-task resources.

    ``open_resource(partition_id)`` runs once per task before its first
    batch and ``close_resource`` once after its last, also when the task
    fails.  ``fn(batch, resource)`` maps one Arrow batch as pandas.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = open_resource(ctx.partitionId() if ctx else -1)
        try:
            for batch in batches:
                yield fn(batch, resource)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)
