"""Relational-API and SQL jobs: views, grouped sums, sink tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import top_two
from ..session import configure, new_work_dir
from ..sources.datagen import generate
from ..sources.tables import readings

SENSOR_SUM_SCHEMA = "id STRING, sum_vc BIGINT"


def level_sums(df: DataFrame, min_vc: int = 5) -> DataFrame:
    """Sum of levels above ``min_vc`` per sensor (null id is one group)."""
    return df.where(F.col("vc") > min_vc).groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("sum_vc"))


def sql_group_aggregate(spark: SparkSession, folder: str, min_vc: int = 5) -> DataFrame:
    """Filter readings and sum levels per sensor with the relational API."""
    configure(spark)
    return level_sums(readings(spark, folder), min_vc)


def sql_append_query(spark: SparkSession, folder: str, after: int = 1771113600) -> DataFrame:
    """Readings after an event time, selected with SQL over a view."""
    configure(spark)
    readings(spark, folder).createOrReplaceTempView("readings_stream")
    return spark.sql(
        "SELECT seq, id, ts, vc FROM readings_stream WHERE ts > :after", args={"after": after}
    )


def sql_view_query(spark: SparkSession, folder: str, min_sum: int = 10000) -> DataFrame:
    """Per-sensor sums saved as a named view, then queried with a filter."""
    configure(spark)
    readings(spark, folder).createOrReplaceTempView("readings_stream")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW sensor_level_sums AS "
        "SELECT id, CAST(SUM(vc) AS BIGINT) AS sum_vc FROM readings_stream WHERE vc > 5 GROUP BY id"
    )
    return spark.sql("SELECT id, sum_vc FROM sensor_level_sums WHERE sum_vc > :m", args={"m": min_sum})


def insert_into_new_table(spark: SparkSession, result: DataFrame, location: str, name: str | None = None) -> str:
    """Create a Parquet table with the declared sensor-sum schema at
    ``location`` and insert ``result`` into it; returns the table name."""
    table = name or f"sensor_sums_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} ({SENSOR_SUM_SCHEMA}) USING parquet LOCATION '{location}'")
    result.select("id", "sum_vc").write.insertInto(table)
    return table


def table_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Create a sink table, insert the per-sensor sums, read it back."""
    configure(spark)
    location = new_work_dir(spark, "sensor-sums")
    table = insert_into_new_table(spark, level_sums(readings(spark, folder)), location)
    return spark.table(table)


def datagen_group_sum(spark: SparkSession, folder: str, min_id: int = 5) -> DataFrame:
    """Generate as many random readings as the feed holds, keep ids above
    ``min_id`` and sum the level per id."""
    configure(spark)
    rows = readings(spark, folder).count()
    generated = generate(spark, rows)
    return generated.where(F.col("id") > min_id).groupBy("id").agg(F.sum(F.col("vc").cast("long")).alias("sum_vc"))


def table_aggregate_top2(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor (null id one group), the two highest positive levels with
    their ranks."""
    configure(spark)
    return top_two(readings(spark, folder), "id", "vc").withColumnRenamed("vc", "value")
