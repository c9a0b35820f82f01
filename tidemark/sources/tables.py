"""Declared schemas and readers for the sensor tables.

Schemas are fixed up front rather than inferred, so a job fails loudly when a
feed changes shape instead of silently reading other types.  Readers return
plain DataFrames; filters and projections applied later are pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)

FLOW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("flow", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

READING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

THRESHOLDS_SCHEMA = T.StructType(
    [
        T.StructField("rule_seq", T.LongType()),
        T.StructField("effective_ts", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

NOTE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SENSOR_SITES_SCHEMA = T.StructType(
    [
        T.StructField("link_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("since_ts", T.LongType()),
    ]
)

TOPIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("topic_partition", T.LongType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "readings": READINGS_SCHEMA,
    "flow_readings": FLOW_READINGS_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "thresholds": THRESHOLDS_SCHEMA,
    "note_lines": NOTE_LINES_SCHEMA,
    "sensor_sites": SENSOR_SITES_SCHEMA,
    "topic_log": TOPIC_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def flow_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flow_readings")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "thresholds")


def note_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "note_lines")


def sensor_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_sites")


def topic_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_log")
