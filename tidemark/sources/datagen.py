"""Generated readings from a declared schema.

Each field is either ``sequence(start, end)`` or ``random(min, max)``.  A
random value is a hash of the row index and the field's seed, so values do
not depend on how rows are split into partitions or batches: re-running a
partition after a failure regenerates the same rows.  Batch uses
``spark.range``; streaming uses the ``rate-micro-batch`` source, whose
``value`` is the same row index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "sequence" or "random"
    low: int
    high: int
    type_name: str = "int"
    seed: int = 0


READING_FIELDS = (
    Field("id", "random", 1, 10, "int", seed=1),
    Field("ts", "sequence", 1, 1_000_000, "bigint"),
    Field("vc", "random", 1, 100, "int", seed=2),
)


def _value(field: Field, index: Column) -> Column:
    span = field.high - field.low + 1
    if field.kind == "sequence":
        value = F.lit(field.low) + F.pmod(index, F.lit(span))
    else:
        value = F.lit(field.low) + F.pmod(F.xxhash64(F.lit(field.seed), index), F.lit(span))
    return value.cast(field.type_name).alias(field.name)


def generate(spark: SparkSession, rows: int, fields=READING_FIELDS, partitions: int | None = None) -> DataFrame:
    """``rows`` generated rows (batch)."""
    index = spark.range(0, rows, numPartitions=partitions).select(F.col("id").alias("__i"))
    return index.select(*[_value(f, F.col("__i")) for f in fields])


def generate_stream(spark: SparkSession, rows_per_batch: int, fields=READING_FIELDS) -> DataFrame:
    """Generated rows as a stream, ``rows_per_batch`` per micro-batch."""
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return rate.select(*[_value(f, F.col("value")) for f in fields])
