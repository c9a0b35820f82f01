"""Messages written once in the order of event time, as numbered files for a replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds
from ..operators.reports import MESSAGE_KEY, deduplicate_messages
from ..session import materialize

REPLAY_SCHEMA = "pos bigint, seq bigint, id string, ts bigint, vc int"
ROWS_PER_FILE = 1_000_000
# Spark's row ids hold the partition above this bit, and the row's place in it below.
PLACE_BITS = 33


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``: 1, 2, 3 and so on over all rows in ``order``, which has no ties.

    Rows are dealt to tasks by ranges and sorted there, so no task sorts the whole
    table.  Only the number of rows of each partition goes to the driver.
    """
    ranges = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    counts = dict(ranges.groupBy(F.spark_partition_id()).count().collect())
    earlier, total = [], 0
    for partition in range(max(counts, default=0) + 1):
        earlier.append(total)
        total += counts.get(partition, 0)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return ranges.withColumn("pos", F.get(F.lit(earlier), F.spark_partition_id()) + place + 1)


def write_replay(readings: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write each message with a valid event time once, by ``ts`` and then arrival.

    Read in the order of their names, the files hold the rows in the order of ``pos``.
    """
    messages = deduplicate_messages(readings.select(*MESSAGE_KEY, "seq", "id", "ts", "vc"))
    in_order = numbered(messages.where(valid_epoch_seconds("ts")).select("seq", "id", "ts", "vc"), "ts", "seq")
    in_order.select("pos", "seq", "id", "ts", "vc").write.option("maxRecordsPerFile", rows_per_file).parquet(path)


def read_replay(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPLAY_SCHEMA).parquet(path)
