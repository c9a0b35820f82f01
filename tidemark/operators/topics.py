"""Message logs with transactions, read as a consumer of committed messages sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .scan import Scan, bucket_width, prefix_scan


def committed_messages(log: DataFrame, width: int | None = None) -> DataFrame:
    """Messages of ``log`` that were written outside transactions or in committed ones.

    A producer's message belongs to the transaction that its next ``commit`` or
    ``abort`` entry in the same partition ends.  Messages of aborted transactions are
    left out; if they were sent again, the copies in a committed transaction stay.  A
    message without an end entry after it belongs to an open transaction, and nothing
    from the first such message of a partition on is given out yet, as its fate is
    not known and order within the partition is kept.

    The next end entry is a running minimum from the end of the log backwards, in
    ranges of offsets, so one busy partition is spread over many tasks.
    """
    entries = log.withColumn("__from_end", -F.col("topic_offset"))
    is_end = F.col("kind").isin("commit", "abort")
    # The next end entry has the largest negated offset among those before the row.
    end = F.when(is_end, F.struct(F.col("topic_offset").alias("at"), F.col("kind").alias("kind")))
    in_transactions = prefix_scan(
        entries.where("producer_id is not null"),
        ["topic_partition", "producer_id"],
        [F.col("__from_end")],
        "__from_end",
        [Scan("__end", "min", end, inclusive=False)],
        width or bucket_width(entries, "__from_end"),
    ).where("kind = 'message'")
    outside = entries.where("producer_id is null and kind = 'message'")
    messages = materialize(in_transactions.unionByName(outside, allowMissingColumns=True))
    still_open = F.col("producer_id").isNotNull() & F.col("__end").isNull()
    stable = messages.where(still_open).groupBy("topic_partition").agg(F.min("topic_offset").alias("__stable"))
    return (
        messages.where(F.col("producer_id").isNull() | (F.col("__end.kind") == "commit"))
        .join(stable, "topic_partition", "left")
        .where(F.col("__stable").isNull() | (F.col("topic_offset") < F.col("__stable")))
        .select("entry_id", "topic_partition", "topic_offset", "value", "written_at")
    )
