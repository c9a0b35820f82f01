"""As-of join: each row with the latest earlier row of its own key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds
from .scan import Scan, bucket_width, prefix_scan


def with_latest(
    left: DataFrame, right: DataFrame, key: str, ts: str, order: str, columns: Sequence[str], width: int | None = None
) -> DataFrame:
    """Add ``latest`` to ``left``: the row of ``right`` with the same key and the largest ``ts`` up to its own.

    It is a struct of ``ts``, ``order`` and ``columns``, or null if there is none.  Of
    equal times the larger ``order`` wins.  Both sides are read once: put into one
    table in the order of time, every row sees the last right row before it, which
    is a running maximum.  So there is no limit on age, no row meets more than one
    right row, and a busy key is spread over tasks by ranges of time.
    """
    value = F.struct(ts, order, *columns).alias("__value")
    others = F.struct(*[c for c in left.columns if c not in (key, ts)]).alias("__row")
    rows = left.select(key, ts, F.lit(1).alias("__side"), others).unionByName(
        right.select(key, ts, F.lit(0).alias("__side"), value), allowMissingColumns=True
    )
    # A right row counts for left rows of the same second, so it comes first.
    in_order = [F.col(ts), F.col("__side")]
    scan = Scan("latest", "max", F.col("__value"))
    found = prefix_scan(rows, [key], in_order, ts, [scan], width or bucket_width(rows, ts))
    return found.where("__side = 1").select(key, ts, "__row.*", "latest")


def levels_with_latest_flow(levels: DataFrame, flows: DataFrame, width: int | None = None) -> DataFrame:
    """Each reading with the latest flow that its sensor had measured by then, however old.

    Event time alone decides, not arrival.  Readings without a sensor or a valid time
    are left out, as are flows without one of these or without a value.
    """
    known = F.col("id").isNotNull() & valid_epoch_seconds("ts")
    measured = flows.where(known & F.col("flow").isNotNull())
    rows = levels.where(known).select("seq", "id", "ts", "vc")
    return with_latest(rows, measured, "id", "ts", "seq", ["flow"], width).select(
        "seq",
        "id",
        "ts",
        "vc",
        F.col("latest.seq").alias("flow_seq"),
        F.col("latest.ts").alias("flow_ts"),
        F.col("latest.flow").alias("flow"),
    )
