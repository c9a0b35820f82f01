"""Event-time and arrival-time windows over keyed readings.

Tumbling and sliding windows are plain grouped aggregates on a computed
window start, so Spark aggregates partially before the shuffle and a hot
sensor never concentrates raw rows in one task.  Sliding windows expand each
row into its ``size / slide`` windows with a generator, which keeps the
expansion inside one code-generated stage.

Times are epoch seconds (``bigint``) for event time and ``timestamp`` for
arrival wall-clock time.  Windows are ``[start, start + size)`` with
``start`` a multiple of ``slide`` counted from the epoch, floored for
negative times, and exist only when they hold at least one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import col_of, floor_to, valid_epoch_seconds

# Seconds of one key's history that one task merges into sessions, about 1.5 days.
SESSION_RANGE = 1 << 17


def with_event_windows(df: DataFrame, ts: str = "ts", size: int = 10, slide: int | None = None) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (seconds): one row per window
    holding the row (``size / slide`` rows per input when sliding)."""
    slide = slide or size
    last_start = floor_to(F.col(ts), slide)
    if slide == size:
        start = last_start
    else:
        n = -(-size // slide)
        offsets = F.sequence(F.lit(0), F.lit(n - 1))
        start = F.explode(
            F.transform(offsets, lambda i: last_start - i * F.lit(slide).cast("long"))
        )
    out = df.withColumn("window_start", start)
    if slide != size:
        # A window must still contain the row: start > ts - size.
        out = out.where(F.col("window_start") > F.col(ts) - size)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size).cast("long"))


def keyed_event_windows(df: DataFrame, key: str = "id", ts: str = "ts") -> DataFrame:
    """Rows with a key and a valid ten-digit event time."""
    return df.where(F.col(key).isNotNull() & valid_epoch_seconds(F.col(ts)))


def window_count_sum(
    df: DataFrame, key: str = "id", ts: str = "ts", measure: str = "vc", size: int = 10, slide: int | None = None
) -> DataFrame:
    """Rows and summed measure per key and event-time window."""
    w = with_event_windows(keyed_event_windows(df, key, ts), ts, size, slide)
    return w.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col(measure).cast("long")).alias("sum_vc")
    )


def window_all(df: DataFrame, ts: str = "ts", measure: str = "vc", size: int = 10) -> DataFrame:
    """Unkeyed tumbling windows over all rows with a valid event time.

    The partial aggregate runs before the shuffle, so even one window's rows
    never meet in one task.
    """
    w = with_event_windows(df.where(valid_epoch_seconds(F.col(ts))), ts, size)
    return w.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col(measure).cast("long")).alias("sum_vc"),
        F.max(measure).alias("max_vc"),
    )


def window_reduce(df: DataFrame, key="id", ts="ts", measure="vc", order="seq", size=10) -> DataFrame:
    """Per key and window: ts of the latest-arrived row and summed measure."""
    w = with_event_windows(keyed_event_windows(df, key, ts), ts, size)
    return w.groupBy(key, "window_start", "window_end").agg(
        F.max_by(F.col(ts), F.col(order)).alias("last_ts"),
        F.sum(F.col(measure).cast("long")).alias("sum_vc"),
    )


def window_aggregate_text(df: DataFrame, key="id", ts="ts", measure="vc", size=10) -> DataFrame:
    """Incremental aggregate with three types: int input, bigint accumulator
    starting at 0, text output."""
    w = with_event_windows(keyed_event_windows(df, key, ts), ts, size)
    acc = F.coalesce(F.sum(F.col(measure).cast("long")), F.lit(0).cast("long"))
    return w.groupBy(key, "window_start", "window_end").agg(acc.cast("string").alias("result"))


def window_rows(df: DataFrame, key="id", ts="ts", order="seq", measure="vc", size=10) -> DataFrame:
    """Every row of each key's window, ordered by arrival, with its bounds.

    This is the "process the whole window" form: the output row carries the
    window's rows as an array, so it holds what the window holds.
    """
    w = with_event_windows(keyed_event_windows(df, key, ts), ts, size)
    row = F.struct(F.col(order).alias("seq"), F.col(ts).alias("ts"), F.col(measure).alias("vc"))
    return w.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sort_array(F.collect_list(row)).alias("rows")
    )


def window_arrival_time(
    df: DataFrame, key="id", time_col="ingest_time", measure="vc", size=10, slide: int | None = None
) -> DataFrame:
    """Rows and summed measure per key and arrival-time window (timestamps)."""
    slide = slide or size
    d = df.where(F.col(key).isNotNull())
    win = F.window(F.col(time_col), f"{size} seconds", f"{slide} seconds")
    return (
        d.groupBy(F.col(key), win.alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum(F.col(measure).cast("long")).alias("sum_vc"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt", "sum_vc")
    )


def sessions(
    df: DataFrame,
    key: str = "id",
    ts: str = "ts",
    gap: int | Column = 5,
    measure: str | None = "vc",
    width: int = SESSION_RANGE,
) -> DataFrame:
    """Per-key sessions: each row covers ``[ts, ts + gap)``; covers that
    overlap or touch merge.  ``gap`` may be a column (a per-row gap).

    Rows are merged inside time ranges of ``width`` seconds, so a hot key's history
    is spread over many tasks, after equal covers have become one row where they
    lie.  Most merged pieces are whole sessions.  Only those that
    touch another range are joined further, and these are first brought down to
    two rows per key and range at most.  Rows without a key are left out.
    """
    g = F.lit(gap).cast("long") if isinstance(gap, int) else col_of(gap).cast("long")
    aggs = {"session_end": F.max(F.col(ts) + g), "cnt": F.count(F.lit(1))}
    if measure:
        aggs["sum_vc"] = F.sum(F.col(measure).cast("long"))
    merged = [F.max("session_end").alias("session_end")]
    merged += [F.sum(name).cast("long").alias(name) for name in aggs if name != "session_end"]
    cover = F.session_window(F.timestamp_seconds(F.col(ts)), F.make_interval(secs=g))
    pieces = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, floor_to(ts, width).alias("__range"), cover.alias("__cover"))
        .agg(F.min(ts).alias("session_start"), *[value.alias(name) for name, value in aggs.items()])
        .drop("__cover")
    )
    before = (Window.unboundedPreceding, -1)
    ranges = Window.partitionBy(key).orderBy("__range").rowsBetween(*before)
    reached = (
        pieces.groupBy(key, "__range")
        .agg(F.max("session_end").alias("__end"))
        .select(key, "__range", F.max("__end").over(ranges).alias("__reach"))
        .where("__reach >= __range")
    )
    placed = pieces.join(reached, [key, "__range"], "left").withColumn(
        "__joins", F.coalesce(F.col("session_start") <= F.col("__reach"), F.lit(False))
    )
    touching = F.col("__joins") | (F.col("session_end") >= F.col("__range") + width)
    by_start = Window.partitionBy(key).orderBy("session_start")
    reach = F.max("session_end").over(by_start.rowsBetween(*before))
    first = F.max("__opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    joined = (
        placed.where(touching)
        .groupBy(key, "__range", "__joins")
        .agg(F.min("session_start").alias("session_start"), *merged)
        .withColumn("__reach", reach)
        .withColumn("__apart", F.coalesce(F.col("session_start") > F.col("__reach"), F.lit(True)))
        .withColumn("__opens", F.when(F.col("__apart"), F.col("session_start")))
        .withColumn("__first", first)
        .groupBy(key, "__first")
        .agg(*merged)
        .withColumnRenamed("__first", "session_start")
    )
    return placed.where(~touching).select(joined.columns).union(joined)
