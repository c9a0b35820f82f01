"""Watermarks and late data, computed exactly per row in batch.

A stream's watermark at a row is the largest valid event time among all
rows that arrived before it (by ``seq``), minus an allowed delay.  That is a
global running maximum; it is computed with the bucketed prefix scan, so no
task ever holds more than one bucket of arrivals and the carried-in maxima
form a table with one row per bucket.

From the watermark each row is classified against its window:

* on time when the watermark is below the window end,
* a revision when it is at or past the end but within the allowed lateness,
* too late otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalars import floor_to, valid_epoch_seconds, valid_ts_or_null
from ..session import materialize
from .scan import Scan, bucket_width, prefix_scan, with_max_before
from .windows import with_event_windows


def with_max_ts_before(
    df: DataFrame, seq: str = "seq", ts: str = "ts", out: str = "max_ts_before", width: int | None = None
) -> DataFrame:
    """Largest valid ts among the rows with a smaller ``seq`` (null first)."""
    w = width if width is not None else bucket_width(df, seq)
    return with_max_before(df, seq, valid_ts_or_null(ts), out, w)


def lateness_audit(df: DataFrame, delay: int = 3, seq="seq", ts="ts", width=None) -> DataFrame:
    """Each row with a valid ts, the watermark it met (ms) and a late flag.

    The watermark in milliseconds is ``max_before * 1000 - delay * 1000 - 1``
    and a row is late when its own time is not after it.
    """
    d = with_max_ts_before(df, seq, ts, width=width).where(valid_epoch_seconds(F.col(ts)))
    wm = F.col("max_ts_before") * 1000 - delay * 1000 - 1
    return d.withColumn("wm_ms", wm).withColumn(
        "late", F.coalesce(F.col(ts) * 1000 <= F.col("wm_ms"), F.lit(False))
    )


def _keyed_with_watermark(df, key, seq, ts, delay, width):
    d = with_max_ts_before(df, seq, ts, width=width)
    d = d.where(F.col(key).isNotNull() & valid_epoch_seconds(F.col(ts)))
    return d.withColumn("wm", F.col("max_ts_before") - delay)


def windows_dropping_late(
    df: DataFrame, key="id", seq="seq", ts="ts", measure="vc", size=10, delay=3, width=None
) -> DataFrame:
    """Per key and tumbling window: rows kept and their summed measure, a row
    being dropped when its watermark has reached its window's end."""
    d = with_event_windows(_keyed_with_watermark(df, key, seq, ts, delay, width), ts, size)
    kept = d.where(F.col("wm").isNull() | (F.col("wm") < F.col("window_end")))
    return kept.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col(measure).cast("long")).alias("sum_vc")
    )


def too_late_rows(
    df: DataFrame, key="id", seq="seq", ts="ts", size=10, delay=3, lateness=2, width=None
) -> DataFrame:
    """Rows whose window had closed, allowed lateness included, on arrival."""
    d = _keyed_with_watermark(df, key, seq, ts, delay, width)
    end = floor_to(F.col(ts), size) + size
    return d.where(F.col("wm") >= end + lateness)


def allowed_lateness_firings(
    df: DataFrame, key="id", seq="seq", ts="ts", size=10, delay=3, lateness=2, width=None
) -> DataFrame:
    """Firings of tumbling windows with allowed lateness.

    A window with on-time rows fires once, at the first arrival that moves
    the watermark to its end (``fire_seq``, null if that never happens),
    counting its on-time rows.  Each revision row fires it again at once
    with the count so far.  Too-late rows are not counted.
    """
    base = with_max_ts_before(df, seq, ts, width=width)
    rows = base.where(F.col(key).isNotNull() & valid_epoch_seconds(F.col(ts)))
    rows = with_event_windows(rows.withColumn("wm", F.col("max_ts_before") - delay), ts, size)
    on_time = F.col("wm").isNull() | (F.col("wm") < F.col("window_end"))
    revision = ~on_time & (F.col("wm") < F.col("window_end") + lateness)
    # The tagged rows and the on-time counts feed several branches; each is
    # written once rather than recomputed per branch.
    rows = materialize(
        rows.select(
            key, seq, "window_start", "window_end", on_time.alias("__on_time"), revision.alias("__revision")
        )
    )

    ontime = materialize(
        rows.where("__on_time")
        .groupBy(key, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("__on"))
    )

    reach = first_arrival_reaching(
        df, ontime.select((F.col("window_end") + delay).alias("__t")).distinct(), seq, ts
    )
    fire = reach.select((F.col("__t") - delay).alias("window_end"), "fire_seq")
    first_firing = ontime.join(fire, "window_end", "left").select(
        key, "window_start", "window_end", "fire_seq", F.col("__on").alias("cnt")
    )

    revisions = rows.where("__revision").select(key, "window_start", "window_end", seq)
    per_window = Window.partitionBy(key, "window_start").orderBy(seq)
    late_firings = (
        revisions.join(ontime, [key, "window_start", "window_end"], "left")
        .withColumn(
            "cnt", F.coalesce(F.col("__on"), F.lit(0)) + F.row_number().over(per_window)
        )
        .select(key, "window_start", "window_end", F.col(seq).alias("fire_seq"), F.col("cnt").cast("long"))
    )
    return first_firing.unionByName(late_firings)


def first_arrival_reaching(df: DataFrame, times: DataFrame, seq: str = "seq", ts: str = "ts") -> DataFrame:
    """For each time ``__t`` of ``times``: the smallest ``seq`` among rows of
    ``df`` whose valid event time is at least ``__t`` (``fire_seq``, null if
    none) -- the arrival that first moves the watermark there.

    A suffix minimum of seq over distinct event seconds, probed at each
    time.  The rows are first reduced to one per second, so the scan is
    bounded by the time span, not by rows.
    """
    valid = df.where(valid_epoch_seconds(F.col(ts)))
    per_second = (
        valid.groupBy(F.col(ts).alias("__t"))
        .agg(F.min(seq).alias("__minseq"))
        .withColumn("__kind", F.lit(0))
    )
    probes = times.select("__t").withColumn("__minseq", F.lit(None).cast("long")).withColumn("__kind", F.lit(1))
    both = per_second.unionByName(probes).withColumn("__neg_t", -F.col("__t"))
    scanned = prefix_scan(
        both,
        [],
        [F.col("__neg_t"), F.col("__kind")],
        "__neg_t",
        [Scan("__fire", "min", F.col("__minseq"))],
        bucket_width(valid, ts),
    )
    return scanned.where(F.col("__kind") == 1).select("__t", F.col("__fire").alias("fire_seq"))


def sliding_level_counts(
    df: DataFrame, seq="seq", ts="ts", measure="vc", size=10, slide=5, delay=3, width=None
) -> DataFrame:
    """Count per (sliding window, level), a row leaving out every window
    whose end its watermark has reached."""
    d = with_max_ts_before(df, seq, ts, width=width)
    d = d.where(valid_epoch_seconds(F.col(ts)) & F.col(measure).isNotNull())
    d = with_event_windows(d.withColumn("wm", F.col("max_ts_before") - delay), ts, size, slide)
    d = d.where(F.col("wm").isNull() | (F.col("wm") < F.col("window_end")))
    return d.groupBy("window_start", "window_end", measure).agg(F.count(F.lit(1)).alias("cnt"))


def top_levels_per_window(counts: DataFrame, measure="vc", n=2) -> DataFrame:
    """Rank levels in each window by count (desc), then level (asc)."""
    w = Window.partitionBy("window_end").orderBy(F.col("cnt").desc(), F.col(measure).asc())
    return counts.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)


def event_time_deadlines(df: DataFrame, key="id", ts="ts", delay=5, wait=3) -> DataFrame:
    """Distinct (key, ts + delay) timers that the final watermark fires.

    The final watermark is the largest valid ts minus ``wait`` minus 1 ms, so
    a timer fires when ``deadline * 1000 <= max_ts * 1000 - wait * 1000 - 1``.
    The maximum is a scalar subquery, evaluated once.
    """
    valid = df.where(valid_epoch_seconds(F.col(ts)))
    max_ts = valid.agg(F.max(ts)).scalar()
    timers = (
        valid.where(F.col(key).isNotNull())
        .select(key, (F.col(ts) + delay).alias("deadline"))
        .distinct()
    )
    return timers.where(F.col("deadline") * 1000 <= max_ts * 1000 - wait * 1000 - 1)


def arrival_deadlines(df: DataFrame, key="id", time_col="ingest_time", delay=5) -> DataFrame:
    """Distinct (key, arrival time + delay) wall-clock timers."""
    fire = F.col(time_col) + F.make_dt_interval(secs=F.lit(delay))
    return df.where(F.col(key).isNotNull()).select(key, fire.alias("fire_time")).distinct()


def source_progress(df: DataFrame, source="source", ts="ts", time_col="ingest_time", idle=5) -> DataFrame:
    """Per feed: event-time progress, last arrival and idleness, plus the
    overall progress (smallest progress among active feeds)."""
    per_source = df.groupBy(source).agg(
        F.max(valid_ts_or_null(F.col(ts))).alias("max_ts"),
        F.max(time_col).alias("last_ingest"),
    )
    # One row per feed: the window below is over a table of feeds, not rows.
    everything = Window.partitionBy()
    latest = F.max("last_ingest").over(everything)
    flagged = per_source.withColumn(
        "idle", F.col("last_ingest") < latest - F.make_dt_interval(secs=F.lit(idle))
    )
    progress = F.min(F.when(~F.col("idle"), F.col("max_ts"))).over(everything)
    return flagged.withColumn("progress", progress).select(
        source, "max_ts", "last_ingest", "idle", "progress"
    )
