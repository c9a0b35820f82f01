"""Running (per-row) aggregates of a keyed stream in arrival order.

Each function returns one row per input row whose key is not null, carrying
the aggregate of the key's rows up to that row in ``order`` (``seq`` by
default).  All of them are prefix scans (see ``scan.py``), so a hot key is
spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .scan import Scan, bucket_width, prefix_scan


def _width(df: DataFrame, order: str, width: int | None) -> int:
    return width if width is not None else bucket_width(df, order)


def _scan(df, key, order, scans, width, nullable_keys=False, keep_bucket=False):
    keys = [key] if isinstance(key, str) else list(key)
    return prefix_scan(
        df, keys, [F.col(order)], order, scans, _width(df, order, width), nullable_keys, keep_bucket
    )


def _with_key(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def running_sum(df, key="id", order="seq", measure="vc", width=None) -> DataFrame:
    """Sum of the key's non-null measures so far (null while none)."""
    d = _with_key(df, key)
    out = _scan(d, key, order, [Scan("sum_vc", "sum", F.col(measure).cast("long"))], width)
    return out.select(order, key, measure, "sum_vc")


def running_avg(df, key="id", order="seq", measure="vc", width=None) -> DataFrame:
    """Mean of the key's non-null measures so far, as a double."""
    d = _with_key(df, key)
    m = F.col(measure).cast("long")
    out = _scan(d, key, order, [Scan("__s", "sum", m), Scan("__n", "count", m)], width)
    return out.select(
        order,
        key,
        measure,
        F.when(F.col("__n") > 0, F.col("__s") / F.col("__n")).cast("double").alias("avg_vc"),
    )


def _first_and_extreme(df, key, order, measure, keep, op, width):
    d = _with_key(df, key)
    scans = [
        Scan("__first", "min", F.struct(F.col(order).alias("o"), F.col(keep).alias("v"))),
        Scan("__ext", op, F.col(measure)),
    ]
    return _scan(d, key, order, scans, width)


def running_max(df, key="id", order="seq", measure="vc", keep="ts", width=None) -> DataFrame:
    """Largest measure so far; ``keep`` stays as in the key's first row."""
    out = _first_and_extreme(df, key, order, measure, keep, "max", width)
    return out.select(order, key, F.col("__first.v").alias(keep), F.col("__ext").alias("max_vc"))


def running_min(df, key="id", order="seq", measure="vc", keep="ts", width=None) -> DataFrame:
    """Smallest measure so far; ``keep`` stays as in the key's first row."""
    out = _first_and_extreme(df, key, order, measure, keep, "min", width)
    return out.select(order, key, F.col("__first.v").alias(keep), F.col("__ext").alias("min_vc"))


def _best_row(df, key, order, measure, carry, op, width):
    d = _with_key(df, key)
    if op == "max":
        # Largest measure first, then the smallest order value (earliest row).
        rank = F.struct(
            F.col(measure).alias("m"),
            (-F.col(order)).alias("tie"),
            F.col(order).alias("o"),
            F.col(carry).alias("c"),
        )
    else:
        rank = F.struct(
            F.col(measure).alias("m"),
            F.col(order).alias("tie"),
            F.col(order).alias("o"),
            F.col(carry).alias("c"),
        )
    best = F.when(F.col(measure).isNotNull(), rank)
    out = _scan(d, key, order, [Scan("__best", op, best)], width)
    return out.select(
        order,
        key,
        F.col("__best.o").alias("best_seq"),
        F.col("__best.c").alias(carry),
        F.col("__best.m").alias(measure),
    )


def running_max_by(df, key="id", order="seq", measure="vc", carry="ts", width=None) -> DataFrame:
    """The whole row holding the largest measure so far; earliest wins ties."""
    return _best_row(df, key, order, measure, carry, "max", width)


def running_min_by(df, key="id", order="seq", measure="vc", carry="ts", width=None) -> DataFrame:
    """The whole row holding the smallest measure so far; earliest wins ties."""
    return _best_row(df, key, order, measure, carry, "min", width)


def running_reduce(df, key="id", order="seq", measure="vc", latest="ts", width=None) -> DataFrame:
    """Fold: keep the latest-arrived ``latest`` value and add up the measure.

    The fold's ``latest`` field is always the current row's own value (the
    newest arrival), so only the sum needs a scan.
    """
    d = _with_key(df, key)
    out = _scan(d, key, order, [Scan("sum_vc", "sum", F.col(measure).cast("long"))], width)
    return out.select(order, key, latest, "sum_vc")


def running_histogram(df, key="id", order="seq", measure="vc", width=None) -> DataFrame:
    """Count of the key's rows so far that share this row's measure."""
    d = df.where(F.col(key).isNotNull() & F.col(measure).isNotNull())
    out = _scan(d, [key, measure], order, [Scan("cnt", "count", F.lit(1))], width)
    return out.select(order, key, measure, F.col("cnt").cast("long"))


def running_count(df, shard=("source", "kafka_partition"), order="seq", width=None) -> DataFrame:
    """Records seen so far on each shard, emitted with every record."""
    keys = list(shard)
    out = _scan(df, keys, order, [Scan("cnt", "count", F.lit(1))], width, nullable_keys=True)
    return out.select(order, *keys, F.col("cnt").cast("long"))


def _with_top(df: DataFrame, measure: str, order: Window, k: int) -> DataFrame:
    """Add ``__top``: the ``k`` largest measures up to each row of the window, descending.

    The j-th largest of a prefix is the running maximum of ``min(v_r, (j-1)-th
    largest before r)``, so each level is a plain running maximum of the last.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn("__a1", F.col(measure))
    for j in range(2, k + 1):
        larger = F.max(f"__a{j - 1}").over(before)
        d = d.withColumn("__e", larger).withColumn(
            f"__a{j}", F.when(F.col(measure).isNotNull() & F.col("__e").isNotNull(), F.least(measure, "__e"))
        )
    names = [f"__a{j}" for j in range(1, k + 1)]
    d = d.withColumns({f"{a}m": F.max(a).over(so_far) for a in names})
    top = F.filter(F.array(*[F.col(f"{a}m") for a in names]), lambda x: x.isNotNull())
    return d.withColumn("__top", top).drop("__e", *names, *[f"{a}m" for a in names])


def running_top_k(df, key="id", order="seq", measure="vc", k=3, width=None) -> DataFrame:
    """The ``k`` largest measures so far, descending, duplicates kept.

    Works like the other scans: the top inside each (key, bucket), the top of
    all earlier buckets from a table of at most ``k`` values per bucket, and
    both merged.  Rows are shuffled by (key, bucket) twice, once for each part;
    nothing is written in between.
    """
    d = _with_key(df, key).select(order, key, measure)
    bucket = F.col(order).cast("long")
    d = d.withColumn("__b", bucket - F.pmod(bucket, F.lit(_width(d, order, width)).cast("long")))
    d = _with_top(d, measure, Window.partitionBy(key, "__b").orderBy(order), k)
    # A running top only grows, so its maximum is the last one.
    values = d.groupBy(key, "__b").agg(F.max("__top").alias("__t")).select(
        key, "__b", F.posexplode_outer("__t").alias("__j", "__v")
    )
    per_key = Window.partitionBy(key).orderBy("__b")
    carried = (
        _with_top(values, "__v", Window.partitionBy(key).orderBy("__b", "__j"), k)
        .groupBy(key, "__b")
        .agg(F.max("__top").alias("__t"))
        .select(key, "__b", F.lag("__t").over(per_key).alias("__c"))
    )
    both = F.when(F.col("__c").isNull(), F.col("__top")).otherwise(F.concat("__c", "__top"))
    top = F.slice(F.sort_array(both, asc=False), 1, k)
    return d.join(carried, [key, "__b"]).select(order, key, top.alias("top"))


def level_jumps(df, key="id", order="seq", measure="vc", limit=10, width=None) -> DataFrame:
    """Rows whose measure differs from the key's previous one by more than
    ``limit``; the first row of a key is compared with 0."""
    d = df.where(F.col(key).isNotNull() & F.col(measure).isNotNull())
    prev = F.struct(F.col(order).alias("o"), F.col(measure).alias("v"))
    out = _scan(d, key, order, [Scan("__prev", "max", prev, inclusive=False)], width)
    out = out.withColumn("prev_vc", F.coalesce(F.col("__prev.v"), F.lit(0)))
    return out.where(F.abs(F.col(measure).cast("long") - F.col("prev_vc")) > limit).select(
        order, key, measure, "prev_vc"
    )


def last_value_ttl(
    df, key="id", order="seq", measure="vc", time_col="ingest_time", ttl_seconds=5, level=10, width=None
) -> DataFrame:
    """Per key, the last stored high value, read before storing a new one.

    Every row reads the stored value (which renews it) and then stores its
    measure when it is above ``level``.  A value expires when the time since
    the key's previous row is at least ``ttl_seconds``.  So a row sees the
    latest high value among the earlier rows of its run, a run being cut at
    every gap of at least the TTL.
    """
    d = _with_key(df, key).select(order, key, measure, time_col)
    w = F.lit(_width(d, order, width)).cast("long")
    place = F.col(order).cast("long")
    d = d.withColumns({"__t": F.unix_micros(F.col(time_col)), "__b": place - F.pmod(place, w)})
    expired = lambda since: F.col("__t") - since >= ttl_seconds * 1_000_000
    high = F.when(F.col(measure) > level, F.struct(F.col(order).alias("o"), F.col(measure).alias("v")))

    # Inside a bucket; where its first row's run starts is known only from earlier buckets.
    rows = Window.partitionBy(key, "__b").orderBy(order)
    before = (Window.unboundedPreceding, -1)
    d = d.withColumns({"__last": F.lag("__t").over(rows), "__high": F.max(high).over(rows.rowsBetween(*before))})
    cut = F.when(expired(F.col("__last")), F.col(order))
    d = d.withColumn("__run", F.max(cut).over(rows.rowsBetween(Window.unboundedPreceding, 0)))

    # What earlier buckets hand on, from one row per bucket.
    buckets = Window.partitionBy(key).orderBy("__b")
    handed = (
        d.groupBy(key, "__b")
        .agg(
            F.min(order).alias("__first"),
            F.min_by("__t", order).alias("__t"),
            F.max_by("__t", order).alias("__end"),
            F.max(high).alias("__own_high"),
            F.max("__run").alias("__own_run"),
        )
        .withColumns({"__since": F.lag("__end").over(buckets), "__n": F.row_number().over(buckets)})
        .withColumn("__start", F.when((F.col("__n") == 1) | expired(F.col("__since")), F.col("__first")))
        .select(
            key,
            "__b",
            F.greatest(
                "__start", F.max(F.greatest("__own_run", "__start")).over(buckets.rowsBetween(*before))
            ).alias("__earlier_run"),
            F.max("__own_high").over(buckets.rowsBetween(*before)).alias("__earlier_high"),
        )
    )
    latest = F.coalesce("__high", "__earlier_high")
    value = F.when(latest["o"] >= F.greatest("__run", "__earlier_run"), latest["v"])
    return d.join(handed, [key, "__b"]).select(order, key, value.cast("int").alias("prev_value"))


def changelog(df, key="id", order="seq", measure="vc", width=None) -> DataFrame:
    """Changelog of a running per-key sum: ``+I`` at a key's first row, then
    a ``-U``/``+U`` pair whenever the sum changes.  Null keys form a group."""
    m = F.col(measure).cast("long")
    scans = [
        Scan("__s", "sum", m),
        Scan("__ps", "sum", m, inclusive=False),
        Scan("__pn", "count", F.lit(1), inclusive=False),
    ]
    d = _scan(df, key, order, scans, width, nullable_keys=True)
    first = F.col("__pn") == 0
    changed = ~F.col("__s").eqNullSafe(F.col("__ps"))
    entries = (
        F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col("__s").alias("sum_vc"))))
        .when(
            changed,
            F.array(
                F.struct(F.lit("-U").alias("op"), F.col("__ps").alias("sum_vc")),
                F.struct(F.lit("+U").alias("op"), F.col("__s").alias("sum_vc")),
            ),
        )
        .otherwise(F.array().cast("array<struct<op:string,sum_vc:bigint>>"))
    )
    return (
        d.select(order, key, F.explode(entries).alias("e"))
        .select(order, F.col("e.op").alias("op"), key, F.col("e.sum_vc").alias("sum_vc"))
    )


def global_window_firings(df, key="id", order="seq", measure="vc", limit=100, width=None) -> DataFrame:
    """One endless window per key that fires at rows whose measure exceeds
    ``limit``, reporting the rows and sum accumulated so far."""
    d = _with_key(df, key)
    scans = [Scan("cnt", "count", F.lit(1)), Scan("sum_vc", "sum", F.col(measure).cast("long"))]
    out = _scan(d, key, order, scans, width)
    return out.where(F.col(measure) > limit).select(
        order, key, F.col("cnt").cast("long"), "sum_vc"
    )


def count_window_tumbling(df, key="id", order="seq", measure="vc", size=5, width=None) -> DataFrame:
    """Consecutive groups of ``size`` arrivals per key; only full groups."""
    d = _with_key(df, key)
    numbered = _scan(d, key, order, [Scan("__n", "count", F.lit(1), inclusive=False)], width)
    numbered = numbered.withColumn("window_no", (F.col("__n") / F.lit(size)).cast("long"))
    return (
        numbered.groupBy(key, "window_no")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.max(order).alias("last_seq"),
            F.sum(F.col(measure).cast("long")).alias("sum_vc"),
        )
        .where(F.col("__rows") == size)
        .select(key, "window_no", "last_seq", "sum_vc")
    )


def count_window_sliding(df, key="id", order="seq", measure="vc", size=5, slide=2, width=None) -> DataFrame:
    """At every ``slide``-th row of a key, aggregate its last ``size`` rows.

    Row numbers and running sums come from one scan; the sum of the last
    ``size`` rows is the difference with the running sum ``size`` rows back,
    found by an equi-join on (key, row number), which spreads hot keys.
    """
    d = _with_key(df, key)
    m = F.col(measure).cast("long")
    scans = [
        Scan("__n", "count", F.lit(1)),
        Scan("__s", "sum", m),
        Scan("__nn", "count", m),
    ]
    numbered = materialize(
        _scan(d, key, order, scans, width).select(
            key, order, "__n", F.coalesce("__s", F.lit(0)).alias("__s"), "__nn"
        )
    )
    emit = numbered.where(F.col("__n") % slide == 0)
    back = numbered.select(
        F.col(key).alias("__bk"),
        (F.col("__n") + size).alias("__bn"),
        F.col("__s").alias("__bs"),
        F.col("__nn").alias("__bnn"),
    )
    joined = emit.join(
        back, (emit[key] == back["__bk"]) & (emit["__n"] == back["__bn"]), "left"
    )
    nonnull = F.col("__nn") - F.coalesce("__bnn", F.lit(0))
    return joined.select(
        key,
        order,
        F.least(F.col("__n"), F.lit(size)).cast("long").alias("cnt"),
        F.when(nonnull > 0, F.col("__s") - F.coalesce("__bs", F.lit(0))).alias("sum_vc"),
    )


def arrival_gaps(df, key="id", order="seq", time_col="ingest_time", min_gap_seconds=300, width=None) -> DataFrame:
    """Per key, arrivals that follow the key's previous arrival by at least
    ``min_gap_seconds`` of wall-clock time (outages of a sensor's feed)."""
    d = _with_key(df, key).select(order, key, time_col)
    t = F.unix_micros(F.col(time_col))
    prev = F.struct(F.col(order).alias("o"), t.alias("t"))
    out = _scan(d, key, order, [Scan("__prev", "max", prev, inclusive=False)], width)
    gap = (t - F.col("__prev.t")) / 1_000_000
    return out.where(F.col("__prev").isNotNull() & (gap >= min_gap_seconds)).select(
        key,
        order,
        F.col("__prev.o").alias("prev_seq"),
        F.col(time_col).alias("arrived_at"),
        gap.cast("double").alias("gap_seconds"),
    )
