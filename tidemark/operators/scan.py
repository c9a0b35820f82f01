"""Prefix scans in arrival order that stay balanced when keys are skewed.

A running aggregate ("sum of this sensor's levels so far") is naturally a
window ``partitionBy(key).orderBy(seq)``.  That puts every row of a key into
one task, and a single hot sensor can hold a third of a feed.  The scans here
split each key's history into fixed ranges of the order column (buckets):

1. inside every ``(key, bucket)`` a window computes the local running value;
2. a grouped aggregate (partial aggregation before the shuffle) gives one
   total per ``(key, bucket)``;
3. a window over those totals, ordered by bucket, gives what all earlier
   buckets of the key contribute;
4. that small table is joined back on ``(key, bucket)`` and combined.

Every task holds at most one bucket of one key, the bucket table has one row
per non-empty ``(key, bucket)`` and is the only thing ordered per key, and
the join keeps the partitioning of step 1, so the big side is shuffled once.
Only associative operations with an identity are scanned: sum, count, max
and min (max/min also over structs, which gives arg-max and "last value").
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

# Buckets never get narrower than this many order values, so small inputs
# are not cut into many tiny window partitions.
MIN_BUCKET_WIDTH = 1 << 14


@dataclass(frozen=True)
class Scan:
    """One running aggregate: ``op`` of ``expr`` over earlier rows.

    ``inclusive`` includes the current row; otherwise only rows before it.
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


_WIDTHS: dict[tuple[int, str, int], int] = {}


def bucket_width(df: DataFrame, order_col: str, min_width: int = MIN_BUCKET_WIDTH) -> int:
    """Bucket width for ``order_col``: about the square root of its range.

    With ``n`` distinct order values this gives about ``sqrt(n)`` buckets of
    about ``sqrt(n)`` values, balancing the per-bucket sort against the size
    of the per-key bucket table.  Runs one small aggregate, remembered per
    logical plan: the width only tunes the work split (any width gives the
    same result), so a stale value after the data changed costs nothing but
    balance.
    """
    key = (df.semanticHash(), order_col, min_width)
    if key in _WIDTHS:
        return _WIDTHS[key]
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    width = 1
    if lo is not None:
        span = int(hi) - int(lo) + 1
        while width * width < span:
            width <<= 1
    width = max(min_width, width)
    if len(_WIDTHS) > 1024:
        _WIDTHS.clear()
    _WIDTHS[key] = width
    return width


def _combine(op: str, carried: Column, local: Column) -> Column:
    if op == "count":
        return F.coalesce(carried, F.lit(0)) + local
    if op == "sum":
        return (
            F.when(carried.isNull(), local)
            .when(local.isNull(), carried)
            .otherwise(carried + local)
        )
    if op == "max":
        return F.greatest(carried, local)
    if op == "min":
        return F.least(carried, local)
    raise ValueError(f"unsupported scan operation {op!r}")


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(0))
    return F.lit(0).cast(dtype)


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket_by: Column | str,
    scans: Sequence[Scan],
    width: int,
    nullable_keys: bool = False,
    keep_bucket: bool = False,
    read_once: bool = False,
) -> DataFrame:
    """Add one column per ``Scan`` holding its running value.

    ``order`` must be a total order within each key; ``bucket_by`` is a
    numeric column that never decreases along ``order`` (usually the same
    column).  With ``nullable_keys`` a null key is a group of its own.

    With ``keep_bucket`` the bucket (and key helper) columns stay in the
    output; a following scan with the same keys and width then reuses them,
    and since the rows are already partitioned by them it needs no new
    shuffle.

    With ``read_once`` the rows are stored after their shuffle, so that ``df``, if it is
    costly to read, is not read again for the totals.
    """
    bucket_col = F.col(bucket_by) if isinstance(bucket_by, str) else bucket_by
    d = df
    part_keys: list[str] = []
    helpers: list[str] = []
    for i, k in enumerate(keys):
        if nullable_keys:
            if f"__k{i}n" not in d.columns:
                dtype = d.schema[k].dataType
                d = d.withColumns(
                    {
                        f"__k{i}n": F.col(k).isNull(),
                        f"__k{i}v": F.coalesce(F.col(k), _default_for(dtype)),
                    }
                )
            part_keys += [f"__k{i}n", f"__k{i}v"]
            helpers += [f"__k{i}n", f"__k{i}v"]
        else:
            part_keys.append(k)
    if "__b" not in d.columns:
        b = bucket_col.cast("long")
        d = d.withColumn("__b", b - F.pmod(b, F.lit(width).cast("long")))
    helpers.append("__b")
    local_part = [*part_keys, "__b"]

    ordered = Window.partitionBy(*local_part).orderBy(*order)
    local_cols = {}
    for s in scans:
        frame = ordered.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        local_cols[f"__l_{s.name}"] = _LOCAL[s.op](s.expr).over(frame)
    d = d.withColumns(local_cols)
    if read_once:
        d = materialize(d)

    totals = d.groupBy(*local_part).agg(
        *[_LOCAL[s.op](s.expr).alias(f"__t_{s.name}") for s in scans]
    )
    earlier = Window.partitionBy(*part_keys).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = totals.select(
        *local_part,
        *[_CARRY[s.op](F.col(f"__t_{s.name}")).over(earlier).alias(f"__c_{s.name}") for s in scans],
    )
    joined = d.join(carried, on=local_part, how="inner")
    out = joined.withColumns(
        {s.name: _combine(s.op, F.col(f"__c_{s.name}"), F.col(f"__l_{s.name}")) for s in scans}
    )
    drop = [f"__l_{s.name}" for s in scans] + [f"__c_{s.name}" for s in scans]
    if not keep_bucket:
        drop += helpers
    return out.drop(*drop)


def with_max_before(
    df: DataFrame,
    order_col: str,
    value: Column,
    out: str,
    width: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Largest ``value`` over the rows that come strictly before each row."""
    return prefix_scan(
        df, keys, [F.col(order_col)], order_col, [Scan(out, "max", value, inclusive=False)], width
    )
