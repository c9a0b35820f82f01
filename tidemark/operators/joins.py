"""Stream joins expressed as equi-joins Spark can partition.

* Interval join: key equality plus a time band.  A join on the key alone
  would pair every row of a hot sensor with every other row of it before
  filtering.  Each right row gets one time bucket and each left row the
  (at most two) buckets its band touches, so the equi-join on
  ``(key, bucket)`` only meets rows that are close in time.
* Window join: equality on ``(key, window_start)``.
* Unbounded join: plain key equality with a registry.
* As-of join with a rule stream: the rule table is reduced to validity
  ranges, cut into time buckets, and joined on the bucket.

Registry and rule tables carry no broadcast hint: Spark sends a side to every
task only while its size in bytes allows, and otherwise shuffles, where adaptive
execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import floor_to, is_integer_text, strict_integer, valid_epoch_seconds
from ..session import materialize
from .scan import Scan, bucket_width, prefix_scan

def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    lo: int,
    hi: int,
    bucket: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lo <= right_ts <= left_ts + hi``.

    Column names of the two sides must not clash.
    """
    size = bucket or max(2 * (hi - lo), 1)
    first = floor_to(F.col(left_ts) + lo, size)
    last = floor_to(F.col(left_ts) + hi, size)
    lb = left.withColumn("__lb", F.explode(F.sequence(first, last, F.lit(size).cast("long"))))
    rb = right.withColumn("__rb", floor_to(F.col(right_ts), size))
    cond = (
        (lb[left_key] == rb[right_key])
        & (lb["__lb"] == rb["__rb"])
        & (rb[right_ts] >= lb[left_ts] + lo)
        & (rb[right_ts] <= lb[left_ts] + hi)
    )
    return lb.join(rb, cond, how).drop("__lb", "__rb")


def level_flow_pairs(levels: DataFrame, flows: DataFrame, lo: int = -2, hi: int = 2) -> DataFrame:
    """Readings paired with flows of the same sensor within ``[lo, hi]`` s.

    Both sides keep rows with a sensor and a valid event time.
    """
    l = levels.where(F.col("id").isNotNull() & valid_epoch_seconds("ts")).select(
        F.col("id"), F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"), F.col("vc")
    )
    r = flows.where(F.col("id").isNotNull() & valid_epoch_seconds("ts")).select(
        F.col("id").alias("__rid"),
        F.col("seq").alias("right_seq"),
        F.col("ts").alias("right_ts"),
        F.col("flow"),
    )
    return interval_join(l, r, "id", "__rid", "left_ts", "right_ts", lo, hi).drop("__rid")


def window_pairs(levels: DataFrame, flows: DataFrame, size: int = 10) -> DataFrame:
    """Readings and flows of the same sensor in the same tumbling window."""
    l = levels.where(F.col("id").isNotNull() & valid_epoch_seconds("ts")).select(
        "id",
        floor_to(F.col("ts"), size).alias("window_start"),
        F.col("seq").alias("left_seq"),
        F.col("ts").alias("left_ts"),
    )
    r = flows.where(F.col("id").isNotNull() & valid_epoch_seconds("ts")).select(
        "id",
        floor_to(F.col("ts"), size).alias("window_start"),
        F.col("seq").alias("right_seq"),
        F.col("ts").alias("right_ts"),
        "flow",
    )
    return l.join(r, ["id", "window_start"])


def usable_rules(rules: DataFrame) -> DataFrame:
    """Rules whose value is a plain 32-bit integer, with the parsed value."""
    return rules.withColumn("threshold", strict_integer(F.col("value"), "int")).where(
        F.col("threshold").isNotNull()
    )


def rejected_rules(rules: DataFrame) -> DataFrame:
    """Rules that are ignored, with the reason, for reporting."""
    parsed = rules.withColumn("__v", strict_integer(F.col("value"), "int"))
    reason = (
        F.when(F.col("value").isNull(), "missing value")
        .when(is_integer_text("value"), "out of 32-bit range")
        .otherwise("not an integer")
    )
    return parsed.where(F.col("__v").isNull()).select(
        "rule_seq", "effective_ts", "value", reason.alias("reason")
    )


def thresholds_at(
    readings: DataFrame, rules: DataFrame, ts: str = "ts", bucket_seconds: int | None = None
) -> DataFrame:
    """Attach to each reading the threshold in force at its event time, and
    the validity range of the rule that set it (``rule_from``,
    ``rule_until``; null before any rule, ``rule_until`` null for the last).

    The threshold at t is the value of the usable rule with the largest
    effective time at most t (the larger ``rule_seq`` winning ties), 0 before
    any rule.  Winning rules become validity ranges ``[from, until)``; each
    range is listed under every time bucket it overlaps, and readings find
    their range by bucket equality plus the range test.  A bucket is as wide as
    the average range, so the listed table has at most about twice as many rows
    as there are rules, however far apart they lie.  The last rule has no end;
    its readings need no join.
    """
    winners = usable_rules(rules).groupBy("effective_ts").agg(
        F.max_by("threshold", "rule_seq").alias("threshold")
    )
    n, first, last, last_threshold = winners.agg(
        F.count(F.lit(1)), F.min("effective_ts"), F.max("effective_ts"), F.max_by("threshold", "effective_ts")
    ).first()
    if n == 0:
        return readings.withColumns(
            {
                "threshold": F.lit(0),
                "rule_from": F.lit(None).cast("long"),
                "rule_until": F.lit(None).cast("long"),
            }
        )
    span = last - first + 1
    step = bucket_seconds or -(-span // n)
    ranges = rule_ranges(winners, span).select(
        F.col("effective_ts").alias("__from"),
        F.col("until").alias("__until"),
        F.col("threshold").alias("__threshold"),
        F.explode(
            F.sequence(floor_to("effective_ts", step), floor_to(F.col("until") - 1, step), F.lit(step).cast("long"))
        ).alias("__bucket"),
    )
    r = readings.withColumn("__rbucket", floor_to(ts, step))
    cond = (r["__rbucket"] == ranges["__bucket"]) & (r[ts] >= ranges["__from"]) & (r[ts] < ranges["__until"])
    in_last = F.col(ts) >= last
    return (
        r.join(ranges, cond, "left")
        .withColumn("threshold", F.when(in_last, F.lit(last_threshold)).otherwise(F.coalesce("__threshold", F.lit(0))))
        .withColumn("rule_from", F.when(in_last, F.lit(last).cast("long")).otherwise(F.col("__from")))
        .withColumn("rule_until", F.col("__until"))
        .drop("__rbucket", "__bucket", "__from", "__until", "__threshold")
    )


def rule_ranges(winners: DataFrame, span: int) -> DataFrame:
    """Rules with ``until``, the next effective time; the last rule is left out.

    This is the smallest effective time after each rule: a scan in descending
    order, bucketed so that a long rule history is never ordered in one task.
    """
    width = 1
    while width * width < span:
        width <<= 1
    scan = Scan("until", "min", F.col("effective_ts"), inclusive=False)
    backwards = winners.withColumn("__neg", -F.col("effective_ts"))
    return prefix_scan(backwards, [], [F.col("__neg")], "__neg", [scan], width).where("until is not null").drop("__neg")


def threshold_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings whose level exceeds the threshold in force at their time."""
    r = readings.where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    with_t = thresholds_at(r, rules)
    return with_t.where(F.col("vc") > F.col("threshold")).select("seq", "id", "ts", "vc", "threshold")


def both_sides(levels: DataFrame, flows: DataFrame) -> DataFrame:
    """Levels (``side`` L) and flows (R) as one table."""
    l = levels.select(
        F.lit("L").alias("side"), "seq", "id", "ts", F.lit(None).cast("int").alias("flow")
    )
    return l.unionByName(flows.select(F.lit("R").alias("side"), "seq", "id", "ts", "flow"))


def tagged_arrivals(
    both: DataFrame, delay: int = 3, width: int | None = None, reached: Mapping[str, int | None] | None = None
) -> DataFrame:
    """Rows of both sides in one arrival order, each tagged with the join
    watermark it met: the smaller of the two sides' watermarks (largest
    valid ts of that side before the row, minus ``delay``); none until both
    sides have a row with a valid time.  ``reached`` has the largest valid ts
    of each side among rows that arrived before all of ``both``."""
    w = width if width is not None else bucket_width(both, "seq")
    valid_ts = F.when(valid_epoch_seconds("ts"), F.col("ts"))
    scans = [Scan(f"__{side}", "max", F.when(F.col("side") == side, valid_ts), inclusive=False) for side in "LR"]
    tagged = prefix_scan(both, [], [F.col("seq")], "seq", scans, w)
    l, r = (F.greatest(f"__{side}", F.lit((reached or {"L": None, "R": None})[side]).cast("long")) for side in "LR")
    jwm = F.when(l.isNotNull() & r.isNotNull(), F.least(l, r) - delay)
    tagged = tagged.withColumn("join_wm", jwm).drop("__L", "__R")
    tagged = tagged.where(F.col("id").isNotNull() & valid_epoch_seconds("ts"))
    return tagged.withColumn("late", F.coalesce(F.col("ts") < F.col("join_wm"), F.lit(False)))


def late_row(rows: DataFrame, side: str) -> DataFrame:
    """Late rows of one side in the shape of the join's result, the other side null."""
    none = {name: F.lit(None).cast("long").alias(name) for name in ("left_seq", "left_ts", "right_seq", "right_ts")}
    kind, place = ("left_late", "left") if side == "L" else ("right_late", "right")
    own = {f"{place}_seq": F.col("seq").alias(f"{place}_seq"), f"{place}_ts": F.col("ts").alias(f"{place}_ts")}
    return rows.select(F.lit(kind).alias("kind"), "id", *(none | own).values(), "flow")


def interval_join_diverting_late(
    levels: DataFrame, flows: DataFrame, lo: int = -2, hi: int = 2, delay: int = 3
) -> DataFrame:
    """Interval join of on-time rows; rows behind the join watermark are
    returned separately as ``left_late`` / ``right_late``."""
    # Four outputs read the tagged rows; write them once instead of
    # recomputing the watermark scan for each.
    tagged = materialize(tagged_arrivals(both_sides(levels, flows), delay))
    on_time = tagged.where(~F.col("late"))
    l = on_time.where(F.col("side") == "L").select(
        "id", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts")
    )
    r = on_time.where(F.col("side") == "R").select(
        F.col("id").alias("__rid"), F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"), "flow"
    )
    matches = interval_join(l, r, "id", "__rid", "left_ts", "right_ts", lo, hi).select(
        F.lit("match").alias("kind"), "id", "left_seq", "left_ts", "right_seq", "right_ts", "flow"
    )
    late = tagged.where(F.col("late"))
    sides = [late_row(late.where(F.col("side") == side), side) for side in "LR"]
    return matches.unionByName(sides[0]).unionByName(sides[1])


def rule_coverage(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Per threshold in force (each winning rule, plus the default 0 before
    the first rule): its validity range, the readings with a time and a
    level that fell in it, and how many of them alerted."""
    r = readings.where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    with_t = thresholds_at(r, rules)
    return with_t.groupBy("rule_from", "rule_until", "threshold").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("vc") > F.col("threshold"), 1)).alias("alerts"),
    )
