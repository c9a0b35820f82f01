"""Small hand-built inputs with known results, including boundary cases.

Bucket widths are set tiny so the bucketed prefix scans cross many bucket
boundaries even on a handful of rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import joins as J
from tidemark.operators import lateness as L
from tidemark.operators import running as R
from tidemark.operators import text as TX
from tidemark.operators import transform as X
from tidemark.operators import windows as W

READING = "seq long, id string, ts long, vc int"


def readings(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], READING)


A = [("s1", 1, 1), ("s1", 11, 11), ("s2", 2, 2), ("s3", 3, 3)]
B = [("s1", 1, 1), ("s1", 11, 11), ("s1", 21, 21), ("s2", 2, 2), ("s3", 3, 3)]
C = [("s1", 1, 1), ("s1", 2, 2), ("s2", 2, 2), ("s3", 3, 3), ("s3", 4, 4)]


def ordered(df, *cols):
    return [tuple(r) for r in df.orderBy(*cols).collect()]


@pytest.mark.parametrize("width", [1, 2, 1000])
def test_running_max_keeps_first_row_fields(spark, width):
    out = R.running_max(readings(spark, A), width=width)
    assert ordered(out, "seq") == [(1, "s1", 1, 1), (2, "s1", 1, 11), (3, "s2", 2, 2), (4, "s3", 3, 3)]


@pytest.mark.parametrize("width", [1, 3])
def test_running_max_by_takes_whole_row(spark, width):
    out = R.running_max_by(readings(spark, A), width=width)
    assert ordered(out.select("seq", "ts", "vc"), "seq") == [(1, 1, 1), (2, 11, 11), (3, 2, 2), (4, 3, 3)]


def test_running_max_by_earliest_wins_ties(spark):
    rows = [("s1", 5, 7), ("s1", 6, 7), ("s1", 7, 3)]
    out = R.running_max_by(readings(spark, rows), width=1)
    assert ordered(out.select("seq", "best_seq"), "seq") == [(1, 1), (2, 1), (3, 1)]


@pytest.mark.parametrize("width", [1, 2, 1000])
def test_running_reduce(spark, width):
    out = R.running_reduce(readings(spark, B), width=width)
    assert ordered(out, "seq") == [
        (1, "s1", 1, 1),
        (2, "s1", 11, 12),
        (3, "s1", 21, 33),
        (4, "s2", 2, 2),
        (5, "s3", 3, 3),
    ]


@pytest.mark.parametrize("width", [1, 2, 1000])
def test_running_top_k(spark, width):
    rows = [("s1", i, v) for i, v in enumerate([5, 9, 9, 1, 7])]
    out = R.running_top_k(readings(spark, rows), width=width)
    assert [list(r.top) for r in out.orderBy("seq").collect()] == [
        [5],
        [9, 5],
        [9, 9, 5],
        [9, 9, 5],
        [9, 9, 7],
    ]


def test_running_top_k_null_levels_add_nothing(spark):
    rows = [("s1", 1, None), ("s1", 2, 4), ("s1", 3, None), ("s1", 4, 4)]
    out = R.running_top_k(readings(spark, rows), width=1)
    assert [list(r.top) for r in out.orderBy("seq").collect()] == [[], [4], [4], [4, 4]]


@pytest.mark.parametrize("width", [1, 1000])
def test_level_jumps(spark, width):
    rows = [("s1", i, v) for i, v in enumerate([11, 21, 32, 5])]
    out = R.level_jumps(readings(spark, rows), width=width)
    assert ordered(out.select("vc", "prev_vc"), "seq") == [(11, 0), (32, 21), (5, 32)]


def test_count_window_sliding(spark):
    rows = [("s1", i, v) for i, v in enumerate(range(1, 8))]
    out = R.count_window_sliding(readings(spark, rows), width=2)
    assert ordered(out.select("seq", "sum_vc"), "seq") == [(2, 3), (4, 10), (6, 20)]


def test_count_window_tumbling_drops_unfinished_tail(spark):
    rows = [("s1", i, v) for i, v in enumerate(range(1, 8))]
    out = R.count_window_tumbling(readings(spark, rows), width=2)
    assert ordered(out.select("window_no", "sum_vc"), "window_no") == [(0, 15)]


def test_last_value_ttl(spark):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, "s1", vc, base + dt.timedelta(seconds=t)) for i, (t, vc) in enumerate([(0, 20), (4, 1), (8, 1), (13, 1)])]
    df = spark.createDataFrame(rows, "seq long, id string, vc int, ingest_time timestamp")
    out = R.last_value_ttl(df, width=1)
    assert [r.prev_value for r in out.orderBy("seq").collect()] == [None, 20, 20, None]


def test_changelog(spark):
    out = R.changelog(readings(spark, C), width=2)
    assert ordered(out.select("op", "id", "sum_vc"), "seq", F.col("op").desc()) == [
        ("+I", "s1", 1),
        ("-U", "s1", 1),
        ("+U", "s1", 3),
        ("+I", "s2", 2),
        ("+I", "s3", 3),
        ("-U", "s3", 3),
        ("+U", "s3", 7),
    ]


def test_tumbling_windows_floor_negative_times(spark):
    out = W.with_event_windows(readings(spark, [("s1", -3, 1), ("s1", 10, 1)]), size=10)
    assert sorted(r.window_start for r in out.collect()) == [-10, 10]


def test_sessions_fixed_gap(spark):
    out = W.sessions(readings(spark, [("s1", 0, 1), ("s1", 5, 1), ("s1", 11, 1)]), gap=5, width=2)
    assert ordered(out.select("session_start", "session_end", "cnt"), "session_start") == [(0, 10, 2), (11, 16, 1)]


def test_sessions_dynamic_gap(spark):
    rows = [("s1", 0, 10), ("s1", 2, 1), ("s1", 8, 1), ("s1", 12, 1)]
    out = W.sessions(readings(spark, rows), gap=F.col("vc"), measure=None, width=2)
    assert ordered(out.select("session_start", "session_end", "cnt"), "session_start") == [(0, 10, 3), (12, 13, 1)]


def test_interval_join_bounds_inclusive(spark):
    left = spark.createDataFrame([("a", 1, 3)], "id string, lseq long, lts long")
    right = spark.createDataFrame([("a", 10, t) for t in (0, 1, 5, 6)], "rid string, rseq long, rts long")
    out = J.interval_join(left, right, "id", "rid", "lts", "rts", -2, 2)
    assert sorted(r.rts for r in out.collect()) == [1, 5]


def test_interval_join_against_window_join(spark):
    lv = spark.createDataFrame([(1, "k", 9, 0)], READING)
    fl = spark.createDataFrame([(2, "k", 1, 5), (3, "k", 11, 6)], "seq long, id string, ts long, flow int")
    interval = J.level_flow_pairs(lv.withColumn("ts", F.col("ts") + 1_700_000_000), fl.withColumn("ts", F.col("ts") + 1_700_000_000))
    window = J.window_pairs(lv.withColumn("ts", F.col("ts") + 1_700_000_000), fl.withColumn("ts", F.col("ts") + 1_700_000_000))
    assert [r.right_seq for r in interval.collect()] == [3]
    assert [r.right_seq for r in window.collect()] == [2]


def test_dynamic_threshold(spark):
    base = 1_700_000_000
    rows = [("s1", base + t, v) for t, v in [(1, 5), (2, 5), (3, 10), (4, 11)]]
    rules = spark.createDataFrame([(1, base + 2, "10", None)], "rule_seq long, effective_ts long, value string, sent_at timestamp")
    out = J.threshold_alerts(readings(spark, rows), rules)
    assert sorted(r.ts - base for r in out.collect()) == [1, 4]


def test_rules_with_bad_values_are_ignored(spark):
    base = 1_700_000_000
    # Made-up rule values: padded, decimal, word, full-width digits, too large.
    values = [" 7", "7.5", "high", "１９", "99999999999", "+3"]
    rules = spark.createDataFrame(
        [(i + 1, base + i, v, None) for i, v in enumerate(values)],
        "rule_seq long, effective_ts long, value string, sent_at timestamp",
    )
    usable = {r.rule_seq: r.threshold for r in J.usable_rules(rules).collect()}
    assert usable == {4: 19, 6: 3}
    rejected = {r.rule_seq for r in J.rejected_rules(rules).collect()}
    assert rejected == {1, 2, 3, 5}


def test_event_time_deadline_fires_after_nine_not_eight(spark):
    base = 1_700_000_000
    for last, fired in ((8, False), (9, True)):
        rows = [("s1", base + 0, 1), ("s0", base + last, 1)]
        out = L.event_time_deadlines(readings(spark, rows), delay=5, wait=3)
        got = {(r.id, r.deadline - base) for r in out.collect()}
        assert (("s1", 5) in got) is fired


def test_allowed_lateness_classes(spark):
    base = 1_700_000_000
    rows = [("s1", base + t, 1) for t in (1, 12, 2, 13, 3, 15, 4)]
    df = readings(spark, rows)
    fired = L.allowed_lateness_firings(df, size=10, delay=3, lateness=2, width=2)
    first = fired.where(F.col("window_start") == base)
    # Window [0,10) fires at the row with t=13 (seq 4) counting 2, t=3 revises to 3, t=4 is too late.
    assert ordered(first.select("fire_seq", "cnt"), "fire_seq") == [(4, 2), (5, 3)]
    late = L.too_late_rows(df, size=10, delay=3, lateness=2, width=2)
    assert [r.seq for r in late.collect()] == [7]


def test_tokens_follow_java_split(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, ""), (3, "  ")], "line_id long, line string")
    got = {}
    for r in TX.tokens(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert sorted(got[1]) == [(0, ""), (1, "a"), (2, ""), (3, "b")]
    assert got[2] == [(0, "")]
    assert 3 not in got


def test_flat_map(spark):
    out = X.flat_map_levels(readings(spark, A), "s1", "s2")
    assert sorted(r.value for r in out.collect()) == [1, 2, 2, 11]


def test_union_of_three_types_as_integers(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    b = spark.createDataFrame([(11,), (22,), (33,)], "v int")
    c = spark.createDataFrame([("111",), ("222",), ("333",)], "v string")
    out = a.unionByName(b).unionByName(c.select(F.col("v").cast("int")))
    assert sorted(r.v for r in out.collect()) == [1, 2, 3, 11, 22, 33, 111, 222, 333]


def test_top_two_of_numbers(spark):
    from tidemark.operators.aggregates import top_two

    df = spark.createDataFrame([("g", v) for v in (3, 6, 12, 5, 8, 9, 4)], "g string, num int")
    assert ordered(top_two(df, "g", "num"), "rnk") == [("g", 1, 12), ("g", 2, 9)]


def test_top_two_repeated_maximum_and_non_positive_values(spark):
    from tidemark.operators.aggregates import top_two

    df = spark.createDataFrame(
        [("g", 7), ("g", 7), ("g", 0), ("g", -1), ("h", -3), ("k", 4), (None, 2)], "g string, num int"
    )
    got = sorted((tuple(r) for r in top_two(df, "g", "num").collect()), key=repr)
    assert got == sorted([("g", 1, 7), ("g", 2, 7), ("k", 1, 4), (None, 1, 2)], key=repr)


def test_weighted_average_of_scores(spark):
    from tidemark.operators.aggregates import weighted_average

    rows = [("zs", 80, 3), ("zs", 90, 4), ("zs", 95, 4), ("ls", 75, 4), ("ls", 65, 4), ("ls", 85, 4), ("zero", 5, 0)]
    df = spark.createDataFrame(rows, "name string, score int, weight int")
    got = {r.name: r.wavg for r in weighted_average(df, "name", "score", "weight").collect()}
    assert abs(got["zs"] - 980 / 11) < 1e-9
    assert got["ls"] == 75.0
    assert got["zero"] is None


def test_rejected_rules_name_the_reason(spark):
    # Made-up rule values, among them full-width digits.
    reasons = {
        " 20": "not an integer",
        "2.5": "not an integer",
        "high": "not an integer",
        "": "not an integer",
        None: "missing value",
        "2147483648": "out of 32-bit range",
        "99999999999999999999": "out of 32-bit range",
        "\uff19" * 12: "out of 32-bit range",
    }
    rules = spark.createDataFrame(
        [(i, i, value, None) for i, value in enumerate([*reasons, "20"])],
        "rule_seq bigint, effective_ts bigint, value string, sent_at timestamp",
    )
    assert {r.value: r.reason for r in J.rejected_rules(rules).collect()} == reasons


def test_far_off_rule_does_not_multiply_the_rule_table(spark):
    rules = spark.createDataFrame(
        [(1, 0, "5", None), (2, 1_700_000_000, "7", None), (3, 1_700_000_000_000, "9", None)],
        "rule_seq bigint, effective_ts bigint, value string, sent_at timestamp",
    )
    rows = readings(spark, [("s1", -1, 1), ("s1", 0, 1), ("s1", 1_700_000_000, 1), ("s1", 1_700_000_000_000, 1)])
    found = J.thresholds_at(rows, rules).orderBy("ts")
    assert [(r.threshold, r.rule_until) for r in found.collect()] == [
        (0, None), (5, 1_700_000_000), (7, 1_700_000_000_000), (9, None)
    ]
