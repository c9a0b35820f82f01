"""As-of joins, histories, incidents and message logs on small cases written for the test."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators.asof import levels_with_latest_flow
from tidemark.operators.levels import daily_mean_levels
from tidemark.operators.sites import incidents
from tidemark.operators.topics import committed_messages
from tidemark.sinks import replay

T = 1_700_000_000
LOG = "entry_id long, topic_partition long, topic_offset long, producer_id long, kind string, value string, written_at timestamp"
MESSAGE = "seq long, id string, ts long, vc int, source string, kafka_partition int, kafka_offset long"

rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.none() | st.integers(0, 9)), max_size=25)


@settings(max_examples=8, deadline=None)
@given(levels=rows, flows=rows)
def test_latest_flow_across_time_ranges(spark, levels, flows):
    """With ranges of 4 s most readings find their flow in an earlier range."""
    left = [(i, key, T + t, value) for i, (key, t, value) in enumerate(levels)]
    right = [(100 + i, key, T + t, value) for i, (key, t, value) in enumerate(flows)]
    found = levels_with_latest_flow(
        spark.createDataFrame(left, "seq long, id string, ts long, vc int"),
        spark.createDataFrame(right, "seq long, id string, ts long, flow int"),
        width=4,
    )
    expected = set()
    for seq, key, ts, vc in left:
        known = [(t, s, f) for s, k, t, f in right if k == key and t <= ts and f is not None]
        at, flow_seq, flow = max(known, default=(None, None, None))
        expected.add((seq, key, ts, vc, flow_seq, at, flow))
    assert {tuple(r) for r in found.collect()} == expected


def test_committed_messages(spark):
    """Aborted, resent and open transactions, two producers in one partition, ranges of 2 offsets."""
    entries = [
        (0, 1, "message", "aborted"), (1, 2, "message", "kept"), (2, 1, "abort", None), (3, 1, "message", "resent"),
        (4, None, "message", "outside"), (5, 2, "commit", None), (6, 1, "commit", None), (7, 2, "abort", None),
        (8, None, "message", None), (9, 1, "message", "open"), (10, None, "message", "held back"),
        (11, 2, "message", "held back"), (12, 2, "commit", None),
    ]
    log = [(i, 0, i, producer, kind, value, None) for i, producer, kind, value in entries]
    log += [(100, 1, 5, 1, "message", "other partition", None), (101, 1, 9, 1, "commit", None, None)]
    table = spark.createDataFrame(log, LOG)
    for width in (2, None):
        found = {r.entry_id: r.value for r in committed_messages(table, width).collect()}
        assert found == {1: "kept", 3: "resent", 4: "outside", 8: None, 100: "other partition"}
    assert committed_messages(table.limit(0)).collect() == []


def test_daily_means_weigh_levels_by_their_time(spark):
    midnight = 1_700_006_400
    readings = [(1, "a", midnight - 10, 10), (2, "a", midnight + 30, 40), (3, "a", midnight + 30, 99), (4, "b", 5, 1)]
    table = spark.createDataFrame(readings, "seq long, id string, ts long, vc int")
    day = datetime.date(2023, 11, 14)
    found = sorted(tuple(r) for r in daily_mean_levels(table, hold=60, width=16).collect())
    assert found == [("a", day, 10, 10.0), ("a", day + datetime.timedelta(1), 90, 30.0)]


def test_incidents_end_after_a_gap(spark):
    """Exactly the gap apart is one incident; a re-delivered message and a repeated link count once."""
    alerts = [(1, "a", 0), (2, "b", 900), (3, "a", 1800), (4, "a", 2701), (5, "c", 2701)]
    rows = [(seq, key, T + t, seq, "s", 0, seq) for seq, key, t in alerts] + [(6, "a", T, 1, "s", 0, 1)]
    links = [(1, "a", 7), (2, "b", 7), (3, "a", 7), (4, "b", 8)]
    found = incidents(
        spark.createDataFrame(rows, MESSAGE),
        spark.createDataFrame([], "rule_seq long, effective_ts long, value string"),
        spark.createDataFrame(links, "link_id long, sensor_id string, site_id long"),
        width=512,
    )
    assert {tuple(r) for r in found.collect()} == {
        (7, T, T + 1800, 3, 2, 3), (7, T + 2701, T + 2701, 1, 1, 4), (8, T + 900, T + 900, 1, 1, 2)
    }


def test_replay_files_are_in_order(spark, tmp_path):
    """Read file by file in name order, the rows are numbered 1, 2, 3 and so on."""
    rows = [(i, None if i % 7 else "a", T + (i * 37) % 50, None, "s", 0, i // 2) for i in range(400)]
    rows.append((401, "late", 5, 1, "s", 1, 0))
    replay.write_replay(spark.createDataFrame(rows, MESSAGE).repartition(6), str(tmp_path / "out"), rows_per_file=30)
    files = sorted((tmp_path / "out").glob("part-*"))
    read = [tuple(r) for file in files for r in spark.read.parquet(str(file)).select("pos", "ts", "seq").collect()]
    assert len(files) > 5
    assert [r[0] for r in read] == list(range(1, 201))
    assert [r[1:] for r in read] == sorted((ts, seq) for seq, _, ts, *_ in rows if ts >= T and seq % 2 == 0)
