"""Sessions and interval joins against brute-force models on random rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.joins import interval_join
from tidemark.operators.windows import sessions

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

timed_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", "b"]), st.integers(0, 60), st.integers(1, 9)),
    min_size=1,
    max_size=30,
)


def session_model(rows, fixed_gap):
    out = []
    for key in {k for k, _, _ in rows}:
        items = sorted((t, fixed_gap or g) for k, t, g in rows if k == key)
        current = None
        for t, g in items:
            if current is None or t > current["reach"]:
                if current:
                    out.append(current)
                current = {"key": key, "start": t, "reach": t + g, "cnt": 0}
            current["reach"] = max(current["reach"], t + g)
            current["cnt"] += 1
        out.append(current)
    return sorted((s["key"], s["start"], s["reach"], s["cnt"]) for s in out)


@SETTINGS
@given(rows=timed_rows, fixed=st.sampled_from([0, 5]), width=st.integers(1, 20))
def test_sessions_match_model(spark, rows, fixed, width):
    df = spark.createDataFrame(rows, "id string, ts long, g int")
    gap = fixed if fixed else F.col("g")
    out = sessions(df, gap=gap, measure=None, width=width)
    got = sorted(tuple(r) for r in out.select("id", "session_start", "session_end", "cnt").collect())
    assert got == session_model(rows, fixed)


@SETTINGS
@given(left=timed_rows, right=timed_rows, lo=st.integers(-5, 0), hi=st.integers(0, 5), bucket=st.integers(1, 12))
def test_interval_join_matches_nested_loop(spark, left, right, lo, hi, bucket):
    l = spark.createDataFrame([(k, i, t) for i, (k, t, _) in enumerate(left)], "id string, lseq long, lts long")
    r = spark.createDataFrame([(k, i, t) for i, (k, t, _) in enumerate(right)], "rid string, rseq long, rts long")
    out = interval_join(l, r, "id", "rid", "lts", "rts", lo, hi, bucket=bucket)
    got = sorted((row.lseq, row.rseq) for row in out.collect())
    expected = sorted(
        (i, j)
        for i, (k1, t1, _) in enumerate(left)
        for j, (k2, t2, _) in enumerate(right)
        if k1 == k2 and t1 + lo <= t2 <= t1 + hi
    )
    assert got == expected


keyed_levels = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a", None]), st.one_of(st.none(), st.integers(-5, 9))),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keyed_levels, k=st.integers(1, 4), width=st.integers(1, 8))
def test_running_top_k_matches_sorting_model(spark, rows, k, width):
    from tidemark.operators.running import running_top_k

    df = spark.createDataFrame([(i, key, v) for i, (key, v) in enumerate(rows)], "seq long, id string, vc int")
    got = {r.seq: list(r.top) for r in running_top_k(df, k=k, width=width).collect()}
    expected, seen = {}, {}
    for i, (key, v) in enumerate(rows):
        if key is None:
            continue
        seen.setdefault(key, [])
        if v is not None:
            seen[key].append(v)
        expected[i] = sorted(seen[key], reverse=True)[:k]
    assert got == expected


ttl_rows = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "a"]), st.integers(0, 8), st.one_of(st.none(), st.integers(0, 30))),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ttl_rows, width=st.integers(1, 8))
def test_last_value_ttl_matches_simulation(spark, rows, width):
    import datetime as dt

    from tidemark.operators.running import last_value_ttl

    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    clock, data = {}, []
    for i, (key, step, vc) in enumerate(rows):
        clock[key] = clock.get(key, 0) + step
        data.append((i, key, vc, base + dt.timedelta(seconds=clock[key])))
    df = spark.createDataFrame(data, "seq long, id string, vc int, ingest_time timestamp")
    got = {r.seq: r.prev_value for r in last_value_ttl(df, ttl_seconds=5, level=10, width=width).collect()}
    expected, stored, last_seen = {}, {}, {}
    for i, key, vc, t in data:
        value = stored.get(key)
        if key not in last_seen or (t - last_seen[key]).total_seconds() >= 5:
            value = None
        expected[i] = value
        last_seen[key] = t
        stored[key] = vc if vc is not None and vc > 10 else value
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keyed_levels, width=st.integers(1, 8))
def test_changelog_matches_model(spark, rows, width):
    from tidemark.operators.running import changelog

    df = spark.createDataFrame([(i, key, v) for i, (key, v) in enumerate(rows)], "seq long, id string, vc int")
    got = sorted(tuple(r) for r in changelog(df, width=width).collect())
    expected, sums = [], {}
    for i, (key, v) in enumerate(rows):
        first = key not in sums
        before = sums.get(key)
        after = before if v is None else (before or 0) + v
        sums[key] = after
        if first:
            expected.append((i, "+I", key, after))
        elif after != before:
            expected += [(i, "-U", key, before), (i, "+U", key, after)]
    assert got == sorted(expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=keyed_levels, size=st.integers(1, 5), slide=st.integers(1, 3), width=st.integers(1, 8))
def test_count_window_sliding_matches_model(spark, rows, size, slide, width):
    from tidemark.operators.running import count_window_sliding

    df = spark.createDataFrame([(i, key, v) for i, (key, v) in enumerate(rows)], "seq long, id string, vc int")
    got = sorted(tuple(r) for r in count_window_sliding(df, size=size, slide=slide, width=width).collect())
    expected, seen = [], {}
    for i, (key, v) in enumerate(rows):
        if key is None:
            continue
        seen.setdefault(key, []).append(v)
        n = len(seen[key])
        if n % slide == 0:
            last = seen[key][-size:]
            values = [x for x in last if x is not None]
            expected.append((key, i, len(last), sum(values) if values else None))
    assert got == sorted(expected)


rule_rows = st.lists(
    st.tuples(st.integers(0, 60), st.sampled_from(["5", "12", "-3", "x", None, "20", " 7"])),
    min_size=0,
    max_size=8,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rules=rule_rows, times=st.lists(st.integers(-10, 90), min_size=1, max_size=20), bucket=st.integers(1, 15))
def test_thresholds_at_matches_model(spark, rules, times, bucket):
    from tidemark.operators.joins import thresholds_at

    rule_df = spark.createDataFrame(
        [(i + 1, t, v, None) for i, (t, v) in enumerate(rules)],
        "rule_seq long, effective_ts long, value string, sent_at timestamp",
    )
    readings = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq long, ts long")
    got = {r.seq: r.threshold for r in thresholds_at(readings, rule_df, bucket_seconds=bucket).collect()}
    usable = [(t, i + 1, int(v)) for i, (t, v) in enumerate(rules) if v is not None and v.lstrip("+-").isdigit() and v == v.strip()]
    expected = {}
    for i, t in enumerate(times):
        candidates = [u for u in usable if u[0] <= t]
        expected[i] = max(candidates)[2] if candidates else 0
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", None]), st.integers(0, 40)), min_size=1, max_size=25),
    width=st.integers(1, 8),
)
def test_allowed_lateness_matches_simulation(spark, rows, width):
    from tidemark.operators.lateness import allowed_lateness_firings

    base = 1_700_000_000
    df = spark.createDataFrame(
        [(i, key, base + t, 1) for i, (key, t) in enumerate(rows)], "seq long, id string, ts long, vc int"
    )
    got = [tuple(r) for r in allowed_lateness_firings(df, size=10, delay=3, lateness=2, width=width).collect()]

    windows, firings, high = {}, [], None
    for i, (key, t) in enumerate(rows):
        ts = base + t
        wm = None if high is None else high - 3
        if key is not None:
            start = ts - ts % 10
            w = windows.setdefault((key, start), {"on": 0, "rev": 0, "fired": False})
            if wm is None or wm < start + 10:
                w["on"] += 1
            elif wm < start + 12:
                w["rev"] += 1
                firings.append((key, start, start + 10, i, w["on"] + w["rev"]))
        high = ts if high is None else max(high, ts)
        for (k, s), w in windows.items():
            if w["on"] and not w["fired"] and high - 3 >= s + 10:
                w["fired"] = True
                firings.append((k, s, s + 10, i, w["on"]))
    for (k, s), w in windows.items():
        if w["on"] and not w["fired"]:
            firings.append((k, s, s + 10, None, w["on"]))
    assert sorted(got, key=repr) == sorted(firings, key=repr)
