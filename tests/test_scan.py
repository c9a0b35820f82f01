"""The bucketed prefix scan equals a brute-force running aggregate.

Random keyed rows (nulls and a hot key included) are scanned with random
bucket widths and compared with a row-by-row model.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.scan import Scan, prefix_scan

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),
    ),
    min_size=1,
    max_size=40,
)


def model(rows):
    out = {}
    seen = {}
    for seq, (key, v) in enumerate(rows):
        prior = seen.setdefault(key, [])
        vals = [x for x in prior if x is not None]
        incl = vals + ([v] if v is not None else [])
        out[seq] = (
            sum(incl) if incl else None,
            max(vals) if vals else None,
            len(prior),
            min(incl) if incl else None,
        )
        prior.append(v)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(min_value=1, max_value=12))
def test_prefix_scan_matches_model(spark, rows, width):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k string, v int")
    scans = [
        Scan("s", "sum", F.col("v").cast("long")),
        Scan("m", "max", F.col("v"), inclusive=False),
        Scan("n", "count", F.lit(1), inclusive=False),
        Scan("lo", "min", F.col("v")),
    ]
    out = prefix_scan(df, ["k"], [F.col("seq")], "seq", scans, width, nullable_keys=True)
    got = {r.seq: (r.s, r.m, r.n, r.lo) for r in out.collect()}
    assert got == model(rows)


def test_larger_tables_give_more_tasks_not_larger_ones(spark):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(1_000_000).withColumn("v", F.xxhash64("id"))
        scanned = prefix_scan(rows, [], ["id"], "id", [Scan("before", "max", F.col("v"))], 1 << 14)
        assert scanned.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name in small:
            spark.conf.unset(name)
