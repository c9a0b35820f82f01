"""The seeded generator against an independent computation of its rule."""

from __future__ import annotations

import struct
import tempfile

import xxhash
from pyspark.sql import functions as F

from tidemark.sources.datagen import READING_FIELDS, generate, generate_stream


def signed(x: int) -> int:
    return x - (1 << 64) if x >= (1 << 63) else x


def spark_xxhash64(seed_value: int, index: int) -> int:
    """Spark's xxhash64(int literal, long): each value hashed into the next,
    starting from seed 42."""
    h = xxhash.xxh64_intdigest(struct.pack("<i", seed_value), seed=42)
    return signed(xxhash.xxh64_intdigest(struct.pack("<q", index), seed=h))


def expected_row(index: int) -> tuple:
    values = []
    for f in READING_FIELDS:
        span = f.high - f.low + 1
        if f.kind == "sequence":
            values.append(f.low + index % span)
        else:
            values.append(f.low + spark_xxhash64(f.seed, index) % span)
    return tuple(values)


def test_generated_rows_follow_the_rule(spark):
    got = sorted(tuple(r) for r in generate(spark, 500, partitions=3).collect())
    assert got == sorted(expected_row(i) for i in range(500))


def test_partitioning_does_not_change_rows(spark):
    a = sorted(tuple(r) for r in generate(spark, 300, partitions=1).collect())
    b = sorted(tuple(r) for r in generate(spark, 300, partitions=7).collect())
    assert a == b


def test_stream_generates_the_same_rows(spark):
    stream = generate_stream(spark, rows_per_batch=100)
    out = tempfile.mkdtemp(prefix="gen-")
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", tempfile.mkdtemp(prefix="gen-ck-"))
        .trigger(processingTime="0 seconds")
        .start()
    )
    try:
        while query.lastProgress is None or query.lastProgress["batchId"] < 2:
            query.awaitTermination(1)
    finally:
        query.stop()
    got = spark.read.parquet(out)
    n = got.count()
    assert n >= 200 and n % 100 == 0
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected_row(i) for i in range(n))


def test_group_sum_matches_brute_force(spark):
    rows = [expected_row(i) for i in range(1000)]
    sums = {}
    for id_, _ts, vc in rows:
        if id_ > 5:
            sums[id_] = sums.get(id_, 0) + vc
    got = generate(spark, 1000).where(F.col("id") > 5).groupBy("id").agg(F.sum("vc").alias("s")).collect()
    assert {r.id: r.s for r in got} == sums
