"""Scalar functions: string hash, tokens, UTF-16 length, strict integers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.functions.scalars import java_string_hash, reading_line, split_tokens, strict_integer, utf16_length
from tidemark.functions.udfs import call_string_hash, register_string_hash


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


SAMPLES = ["s1", "s2", "s3", "", "wl-00-00001 ", "WL-00-00001", "café", "😀x", "a" * 300]


def test_string_hash_matches_java_rule(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash("s").alias("h")).collect()}
    assert got[None] is None
    for s in SAMPLES:
        assert got[s] == java_hash(s), s
    assert got["s1"] == 3614


def test_registered_hash_function_from_sql_and_dataframe(spark):
    name = register_string_hash(spark)
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "s string")
    df.createOrReplaceTempView("hash_samples")
    from_sql = {r.s: r.h for r in spark.sql(f"SELECT s, {name}(s) AS h FROM hash_samples").collect()}
    from_api = {r.s: r.h for r in df.select("s", call_string_hash("s").alias("h")).collect()}
    assert from_sql == from_api
    assert from_sql["s3"] == 3616


def test_tokens_and_lengths(spark):
    df = spark.createDataFrame([("a\tb. C",), ("x😀 é",)], "line string")
    out = df.select(split_tokens("line").alias("t")).collect()
    assert list(out[0].t) == ["a\tb.", "C"]
    lens = df.select(F.transform(split_tokens("line"), lambda w: utf16_length(w)).alias("l")).collect()
    assert list(lens[1].l) == [3, 2]


def test_strict_integer(spark):
    # Made-up raw values as a feed might send them.
    values = ["12", "+7", "-3", " 5", "5 ", "1.0", "", "n/a", "２３", "٣", "2147483648", "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.i for r in df.select(strict_integer("v", "int").alias("i")).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, 23, 3, None, None]
    big = df.select(strict_integer("v", "bigint").alias("i")).collect()
    assert big[-1].i == 99999999999


def test_reading_line_writes_null_as_text(spark):
    df = spark.createDataFrame([(None, 5, None)], "id string, ts long, vc int")
    assert df.select(reading_line().alias("l")).first().l == "null,5,null"
