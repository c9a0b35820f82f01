"""Partitioning laws, sink round trips and message shaping."""

from __future__ import annotations

import json
import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import transform as X
from tidemark.plans import io, transforms
from tidemark.sinks import custom, files, jdbc, topic
from tidemark.sources.streams import readings_stream
from tidemark.sources.tables import readings


def test_partition_by_key_keeps_sensors_together(spark, small_folder):
    out = transforms.partition_by_key(spark, small_folder, n=8)
    rows = out.collect()
    assert len(rows) == readings(spark, small_folder).count()
    assert len({r.seq for r in rows}) == len(rows)
    per_id = {}
    for r in rows:
        per_id.setdefault(r.id, set()).add(r.partition)
        assert 0 <= r.partition < 8
    assert all(len(p) == 1 for p in per_id.values())


def test_rebalance_is_even(spark, small_folder):
    out = transforms.rebalance(spark, small_folder, n=8)
    counts = Counter(r.partition for r in out.collect())
    total = sum(counts.values())
    assert total == readings(spark, small_folder).count()
    for p in range(8):
        assert abs(counts[p] - total / 8) <= max(0.01 * total / 8, 10)


def test_partition_custom_places_rows_exactly(spark, small_folder):
    out = transforms.partition_custom(spark, small_folder, n=4)
    for r in out.collect():
        assert r.partition == r.kafka_partition % 4


def test_route_outputs_written_in_one_pass(spark):
    df = spark.createDataFrame(
        [(1, "s1"), (2, "s2"), (3, None), (4, "s3")], "seq long, id string"
    )
    routed = X.route_by_sensor(df, "s1", "s2")
    path = tempfile.mkdtemp(prefix="routes-")
    X.write_routes(routed, path)
    back = spark.read.parquet(path)
    assert sorted((r.route, r.seq) for r in back.collect()) == [
        ("main", 3),
        ("main", 4),
        ("one", 1),
        ("two", 2),
    ]


def test_hourly_files_round_trip(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 2, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    rows = [(1, "s1", 5, 1, t0), (2, None, None, 2, t0 + dt.timedelta(seconds=2))]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int, ingest_time timestamp")
    path = tempfile.mkdtemp(prefix="hourly-")
    files.write_hourly(df, path, roll_bytes=64)
    back = sorted(tuple(r) for r in files.read_hourly(spark, path).collect())
    assert back == [("2026-02-01 23", "s1,5,1"), ("2026-02-02 00", "null,null,2")]


def test_custom_sink_sees_every_row_once(spark):
    df = spark.range(0, 500, numPartitions=5).select(
        F.col("id").alias("seq"), F.lit("s").alias("id"), F.col("id").alias("ts"), F.lit(1).alias("vc")
    )
    path = tempfile.mkdtemp(prefix="sink-")
    custom.write_with_sink(df, custom.JsonLinesFileSink(path, ["seq", "id", "ts", "vc"]))
    names = os.listdir(path)
    assert not [n for n in names if n.endswith(".tmp")]
    seqs = []
    for n in names:
        with open(os.path.join(path, n), encoding="utf-8") as fh:
            seqs += [json.loads(line)["seq"] for line in fh]
    assert sorted(seqs) == list(range(500))


def test_custom_sink_closes_after_a_failed_row(spark):
    class Failing(custom.JsonLinesFileSink):
        def process(self, row):
            if row["seq"] == 7:
                raise ValueError("made-up failure")
            super().process(row)

    path = tempfile.mkdtemp(prefix="sink-")
    with pytest.raises(Exception, match="made-up failure"):
        custom.write_with_sink(spark.range(10).coalesce(1).toDF("seq"), Failing(f"file://{path}", ["seq"]))
    assert os.listdir(path) == []


class FakeDatabase:
    """Stands in for a database: records what each connection commits, and may lose an answer."""

    def __init__(self, lose_first_answer):
        self.committed, self.pending, self.lose = [], [], lose_first_answer

    def __call__(self):
        self.pending = []
        return self

    def setAutoCommit(self, on):
        pass

    def createStatement(self):
        return self

    def executeQuery(self, sql):
        name = sql.split("'")[1]
        found = any("_loads" in done and name in done for done in self.committed)
        return type("Rows", (), {"next": lambda self: found})()

    def executeUpdate(self, sql):
        if sql.startswith("DROP"):
            raise RuntimeError("made-up failure to drop")
        self.pending.append(sql)

    def commit(self):
        self.committed += self.pending
        if self.lose:
            self.lose = False
            raise RuntimeError("made-up lost answer")

    def rollback(self):
        self.pending = []

    def close(self):
        pass


def test_database_load_happens_once():
    database = FakeDatabase(lose_first_answer=True)
    jdbc._retry(lambda: jdbc.move_once(database, "levels", "levels_load_1"), retries=2, backoff_seconds=0)
    with pytest.warns(UserWarning, match="left behind"):
        jdbc.drop_staging(database, "levels_load_1")
    assert len([sql for sql in database.committed if sql.startswith("INSERT INTO levels ")]) == 1


def test_arrival_time_is_stamped_once(spark, small_folder):
    root = tempfile.mkdtemp(prefix="arrival-")
    stream = readings_stream(spark, small_folder, file_pattern="readings.parquet", stamp_arrival=True)

    def write_twice(batch, batch_id):
        for name in ("first", "second"):
            batch.select("seq", "ingest_time").write.mode("overwrite").parquet(f"{root}/{name}")
            time.sleep(0.1)

    started = time.time()
    stream.writeStream.foreachBatch(write_twice).option("checkpointLocation", f"{root}/ck").trigger(
        availableNow=True
    ).start().awaitTermination()
    first, second = (spark.read.parquet(f"{root}/{name}") for name in ("first", "second"))
    times = first.union(second).select(F.unix_millis("ingest_time").alias("t")).distinct().collect()
    assert len(times) == 1 and started - 1 <= times[0].t / 1000 <= time.time()
    assert first.count() == readings(spark, small_folder).count()


def test_keyed_messages(spark):
    df = spark.createDataFrame([(1, "s1", 5, 7), (2, None, 6, None)], "seq long, id string, ts long, vc int")
    got = {r.seq: (bytes(r.key), bytes(r.value)) for r in topic.keyed_messages(df).collect()}
    assert got == {1: (b"s1", b"s1,5,7"), 2: (b"null", b"null,6,null")}


def test_custom_sink_plan_reads_back_everything(spark, small_folder):
    out = io.custom_sink_writer(spark, small_folder)
    assert out.count() == readings(spark, small_folder).count()
