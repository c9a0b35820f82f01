"""The daily level table over landed files, and the stream join with late rows, stopped and failing in between."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tidemark.operators.joins import interval_join_diverting_late
from tidemark.sources.streams import stream_table
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.late_join import LateAwareJoin

DAY = 86_400
T = 20_000 * DAY


def land(folder, name, *lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("".join(f"{line}\n" for line in lines))


def table_files(levels):
    return {
        os.path.join(day, name)
        for day in os.listdir(levels.table)
        if day.startswith("day=")
        for name in os.listdir(os.path.join(levels.table, day))
        if name.endswith(".parquet")
    }


@pytest.mark.parametrize("cuts", [(), (60, 61), (40, 150)])
def test_stream_join_equals_the_batch_form_wherever_it_stops(spark, cuts):
    """Late rows, bad times and null sensors on both sides."""
    draw = random.Random(4)
    rows = {"readings": [], "flow_readings": []}
    for seq in range(1, 201):
        ts = T + seq // 3 - draw.choice([0, 0, 0, 1, 2, 3, 4, 20])
        ts = draw.choice([ts] * 12 + [ts * 1000])
        name = draw.choice(list(rows))
        values = {"seq": seq, "id": draw.choice(["a", "a", "b", None]), "ts": ts, "vc": 1, "flow": seq % 7}
        rows[name].append(tuple(values.get(column) for column in SCHEMAS[name].names))
    frames = {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in rows}
    root = tempfile.mkdtemp(prefix="late-join-")
    join = LateAwareJoin(spark, f"{root}/join")
    for first, last in zip([0, *cuts], [*cuts, 200]):
        for name, frame in frames.items():
            frame.where(f"seq > {first} and seq <= {last}").coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        join.run(*(stream_table(spark, f"{root}/{name}", name) for name in rows))
    found = sorted(map(tuple, join.read().collect()), key=str)
    assert found == sorted(map(tuple, interval_join_diverting_late(*frames.values()).collect()), key=str)
    assert {row[0] for row in found} == {"match", "left_late", "right_late"}
