"""Streams with state and timers per key, on Spark's own state store.

A processor gets the new rows of one key, puts them in order of arrival and carries
what it needs in keyed state.  State, timers and the files already read are part of
the checkpoint, so a stopped job goes on where it was, and a batch costs what its own
keys cost.  Results go to a file sink that holds each row once.

Keys are dealt to a fixed number of groups, and a group keeps the state of its keys as
one table.  Setting up a key's state and rows on its own would take far longer than the
work on them.  All rows that a group has in one micro-batch are in one task's memory
together, with the few columns the processor needs; ``max_files_per_trigger`` of the
readers bounds them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..session import ship_package

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUPS = 512


def in_order(frames: Iterator[pd.DataFrame], order: str = "seq") -> pd.DataFrame:
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable", ignore_index=True)


def by_key(frames: Iterator[pd.DataFrame], key: str = "id", order: str = "seq") -> pd.DataFrame:
    """The rows of each key one after the other, in ``order``."""
    found = pd.concat(frames, ignore_index=True).drop(columns="key_group")
    places = np.lexsort((found[order].to_numpy(), pd.factorize(found[key])[0]))
    return found.iloc[places].reset_index(drop=True)


def in_groups(stream: DataFrame, key: str = "id"):
    """``stream`` in groups of keys; rows without a key are a group of their own."""
    group = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    return stream.withColumn("key_group", group).groupBy("key_group")


def append_results(results: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Start writing the rows of a streaming ``results`` to ``output``, each once."""
    spark = results.sparkSession
    ship_package(spark)
    before = spark.conf.get(STATE_STORE)
    # A query keeps the settings that it was started with.
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        writer = results.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, before)


class Processor(StatefulProcessor):
    """A processor for a group of keys, with a table of state."""

    columns: dict[str, str] = {}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "rows binary")

    def stored(self) -> pd.DataFrame:
        found = self.state.get()
        if found is None:
            return pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in self.columns.items()})
        return pa.ipc.open_stream(bytes(found[0])).read_pandas()

    def store(self, rows: pd.DataFrame) -> None:
        if not len(rows):
            self.state.clear()
            return
        table = pa.Table.from_pandas(rows, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        self.state.update((sink.getvalue().to_pybytes(),))

    def after_stored(self, found: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """Stored and new rows, each key's together; the number of its key, and whether it is new, for each."""
        earlier = self.stored()
        rows = pd.concat([earlier, found], ignore_index=True) if len(earlier) else found
        codes = pd.factorize(rows["id"])[0]
        places = np.argsort(codes, kind="stable")
        return rows.iloc[places].reset_index(drop=True), codes[places], places >= len(earlier)

    def close(self) -> None:
        pass


# --- user logic -------------------------------------------------------------------


@dataclass
class KeyState:
    """What user logic keeps for one key: any JSON value, None at first."""

    value: object = None


class UserLogic(Processor):
    columns = {"key": "object", "value": "object"}

    def __init__(self, func: Callable, key: str, order: str, rows_at_once: int):
        self.func = func
        self.key = key
        self.order = order
        self.rows_at_once = rows_at_once

    def results(self, found: pd.DataFrame, values: dict) -> Iterator[pd.DataFrame]:
        keys = found[self.key].to_numpy()
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist()
        for begin, end in zip(begins, [*begins[1:], len(found)]):
            key = keys[begin]
            state = KeyState(json.loads(values[key]) if key in values else None)
            chunks = (found.iloc[i : min(i + self.rows_at_once, end)] for i in range(begin, end, self.rows_at_once))
            yield from self.func(key, chunks, state)
            values[key] = json.dumps(state.value)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.stored()
        values = dict(zip(stored["key"], stored["value"]))
        # Many keys have few results; they go on together.
        waiting, size = [], 0
        for result in self.results(by_key(rows, self.key, self.order), values):
            if len(result):
                waiting.append(result)
                size += len(result)
            if size >= self.rows_at_once:
                yield pd.concat(waiting, ignore_index=True)
                waiting, size = [], 0
        if waiting:
            yield pd.concat(waiting, ignore_index=True)
        self.store(pd.DataFrame({"key": list(values), "value": list(values.values())}))


def keyed_process(
    stream: DataFrame,
    key: str,
    order: str,
    func: Callable,
    output_schema: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Run ``func(key, chunks, state)`` per key with durable keyed state.

    ``chunks`` are pandas frames with the key's new rows in ``order``, as many at once as
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` allows.  ``func`` yields
    frames of ``output_schema`` and keeps what it needs for later rows in
    ``state.value``.  Rows with a null key are left out.
    """
    rows_at_once = int(stream.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    results = in_groups(stream.where(F.col(key).isNotNull()), key).transformWithStateInPandas(
        UserLogic(func, key, order, rows_at_once), output_schema, "Append", "None"
    )
    return append_results(results, output, checkpoint, trigger)


def read_keyed_outputs(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """What a job has written to ``output`` so far."""
    return spark.read.schema(schema).parquet(output)


# --- running totals, every message once ---------------------------------------------

TOTALS_SCHEMA = "seq long, id string, vc int, cnt long, sum_vc long, avg_vc double"
# Offsets of one partition that are looked after together.
OFFSETS_TOGETHER = 1 << 16


class FirstArrivals(Processor):
    """Passes on each offset of a range once, remembering runs of offsets rather than each one."""

    columns = {"start": "int64", "end": "int64"}

    def __init__(self, results: Sequence[str]):
        self.results = list(results)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = in_order(rows).drop_duplicates("kafka_offset")
        offsets = found["kafka_offset"].to_numpy(dtype=np.int64)
        stored = self.stored()
        starts, ends = stored["start"].to_numpy(), stored["end"].to_numpy()
        run = np.searchsorted(starts, offsets, side="right") - 1
        new = run < 0
        new[~new] = offsets[~new] > ends[run[~new]]
        starts = np.sort(np.concatenate((starts, offsets[new])))
        ends = np.sort(np.concatenate((ends, offsets[new])))
        begins = np.append(True, starts[1:] > ends[:-1] + 1)
        self.store(pd.DataFrame({"start": starts[begins], "end": ends[np.append(begins[1:], True)]}))
        yield found.loc[new, self.results]


class RunningTotals(Processor):
    columns = {"id": "object", "cnt": "int64", "known": "int64", "total": "int64"}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = by_key(rows)
        stored = self.stored()
        steps = pd.DataFrame({"cnt": 1, "known": found["vc"].notna(), "total": found["vc"].fillna(0)}, dtype="int64")
        totals = steps.groupby(pd.factorize(found["id"])[0]).cumsum()
        totals += stored.set_index("id").reindex(found["id"], fill_value=0).to_numpy()
        totals.insert(0, "id", found["id"])
        self.store(pd.concat([stored, totals] if len(stored) else [totals]).drop_duplicates("id", keep="last"))
        none = totals["known"] == 0
        yield found[["seq", "id", "vc"]].assign(
            cnt=totals["cnt"],
            sum_vc=totals["total"].astype("Int64").mask(none),
            avg_vc=(totals["total"] / totals["known"].clip(lower=1)).mask(none),
        )


def first_arrivals(messages: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema`` of each message's first arrival.

    A message delivered again has the same feed, partition and offset.  What was seen is
    kept as runs of offsets, in ranges of ``OFFSETS_TOGETHER``, so a busy partition is
    spread over tasks and a batch costs what the batch holds.
    """
    place = ["source", "kafka_partition", "kafka_offset"]
    columns = [part.split()[0] for part in schema.split(", ")]
    together = F.col("kafka_offset") - F.pmod("kafka_offset", F.lit(OFFSETS_TOGETHER))
    return (
        messages.select(*place, *[name for name in columns if name not in place], together.alias("range"))
        .groupBy("source", "kafka_partition", "range")
        .transformWithStateInPandas(FirstArrivals(columns), schema, "Append", "None")
    )


def sensor_totals_stream(readings: DataFrame, output: str, checkpoint: str, trigger: dict | None = None):
    """Append each message once, with its sensor's count, sum and mean level so far.

    A message delivered more than once counts as its first arrival.
    """
    firsts = first_arrivals(readings.where("id is not null"), "seq long, id string, vc int")
    totals = in_groups(firsts).transformWithStateInPandas(RunningTotals(), TOTALS_SCHEMA, "Append", "None")
    return append_results(totals, output, checkpoint, trigger)


# --- deviations from the last levels --------------------------------------------------

DEVIATIONS_SCHEMA = "seq long, id string, vc int, baseline double"


class Deviations(Processor):
    """Keeps the last ``n`` levels of a sensor and reports those that stray from their mean."""

    columns = {"seq": "int64", "id": "object", "vc": "int64"}

    def __init__(self, n: int, limit: int):
        self.n = n
        self.limit = limit

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found, codes, new = self.after_stored(by_key(rows))
        own = found.groupby(codes)
        self.store(own.tail(self.n))
        levels = found["vc"].to_numpy(dtype=np.int64)
        sums = np.concatenate(([0], np.cumsum(levels)))
        # Place of each new level that has n others before it.
        places = np.flatnonzero(new & (own.cumcount().to_numpy() >= self.n))
        before = sums[places] - sums[places - self.n]
        # Compared as whole numbers, so that exactly the limit never alerts.
        strays = np.abs(levels[places] * self.n - before) > self.limit * self.n
        yield found.iloc[places[strays]][["seq", "id", "vc"]].assign(baseline=before[strays] / self.n)


def baseline_deviations_stream(
    readings: DataFrame, output: str, checkpoint: str, n: int = 5, limit: int = 10, trigger: dict | None = None
):
    """Append readings more than ``limit`` away from the mean of their sensor's ``n`` levels before."""
    levels = readings.where("id is not null and vc is not null").select("seq", "id", "vc")
    alerts = in_groups(levels).transformWithStateInPandas(Deviations(n, limit), DEVIATIONS_SCHEMA, "Append", "None")
    return append_results(alerts, output, checkpoint, trigger)


# --- event-time timers -------------------------------------------------------------------

UNRECOVERED_SCHEMA = "seq long, id string, ts long, vc int, deadline long"
SESSIONS_SCHEMA = "id string, session_start long, session_end long, cnt long, sum_vc long"


def with_clock(clocked: DataFrame, wait: int) -> DataFrame:
    """Declare how long timers wait, for rows that carry the event time reached when they arrived.

    That time never falls, so no row is late for Spark, whatever its own time is.
    """
    return clocked.withWatermark("clock", f"{wait} seconds")


class HighLevels(Processor):
    """Sets a timer when a level rises above the limit, and cancels it when it is back in time."""

    columns = {"seq": "int64", "id": "object", "ts": "int64", "vc": "int64", "fired": "bool"}

    def __init__(self, limit: int, hold: int, wait: int):
        self.limit = limit
        self.hold = hold
        self.wait = wait

    def timers(self, pending: pd.DataFrame) -> pd.Series:
        """Between the last second in which a timer waits and the first in which it has fired."""
        return (pending["ts"] + self.hold) * 1000 + 500

    def alerts(self, first: pd.DataFrame) -> pd.DataFrame:
        return first[["seq", "id", "ts", "vc"]].assign(deadline=first["ts"] + self.hold)

    def keep(self, pending: pd.DataFrame) -> None:
        """Store the first rows of high levels, and wait for the earliest timer among them."""
        self.store(pending[list(self.columns)])
        waiting = self.timers(pending[~pending["fired"]])
        if len(waiting):
            self.handle.registerTimer(int(waiting.min()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = by_key(row[row["id"].notna() & row["vc"].notna() & row["ts"].notna()] for row in rows)
        new = new.assign(fired=False).astype({"ts": "int64", "vc": "int64", "fired": "bool"})
        found, codes, _ = self.after_stored(new)
        high = found["vc"].to_numpy() > self.limit
        same = codes[1:] == codes[:-1]
        # Only rows at which the level crosses the limit matter: up, down, up and so on for each sensor.
        crossing = high.copy()
        crossing[1:] = high[1:] != (high[:-1] & same)
        crossings, codes, up = found[crossing], codes[crossing], high[crossing]
        ended = np.append(codes[1:] == codes[:-1], False)[: len(codes)]
        too_late = crossings["before"].shift(-1) > crossings["ts"] + self.hold + self.wait
        yield self.alerts(crossings[up & ended & ~crossings["fired"] & too_late])
        self.keep(crossings[up & ~ended])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        pending = self.stored()
        due = ~pending["fired"] & (self.timers(pending) <= timerValues.getCurrentWatermarkInMs())
        yield self.alerts(pending[due])
        self.keep(pending.assign(fired=pending["fired"] | due))


def unrecovered_levels_stream(
    clocked: DataFrame,
    output: str,
    checkpoint: str,
    limit: int = 100,
    hold: int = 5,
    wait: int = 3,
    trigger: dict | None = None,
):
    """Append the first reading above ``limit`` if none at or below it comes within ``hold`` seconds.

    ``clocked`` is the stream of ``ArrivalClock.read_stream``.  The timer runs out once
    event time is more than ``wait`` seconds past the deadline.
    """
    alerts = in_groups(with_clock(clocked, wait)).transformWithStateInPandas(
        HighLevels(limit, hold, wait), UNRECOVERED_SCHEMA, "Append", "EventTime"
    )
    return append_results(alerts, output, checkpoint, trigger)


class OpenSessions(Processor):
    """Keeps the sessions of sensors until event time has passed their end."""

    # ``known`` counts the rows with a level, ``total`` is their sum.
    columns = {"id": "object", "start": "int64", "end": "int64", "cnt": "int64", "known": "int64", "total": "int64"}

    def __init__(self, gap: int, wait: int):
        self.gap = gap
        self.wait = wait

    def closed(self, sessions: pd.DataFrame) -> pd.DataFrame:
        sums = sessions["total"].astype("Int64").mask(sessions["known"] == 0)
        named = sessions.rename(columns={"start": "session_start", "end": "session_end"})
        return named[["id", "session_start", "session_end", "cnt"]].assign(sum_vc=sums)

    def keep(self, sessions: pd.DataFrame) -> None:
        self.store(sessions)
        if len(sessions):
            self.handle.registerTimer(int(sessions["end"].min()) * 1000 - 500)

    def table(self, sessions: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(sessions, columns=list(self.columns)).astype(self.columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = by_key(row[row["id"].notna() & row["ts"].notna()] for row in rows)
        opened: dict[str, list[tuple]] = {}
        for session in self.stored().itertuples(index=False, name=None):
            opened.setdefault(session[0], []).append(session)
        done: list[tuple] = []
        times = found["ts"].astype("int64").tolist()
        before = (found["before"].fillna(-1).astype("int64") - self.wait).tolist()
        known = found["vc"].notna().astype("int64").tolist()
        levels = found["vc"].fillna(0).astype("int64").tolist()
        for sensor, ts, reached, has_level, vc in zip(found["id"].tolist(), times, before, known, levels):
            end = ts + self.gap
            near, apart = [], []
            for session in opened.get(sensor, ()):
                if session[2] <= reached:
                    done.append(session)
                elif session[1] <= end and ts <= session[2]:
                    near.append(session)
                else:
                    apart.append(session)
            if near or end > reached:
                start, cnt = ts, 1
                for _, other_start, other_end, other_cnt, other_known, other_total in near:
                    start, end = min(start, other_start), max(end, other_end)
                    cnt, has_level, vc = cnt + other_cnt, has_level + other_known, vc + other_total
                apart.append((sensor, start, end, cnt, has_level, vc))
            opened[sensor] = apart
        self.keep(self.table([session for sessions in opened.values() for session in sessions]))
        yield self.closed(self.table(done))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        sessions = self.stored()
        passed = sessions["end"] * 1000 <= timerValues.getCurrentWatermarkInMs()
        self.keep(sessions[~passed])
        yield self.closed(sessions[passed])


def sessions_stream(
    clocked: DataFrame, output: str, checkpoint: str, gap: int = 5, wait: int = 3, trigger: dict | None = None
):
    """Append each session of a sensor once, when event time is ``wait`` seconds past its end.

    ``clocked`` is the stream of ``ArrivalClock.read_stream``.  Each reading covers
    ``gap`` seconds and joins all open sessions that it touches; one that comes after
    event time has passed its cover, and touches none, is dropped.
    """
    sessions = in_groups(with_clock(clocked, wait)).transformWithStateInPandas(
        OpenSessions(gap, wait), SESSIONS_SCHEMA, "Append", "EventTime"
    )
    return append_results(sessions, output, checkpoint, trigger)
