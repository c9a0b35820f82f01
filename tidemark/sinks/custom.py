"""User-written sinks with one connection per task.

A sink implements ``open(partition_id, epoch_id)``, ``process(row)`` and
``close(error)``, the same protocol Spark's ``writeStream.foreach`` uses, so
one class serves batch (``foreachPartition``) and streaming jobs.  The
connection is opened before a task's first row and closed after its last,
also when the task fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame


class JsonLinesFileSink:
    """Example sink: each task writes its rows to one JSON-lines file.

    The file is written under a temporary name and renamed when the task
    closes without error, so a failed or retried task never leaves a
    partial file visible, and a retry of the same partition replaces it.
    ``folder`` is a path or URI of any store that ``pyarrow.fs`` supports, and
    must be reachable from every executor.
    """

    def __init__(self, folder: str, fields: list[str]):
        self.folder = folder
        self.fields = fields
        self._store = None
        self._handle = None
        self._final = None
        self._temp = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._store, root = fs.FileSystem.from_uri(self.folder)
        self._store.create_dir(root, recursive=True)
        self._final = f"{root.rstrip('/')}/part-{epoch_id:06d}-{partition_id:06d}.jsonl"
        self._temp = f"{self._final}.{uuid.uuid4().hex[:8]}.tmp"
        self._handle = self._store.open_output_stream(self._temp)
        return True

    def process(self, row) -> None:
        record = {f: row[f] for f in self.fields}
        self._handle.write((json.dumps(record, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        if self._handle is None:
            return
        self._handle.close()
        self._handle = None
        if error is None:
            self._store.move(self._temp, self._final)
        else:
            self._store.delete_file(self._temp)


def write_with_sink(df: DataFrame, sink, epoch_id: int = 0) -> None:
    """Batch form: hand every partition's rows to ``sink``."""

    def run(rows: Iterable) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        partition_id = ctx.partitionId() if ctx else 0
        if not sink.open(partition_id, epoch_id):
            return
        error = None
        try:
            for row in rows:
                sink.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            sink.close(error)

    df.foreachPartition(run)


def stream_with_sink(stream: DataFrame, sink, checkpoint: str, trigger=None):
    """Streaming form: Spark calls the same open / process / close."""
    writer = stream.writeStream.foreach(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
