"""Web archives: writing WARC files and reading them in parallel byte ranges.

Every record is a gzip member of its own.  A reading task gets a byte range,
looks for gzip's first bytes in it, and takes a match for a record only if it
decodes to a WARC header.  A task owns the records that start inside its range
and reads past its end to finish the last one, so one large archive is read by
many tasks without an index.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_or_empty
from tidemark.session import new_work_dir, ship_package

GZIP_START = b"\x1f\x8b\x08"
MEMBER = 31  # zlib's code for a gzip member with the largest window
READ_BYTES = 1 << 16
RANGES_PER_TASK = 32
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if revisit else http + payload
    header = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        header.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> DataFrame:
    """Write a record per page below ``folder``; returns the files with their sizes.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest page_id is stored as a response, the others as revisits of it; if
    that row is repeated, all its copies are responses.
    Pages without an id are never referred to.  A task writes one file under a
    new name; files of tasks that failed are not in the returned table.
    """
    ship_package(pages.sparkSession)
    payload = text_or_empty("html")
    rows = pages.select(
        "page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest")
    )
    firsts = (
        rows.filter(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    # Ids travel as text: pandas would turn whole numbers with nulls among them into floats.
    planned = rows.join(firsts, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", "digest", refers.cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        path = f"{root}/{uuid.uuid4().hex}.warc.gz"
        size = records = 0
        out = None
        for batch in batches:
            if out is None:
                out = store.open_output_stream(path, compression=None)
            present = batch.astype(object).where(batch.notna(), None)
            for page_id, url, html, digest, refers_to in present.itertuples(index=False):
                packer = zlib.compressobj(6, zlib.DEFLATED, MEMBER)
                record = record_bytes(page_id, url, html.encode(), digest, refers_to)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size += len(member)
                records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"file": [path.removeprefix(root)[1:]], "bytes": [size], "records": [records]})

    return stored(planned.mapInPandas(write, "file string, bytes long, records long"), "archive-files")


def members_in_range(source, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in bytes ``start`` to ``end`` of a file."""
    position = start
    while position < end:
        source.seek(position)
        window = source.read(min(READ_BYTES, end - position) + len(GZIP_START) - 1)
        found = window.find(GZIP_START)
        if found < 0:
            position += max(1, len(window) - len(GZIP_START) + 1)
            continue
        position += found
        record, length = inflate(source, position)
        if record is None:
            position += 1
        else:
            yield record
            position += length


def inflate(source, position: int) -> tuple[bytes | None, int]:
    """The record at ``position`` and its stored length, or None if no WARC record starts there."""
    source.seek(position)
    decoder, parts, fed, checked = zlib.decompressobj(MEMBER), [], 0, False
    while not decoder.eof:
        chunk = source.read(READ_BYTES if checked else 2048)
        if not chunk:
            return None, 0
        fed += len(chunk)
        try:
            parts.append(decoder.decompress(chunk))
        except zlib.error:
            return None, 0
        if not checked and sum(map(len, parts)) >= 5:
            if not b"".join(parts).startswith(b"WARC/"):
                return None, 0
            checked = True
    return (b"".join(parts), fed - len(decoder.unused_data)) if checked else (None, 0)


def parse_record(record: bytes) -> dict:
    """Columns of a page record; a response's size and digest are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: int(urn[len("<urn:page:") : -1]) if len(urn) > len("<urn:page:>") else None
    revisit = fields["WARC-Type"] == "revisit"
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_fields["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2]
        if revisit
        else hashlib.sha256(payload).hexdigest(),
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
        "html": None if revisit else payload.decode(),
    }


RECORD_SCHEMA = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to": "long",
    "html": "string",
}


def read_archives(
    files: DataFrame, folder: str, with_payload: bool = True, split_bytes: int = 4 << 20
) -> DataFrame:
    """All records of the archives ``files`` (``file``, ``bytes``) below ``folder``.

    Each task reads one range of ``split_bytes``; records longer than that are
    read whole by the task in whose range they start.
    """
    spark: SparkSession = files.sparkSession
    ship_package(spark)
    ranges = files.filter("bytes > 0").select(
        "file",
        "bytes",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"),
    )
    columns = [c for c in RECORD_SCHEMA if with_payload or c != "html"]

    def table(rows: list[dict]) -> pd.DataFrame:
        kinds = {c: "Int64" if RECORD_SCHEMA[c] == "long" else object for c in columns}
        return pd.DataFrame({c: pd.Series([row[c] for row in rows], dtype=kind) for c, kind in kinds.items()})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, size, start in batch.itertuples(index=False):
                with store.open_input_file(f"{root}/{file}") as source:
                    rows, held = [], 0
                    for record in members_in_range(source, start, min(size, start + split_bytes)):
                        rows.append(parse_record(record))
                        held += len(record) if with_payload else 0
                        if held > split_bytes or len(rows) >= 10_000:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    schema = ", ".join(f"{c} {RECORD_SCHEMA[c]}" for c in columns)
    # A range for each task while there are few, then several.
    count = ranges.count()
    tasks = min(count, max(4 * spark.sparkContext.defaultParallelism, count // RANGES_PER_TASK))
    return ranges.repartition(max(1, tasks)).mapInPandas(read, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and list the records read back."""
    folder = new_work_dir(pages.sparkSession, "archives")
    files = write_archives(pages, folder)
    return read_archives(files, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
