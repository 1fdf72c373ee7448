"""Web archives (WARC 1.1) written from page tables and read back as chunked records.

Neither side ever holds a whole record that was not already one value of a row: payloads
are written, hashed and read in chunks, and the reader gives one row per chunk with the
running size and digest of its payload. Archives lie in a folder that all executors reach.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from memberpulse.llm.stored import stored
from memberpulse.sources.workspace import fresh_dir

CHUNK_BYTES = 1 << 20
#: An archive file is closed once it holds this much.
FILE_BYTES = 1 << 28
#: Payloads from this size on are stored once and revisited.
LEAST_REVISITED = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, chunk_no bigint, "
    "data binary, payload_bytes bigint, payload_digest string, is_last boolean"
)


def _open(path: str, mode: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_output_stream(inner, compression=None) if mode == "w" else system.open_input_file(inner)


def _header(fields: list[tuple[str, str | int | None]], first: str) -> bytes:
    lines = [first, *(f"{k}: {' '.join(str(v).split())}" for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_record(out, row: dict, date: str) -> int:
    """Writes one record as a gzip member of its own; returns its payload size."""
    payload, revisit = row["payload"].encode(), row["refers_to"] is not None
    digest = hashlib.sha1()
    for start in range(0, len(payload), CHUNK_BYTES):
        digest.update(memoryview(payload)[start : start + CHUNK_BYTES])
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    head = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{row['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", row["url"] or None),
        ("WARC-Payload-Digest", f"sha1:{base64.b32encode(digest.digest()).decode()}"),
        ("WARC-Refers-To", f"<urn:page:{row['refers_to']}>" if revisit else None),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + len(payload) * (not revisit)),
    ]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write(_header(head, "WARC/1.1") + http)
        for start in range(0, 0 if revisit else len(payload), CHUNK_BYTES):
            member.write(memoryview(payload)[start : start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")
    return len(payload)


def write_archives(records: DataFrame) -> DataFrame:
    """Writes ``records`` (record_id, url, payload, refers_to) to new archive files; lists the files.

    Each attempt of a task writes files of its own, and only those of the attempt that
    succeeded are listed, so lost executors leave no half-written or doubled records.
    """
    folder = fresh_dir(records.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held, paths = None, 0, []
        system, inner = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in (row for part in range(0, len(batch), 64) for row in batch.slice(part, 64).to_pylist()):
                if out is None:
                    system.create_dir(inner, recursive=True)
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out, held = _open(paths[-1], "w"), 0
                held += write_record(out, row, date)
                if held >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    columns = records.selectExpr(
        "coalesce(CAST(record_id AS STRING), '') AS record_id", "url", "coalesce(payload, '') AS payload",
        "CAST(refers_to AS STRING) AS refers_to",
    )
    return stored(columns.mapInArrow(write, "path string"), "archive-files")


def _fields(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _name(urn: str | None) -> str | None:
    return urn.strip("<>").removeprefix("urn:page:") if urn else None


def read_chunks(stream) -> Iterator[dict]:
    """The payload chunks of every record in an uncompressed archive stream, in order."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        warc = _fields(stream)
        before, left = stream.tell(), int(warc["content-length"])
        http = _fields(stream) if warc.get("content-type", "").startswith("application/http") else {}
        left -= stream.tell() - before
        row = {
            "record_id": _name(warc.get("warc-record-id")),
            "record_type": warc["warc-type"],
            "target_uri": warc.get("warc-target-uri"),
            "refers_to": _name(warc.get("warc-refers-to")),
            "chunk_no": 0,
        }
        if row["record_type"] == "revisit":
            # The payload is elsewhere; its size and digest are those that the record states.
            digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            size = int(http.get("content-length", 0))
            yield row | {"data": b"", "payload_bytes": size, "payload_digest": digest, "is_last": True}
            continue
        digest, size = hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES)) if left else b""
            if left and not data:
                raise EOFError(f"archive ends within record {row['record_id']}")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield row | {
                "data": data, "payload_bytes": size, "payload_digest": digest.hexdigest(), "is_last": not left,
            }
            row["chunk_no"] += 1
            if not left:
                break


def read_archives(files: DataFrame) -> DataFrame:
    """Chunk rows of all records in the archives listed in ``files`` (path).

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) cover a record's payload up to and
    including the chunk; on the row with ``is_last`` they are those of the full payload.
    An empty payload is one empty chunk.
    """
    names = [field.split()[0] for field in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            zip(
                names,
                [*[pa.string()] * 4, pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()],
                strict=True,
            )
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path, "r") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in read_chunks(stream):
                        rows.append(row)
                        held += len(row["data"])
                        if held >= 4 * CHUNK_BYTES or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path").repartition(spread).mapInArrow(read, CHUNKS)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Records of ``pages`` (page_id, url, html), equal payloads stored once.

    Of pages with equal payloads of ``LEAST_REVISITED`` bytes or more the one with the largest
    id is stored; the others refer to it. Only payloads that occur twice are joined back.
    """
    return pages.sparkSession.sql(
        f"""
        WITH pages AS (
          SELECT page_id, url, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest FROM {{p}}
        ),
        copied AS (
          SELECT digest, max(page_id) AS stored FROM pages
          WHERE octet_length(payload) >= {LEAST_REVISITED} GROUP BY digest HAVING count(*) > 1
        )
        SELECT page_id AS record_id, url, payload, IF(page_id <=> stored, NULL, stored) AS refers_to
        FROM pages LEFT JOIN copied USING (digest)
        """,
        p=pages,
    )
