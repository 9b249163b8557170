"""Reader for web archives (WARC, ISO 28500) that produces one row per record.

Plain or gzipped archives are streamed, and records are framed by their ``Content-Length``. For response
and revisit records the HTTP message is parsed, but its body is not decoded. Corrupt data is reported
as a row of type ``malformed``, and reading resumes at the next record if there is one.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from answergauge.llm.arrays import SLICE_BYTES, Batches
from answergauge.llm.shared_files import open_input

_RECORD_SCHEMA = pa.schema(
    [
        (name, pa.string())
        for name in ("record_id", "record_type", "url", "captured_at", "profile")
    ]
    + [
        ("is_truncated", pa.bool_()),
        ("status", pa.int32()),
        (
            "headers",
            pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        ),
        ("payload", pa.binary()),
    ]
)
_MALFORMED = {"record_type": "malformed"}
_MAX_LINE_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of the WARC files at a path or glob pattern. See :func:`parse_archives`."""

    def read(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            open_input(file_path)
            for batch in batches
            for file_path in batch["path"].to_pylist()
        )

    files = spark.read.format("binaryFile").load(path).select("path")
    return _cast_captured_at(files.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA)))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse WARC records from a binary ``content`` column. Null or empty content yields no records.

    Returns ``record_id``, ``record_type``, ``url``, ``captured_at`` (UTC), ``profile``, ``is_truncated``, the
    HTTP ``status`` and ``headers``, and the ``payload``. Missing or unparseable fields are null.
    """

    def parse(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _iter_record_batches(
            io.BytesIO(content.as_py() or b"")
            for batch in batches
            for content in batch["content"]
        )

    contents = archives.select(F.col("content").cast("binary"))
    return _cast_captured_at(
        contents.mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))
    )


def _cast_captured_at(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp_ntz")
    )


def _iter_record_batches(files: Iterable[BinaryIO]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for file in files:
        with io.BufferedReader(file) as stream:
            for record in _iter_records(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            ):
                buffer.append(record)
                buffered_bytes += len(record.get("payload", b"")) + 500
                if buffered_bytes > 4 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                record = _read_record(stream)
                is_resyncing = record is _MALFORMED
                yield record
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield _MALFORMED
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield _MALFORMED


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline(_MAX_LINE_BYTES)).strip():
        lines.append(line)
    fields = {name.lower(): value for name, value in _parse_headers(b"".join(lines))}
    if not re.fullmatch(r"[0-9]{1,9}", length := fields.get("content-length", "")):
        return _MALFORMED
    block = stream.read(int(length))
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "profile": fields.get("warc-profile"),
        "is_truncated": len(block) < int(length)
        or "warc-truncated" in fields
        or "warc-segment-number" in fields,
        "payload": block,
    }
    if record["record_type"] in ("response", "revisit") and (
        status_line := _STATUS_LINE.match(block)
    ):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        record |= {
            "status": int(status_line[1]),
            "headers": _parse_headers(head[status_line.end() :]),
        }
        record["payload"] = b"".join(body)
    return record


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    lines = _HEADER_CONTINUATION.sub(" ", raw_headers.decode(errors="replace")).split(
        "\n"
    )
    return [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]
