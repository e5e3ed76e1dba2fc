"""Read and write web archive files (WARC, ISO 28500), with records stored in a binary column."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelflens.llm.scratch import materialize
from shelflens.runtime import map_batches
from shelflens.storage import resolve_uri, qualify_path, write_file

GZIP_MAGIC = b"\x1f\x8b"

_VERSION = b"WARC/1.1"
_BATCH_BYTES = 8 << 20
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


class HeaderFields(list[tuple[str, str]]):
    """Ordered fields of a WARC or HTTP header. Names are case-insensitive and may repeat."""

    def get(self, name: str) -> str | None:
        name = name.lower()
        return next((value for key, value in self if key.lower() == name), None)


def split_message(message: bytes) -> tuple[str, HeaderFields, bytes]:
    """Split a WARC or HTTP message into its start line, header fields and body."""
    header, *body_parts = _BLANK_LINE_PATTERN.split(message, 1)
    try:
        text = header.decode()
    except UnicodeDecodeError:
        text = header.decode("latin-1")
    start_line, *lines = _HEADER_FOLD_PATTERN.sub(" ", text).split("\n")
    parts = (line.partition(":") for line in lines)
    fields = HeaderFields(
        (name.strip(), value.strip()) for name, colon, value in parts if colon
    )
    return start_line.strip(), fields, b"".join(body_parts)


@dataclass(frozen=True)
class WarcRecord:
    fields: HeaderFields
    block: bytes

    @classmethod
    def parse(cls, raw: bytes) -> WarcRecord:
        """Parse a record, raising ValueError if ``raw`` is malformed or truncated."""
        version, fields, body = split_message(raw)
        length = _parse_content_length(fields)
        if not version.startswith("WARC/") or length is None:
            raise ValueError("not a WARC record")
        if len(body) < length:
            raise ValueError("the record is cut short")
        return cls(fields, body[:length])

    @classmethod
    def around(cls, block: bytes, fields: dict[str, str | None]) -> WarcRecord:
        """Build a record from ``block`` and the non-null ``fields``, adding the block digest and content length."""
        fields = {
            **fields,
            "WARC-Block-Digest": compute_digest(block),
            "Content-Length": str(len(block)),
        }
        return cls(
            HeaderFields(
                (name, value) for name, value in fields.items() if value is not None
            ),
            block,
        )

    def __bytes__(self) -> bytes:
        header = "".join(
            f"{name}: {value}".replace("\r", " ").replace("\n", " ") + "\r\n"
            for name, value in self.fields
        )
        return b"%b\r\n%b\r\n%b\r\n\r\n" % (_VERSION, header.encode(), self.block)


def compute_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(expected: str | None, content: bytes) -> bool | None:
    """Verify a base32 or hex ``algorithm:value`` digest. Return None if it is missing or the algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``(path, position, record)`` rows, streaming each file in a single task.

    For a corrupt file, the last row holds the bytes where reading stopped, or null if decompression
    failed. Downstream parsers report both cases as errors.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            position = 0
            for records in _batch_by_size(_read_file_records(uri), _BATCH_BYTES):
                positions = range(position, position := position + len(records))
                columns = [
                    [uri] * len(records),
                    positions,
                    pa.array(records, pa.binary()),
                ]
                yield pa.record_batch(columns, names=["path", "position", "record"])

    files_df = spark.read.format("binaryFile").load(path).select("path")
    return map_batches(
        files_df, read_partition, "path string, position bigint, record binary"
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    suffix: str = ".warc.gz",
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write each non-null ``record`` as its own gzip member and return ``(path, n_records)`` per file.

    Files are written atomically and named by partition id and content hash, so writes are idempotent:
    a task retried after an executor loss overwrites its own files instead of creating duplicates.
    """
    output_dir = qualify_path(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(record.as_py(), 6, mtime=0)
            for batch in batches
            for record in batch["record"]
        )
        for file_index, file_members in enumerate(_batch_by_size(members, file_bytes)):
            content = b"".join(file_members)
            partition_id = TaskContext.get().partitionId()
            digest = hashlib.sha1(content).hexdigest()[:16]
            path = f"{output_dir}/{partition_id:05}-{file_index:05}-{digest}{suffix}"
            write_file(path, content)
            yield pa.record_batch({"path": [path], "n_records": [len(file_members)]})

    sorted_df = records.select("record").dropna().sortWithinPartitions("record")
    return materialize(
        map_batches(sorted_df, write_partition, "path string, n_records bigint"),
        "archive-files",
    )


def _parse_content_length(fields: HeaderFields) -> int | None:
    length = fields.get("Content-Length") or ""
    return int(length) if re.fullmatch("[0-9]{1,18}", length) else None


def _read_file_records(uri: str) -> Iterator[bytes | None]:
    filesystem, path = resolve_uri(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        try:
            is_gzipped = stream.peek(2).startswith(GZIP_MAGIC)
            yield from _read_stream_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _read_stream_records(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline(_BATCH_BYTES):
        if line.isspace():
            continue
        chunks = [line]
        while chunks[0].startswith(b"WARC/") and chunks[-1].strip():
            chunks.append(stream.readline())
        remaining_bytes = _parse_content_length(split_message(b"".join(chunks))[1])
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes != 0:
            yield b"".join(chunks)
            return
        yield b"".join([*chunks, b"\r\n\r\n"])


def _batch_by_size(
    items: Iterable[bytes | None], target_bytes: int
) -> Iterator[list[bytes | None]]:
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += len(item or b"")
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
