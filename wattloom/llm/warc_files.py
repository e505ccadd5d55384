"""Stream records from plain and gzipped WARC files, resuming after corrupt data."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.llm.columns import SLICE_BYTES, configure_python_tasks

RECORD_START = b"WARC/"
CONTENT_LENGTH = re.compile(rb"(?m)\n(?i:content-length):[ \t]*([0-9]{1,10})\s*$")

# The magic bytes of a gzip member, and the wbits value that makes zlib read one and verify its checksum.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

_READ_BYTES = 2**16
_RECORDS_SCHEMA = pa.schema(
    {"file": pa.string(), "record": pa.binary(), "damage": pa.string()}
)


class _ReadResult(NamedTuple):
    record: bytes | None
    damage: str | None = None


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses gzip members from offset ``start`` and raises ``zlib.error`` at the first corrupt one.

    Attributes:
        start: The file offset of the current member.
        verified: The number of decompressed bytes from members that passed checksum verification.
    """

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.start, self.verified = start, 0
        self._file = file
        self._fetched = start
        self._given = 0
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self._input = b""

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._given

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and self.start < self._file.size():
            if not self._input:
                self._input = self._file.read_at(_READ_BYTES, self._fetched)
                self._fetched += len(self._input)
            if not self._input:
                raise zlib.error("the file is cut off")
            content = self._inflater.decompress(self._input, len(buffer))
            self._given += len(content)
            self._input = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if self._inflater.eof:
                self.start, self.verified = (
                    self._fetched - len(self._input),
                    self._given,
                )
                self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        buffer[: len(content)] = content
        return len(content)


def _read_block(stream: io.BufferedReader, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes in chunks, since a corrupt header may declare an arbitrarily large length."""
    while chunk := stream.read(min(length, SLICE_BYTES)):
        length -= len(chunk)
        yield chunk


def _split_records(stream: io.BufferedReader) -> Iterator[_ReadResult]:
    """Yield the records of an uncompressed stream, then an error result if any non-blank lines lay outside them."""
    skipped_bytes = 0
    while line := stream.readline(_READ_BYTES):
        if line.startswith(RECORD_START):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length_match = CONTENT_LENGTH.search(b"".join(header_lines))
            yield _ReadResult(
                b"".join(
                    [
                        *header_lines,
                        *_read_block(
                            stream, int(length_match[1]) if length_match else 0
                        ),
                    ]
                )
            )
        elif line.strip():
            skipped_bytes += len(line)
    if skipped_bytes:
        yield _ReadResult(None, f"{skipped_bytes} bytes belong to no record")


def _find_next_member(file: pa.NativeFile, start: int) -> int:
    """Return the offset of the next gzip member whose first bytes decompress, or the file size if there is none."""
    for offset in range(start, file.size(), _READ_BYTES):
        for match in re.finditer(
            _GZIP_MAGIC, file.read_at(_READ_BYTES + len(_GZIP_MAGIC) - 1, offset)
        ):
            with suppress(zlib.error):
                if zlib.decompressobj(_GZIP_FORMAT).decompress(
                    file.read_at(_READ_BYTES, offset + match.start()), 1
                ):
                    return offset + match.start()
    return file.size()


def _split_gzip_records(file: pa.NativeFile) -> Iterator[_ReadResult]:
    """Yield a gzipped file's records, buffering each until the reader passes it, as a member's checksum comes last."""
    start = 0
    while start < file.size():
        reader = _GzipMemberReader(file, start)
        stream = io.BufferedReader(reader)
        pending = []
        pending_end = 0
        start = file.size()
        try:
            for result in _split_records(stream):
                yield from pending
                pending, pending_end = [result], stream.tell()
        except zlib.error as error:
            start = _find_next_member(file, reader.start + 1)
            error_result = _ReadResult(
                None, f"bytes {reader.start} to {start} cannot be decompressed: {error}"
            )
            pending = (
                [*pending, error_result]
                if pending_end <= reader.verified
                else [error_result]
            )
        yield from pending


def _open(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(quote(uri, safe=punctuation))
    return file_system.open_input_file(path)


def _read_file(uri: str, content: pa.Buffer | None) -> Iterator[_ReadResult]:
    with _open(uri) if content is None else pa.BufferReader(content) as file:
        magic = file.read_at(len(RECORD_START), 0)
        if magic.startswith(_GZIP_MAGIC) or (
            uri.endswith(".gz") and magic != RECORD_START
        ):
            yield from _split_gzip_records(file)
        else:
            file.seek(0)
            yield from _split_records(io.BufferedReader(file, _READ_BYTES))


def _read_record_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for uri, content in (
        (uri.as_py(), content)
        for batch in files
        for uri, content in zip(*batch.columns)
    ):
        for result in _read_file(uri, content.as_buffer()):
            rows.append({"file": uri, **result._asdict()})
            batch_bytes += len(result.record or result.damage)
            if batch_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _is_readable_by_executors(uri: str) -> bool:
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into rows of source ``file`` and raw ``record`` bytes.

    Nothing is dropped silently. A corrupt or truncated gzip member produces a row with a null record and an error
    message in ``damage``, and reading resumes at the next member. Unexpected bytes between records are reported the
    same way. A truncated plain file yields its partial last record. An empty file produces no rows.

    If PyArrow can open the file, a task streams it one record at a time regardless of its size. On other file systems,
    Spark loads each file whole, which limits the file size to 2 GB.
    """
    configure_python_tasks(spark)
    files = spark.read.format("binaryFile").load(path)
    content = (
        lit(None).cast("binary")
        if all(map(_is_readable_by_executors, files.inputFiles()[:1]))
        else col("content")
    )
    input_df = files.select("_metadata.file_path", content.alias("content"))
    return input_df.mapInArrow(_read_record_batches, from_arrow_schema(_RECORDS_SCHEMA))
