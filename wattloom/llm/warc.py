"""Parse WARC records (ISO 28500) for revisit resolution. See :mod:`wattloom.llm.warc_files` for the file reader."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lower
from pyspark.sql.pandas.types import from_arrow_type

from wattloom.functions.text import parse_instant
from wattloom.llm.columns import make_arrow_udf
from wattloom.llm.warc_files import CONTENT_LENGTH, RECORD_START

_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FIELD = re.compile(r"\n([^:\r\n]+):([^\r\n]*)")
_LINE_FOLD = re.compile(r"\n[ \t]+")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +([0-9]{3})")

# Maps each string output column to its WARC header field.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_HEADER_TYPE = pa.struct(
    {
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        "truncated": pa.bool_(),
        "status": pa.int32(),
        "http_headers": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
    }
)


def _split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    separator = _BLANK_LINE.search(message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def _split_record(record: bytes) -> tuple[bytes, bytes, bytes, bool]:
    """Return the WARC header, HTTP header, payload and whether the block has its declared Content-Length."""
    warc_header, block = _split_header_and_body(
        record if record.startswith(RECORD_START) else b""
    )
    length_match = CONTENT_LENGTH.search(warc_header)
    block = block[: int(length_match[1])] if length_match else block
    http_header, payload = (
        _split_header_and_body(block) if block.startswith(b"HTTP/") else (b"", block)
    )
    return (
        warc_header,
        http_header,
        payload,
        length_match is not None and len(block) == int(length_match[1]),
    )


def _fields(header: str) -> list[tuple[str, str]]:
    """Parse the fields after the first line into ordered (name, value) pairs, unfolding continuation lines."""
    unfolded = _LINE_FOLD.sub(" ", header.replace("\r\n", "\n"))
    return [
        (name.strip(), value.strip(" \t"))
        for name, value in _HEADER_FIELD.findall(unfolded)
    ]


def _parse_headers(record: bytes) -> tuple:
    warc_header, http_header, _, is_complete = _split_record(record)
    warc_fields = {
        name.lower(): value
        for name, value in reversed(_fields(warc_header.decode(errors="replace")))
    }
    text_values = [
        warc_fields.get(name, "").strip("<>") or None for name in _TEXT_FIELDS.values()
    ]
    is_truncated = "warc-truncated" in warc_fields or not is_complete
    status_match = _STATUS_LINE.match(http_header)
    return (
        *text_values,
        is_truncated,
        status_match and int(status_match[1]),
        _fields(http_header.decode("latin-1")),
    )


def _extract_payload(record: bytes) -> bytes:
    return _split_record(record)[2]


def _map_records(
    read: Callable[[bytes], object], kind: pa.DataType, records: pa.Array
) -> pa.Array:
    return pa.array(
        map(read, records.fill_null(b"").to_numpy(zero_copy_only=False)), kind
    )


def get_header(headers: Column | str, name: str) -> Column:
    """Return the first value of the header ``name``, or null if it is absent. ``name`` must be lowercase."""
    return get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the ``record`` column, which holds the bytes of one WARC record per row. Other columns are ignored.

    ``record_key`` is a 128-bit hash of those bytes, which identifies records even if their IDs are missing or reused.
    ``truncated`` is true if the crawler set WARC-Truncated or the block is shorter than its declared length. Missing
    or malformed fields are null, as are all fields of a record that is null or does not start with ``WARC/``.

    The key, headers and payload use separate UDFs, so a query only computes the ones it needs.
    """

    def apply_parser(read: Callable[[bytes], object], kind: pa.DataType) -> Column:
        parser_udf = make_arrow_udf(
            records.sparkSession,
            partial(_map_records, read, kind),
            from_arrow_type(kind),
        )
        # Mark the UDF as nondeterministic so Spark does not evaluate it a second time for a filter.
        return parser_udf.asNondeterministic()("record")

    parsed_df = records.select(
        apply_parser(xxhash.xxh3_128_digest, pa.binary()).alias("record_key"),
        apply_parser(_parse_headers, _HEADER_TYPE).alias("head"),
        apply_parser(_extract_payload, pa.binary()).alias("payload"),
    )
    return parsed_df.select("record_key", "head.*", "payload").withColumns(
        {"warc_type": lower("warc_type"), "warc_date": parse_instant(col("warc_date"))}
    )
