"""WARC 1.1 support: serialising records, extracting header fields, and reading and writing standard WARC files.

A record is split into two parts. The ``head`` is every byte before the payload: the WARC header and any HTTP
header. The ``payload`` is the rest of the content block.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha1,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from tillmart.llm.batches import SLICE_BYTES

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = "\r\n\r\n"

# The standard WARC profile for revisit records whose payload is unchanged.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 digits produced by Spark's conv, and the corresponding RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def base32_sha1(data: Column | str) -> Column:
    """Return the SHA-1 digest of ``data`` in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_chunk: Column) -> Column:
        return lpad(conv(hex_chunk, 16, 32), 8, "0")

    chunks = transform(regexp_extract_all(sha1(data), lit(".{10}"), 0), hex_to_base32)
    return translate(array_join(chunks, ""), _BASE32_DIGITS, _BASE32_ALPHABET)


def build_html_record_head(
    fields: Mapping[str, Column], payload_bytes: Column, has_payload: Column
) -> Column:
    """Build the WARC and HTTP headers for an HTML page, omitting null fields and adding the content lengths."""
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        payload_bytes.cast("string"),
        lit(RECORD_END),
    )
    block_bytes = octet_length(http_header) + when(
        has_payload, payload_bytes
    ).otherwise(0)
    fields = {
        **fields,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": block_bytes,
    }
    lines = [
        concat(lit(f"{name}: "), _sanitize_header_value(value.cast("string")))
        for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(RECORD_END), http_header
    ).cast("binary")


def extract_header_field(head: Column, name: str) -> Column:
    """Extract a WARC header field from a head or full record. Return null if the field is missing or empty."""
    header = substring_index(head.cast("string"), RECORD_END, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc_files(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Write each row's full ``record`` to a new folder in which every part file is a WARC file."""
    unterminated = substring("record", 1, octet_length("record") - len(RECORD_END))
    # The text writer outputs a string's bytes unchanged, even if they are not valid UTF-8.
    records.select(unterminated.cast("string")).write.text(
        folder, compression, RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, zero-based ``position``, ``head`` and ``payload``.

    A task holds one stored file in memory (Spark limits this to 2 GB) and decompresses it incrementally. The read
    fails if a record is truncated or has no Content-Length.
    """
    schema = pa.schema(
        {
            "file": pa.string(),
            "position": pa.int64(),
            "head": pa.binary(),
            "payload": pa.binary(),
        }
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for position, (head, payload) in enumerate(
                    _parse_records(_opened(content.as_buffer()), file_path)
                ):
                    rows.append(
                        {
                            "file": file_path,
                            "position": position,
                            "head": head,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_batches, "file string, position bigint, head binary, payload binary"
    )


def _sanitize_header_value(value: Column) -> Column:
    """Percent-encode CR and LF to prevent header injection."""
    return replace(replace(value, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _opened(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(pa.BufferReader(content))
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    sep = RECORD_END.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(
                f"a record of {file_path} does not start with a WARC version"
            )
        while not header.endswith(sep) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(sep)) != sep:
            raise ValueError(
                f"a record of {file_path} is cut off or has a wrong length"
            )
        http_header, found, payload = block.partition(sep)
        yield (
            (header + http_header + sep, payload)
            if found and _HTTP_CONTENT_TYPE.search(header)
            else (header, block)
        )
