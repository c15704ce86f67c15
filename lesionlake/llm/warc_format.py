"""Serialize and parse WARC 1.1 records. Each is written as a separate gzip member so readers can seek to it."""

import gzip
import io
import string
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header fields. WARC-Page-ID is an extension field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "WARC-Page-ID",
}

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(record: Mapping, compression_level: int) -> bytes:
    """Serialize and gzip a response record, or a revisit record, which has no ``payload``.

    Spaces, line breaks and non-ASCII characters in header values are percent-encoded.
    """
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}"
    block = http_headers.encode() + _BLANK_LINE + (record["payload"] or b"")
    fields = {
        field: str(record[column])
        for column, field in FIELDS.items()
        if record[column] is not None
    }
    lines = [
        f"{field}: {quote(value, string.punctuation)}"
        for field, value in fields.items()
    ]
    header = [
        "WARC/1.1",
        *lines,
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name] = value.strip()
    return {name.lower(): value for name, value in fields.items()}


def parse_records(file: BinaryIO) -> Iterator[dict]:
    """Yield records from an uncompressed or gzipped archive. Raises if the archive is corrupt or truncated."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    for version in filter(bytes.strip, iter(stream.readline, b"")):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot begin with {version[:40]!r}.")
        fields = _read_fields(stream)
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut off."
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        columns = {
            column: fields.get(field.lower()) for column, field in FIELDS.items()
        }
        yield {
            **columns,
            "payload": block.partition(_BLANK_LINE)[2] if is_http else block,
        }
