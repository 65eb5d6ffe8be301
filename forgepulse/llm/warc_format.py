"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 24
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def record_id(*parts: object) -> str:
    """Return a deterministic record id that is stable across task retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record if the block fits in ``segment_bytes``, otherwise a first segment and continuation records."""
    if len(block) <= segment_bytes:
        yield serialize_record(fields, block)
        return
    yield serialize_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield serialize_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a plain or gzipped file."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        while line := stream.readline():
            if line.isspace():
                continue
            fields = _read_header_fields(stream)
            if (
                not line.startswith(b"WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise FormatError("malformed_record")
            yield fields, _read_exactly(stream, int(fields["content-length"]))
    except EOFError as exc:
        raise FormatError("truncated_file") from exc
    except (gzip.BadGzipFile, zlib.error) as exc:
        raise FormatError("damaged_gzip") from exc


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read exactly ``size`` bytes in bounded chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while size:
        chunks.append(stream.read(min(size, _READ_BYTES)))
        if not chunks[-1]:
            raise EOFError
        size -= len(chunks[-1])
    return b"".join(chunks)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to an empty line. A line starting with whitespace continues the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body with chunked transfer encoding removed. Content encoding is left intact."""
    stream = io.BytesIO(message)
    stream.readline()
    is_chunked = (
        _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    return _decode_chunked(stream.read()) if is_chunked else stream.read()


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, skipping chunk extensions and trailer fields."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        chunk_end = header.end() + int(header[1], 16)
        if chunk_end == header.end():
            return b"".join(chunks)
        if chunk_end > len(body) or not (line_end := _LINE_END.match(body, chunk_end)):
            break
        chunks.append(body[header.end() : chunk_end])
        position = line_end.end()
    raise FormatError("bad_chunking")
