"""Streaming serialization and parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HTTP_HEADER_BYTES = 1 << 20


class Record(NamedTuple):
    """A parsed WARC record. ``head`` is the raw bytes before the payload; ``fields`` is keyed by lowercase name."""

    head: bytes
    fields: dict[str, str]
    http_status: int | None
    content_type: str | None
    chunks: Iterator[tuple[bytes, int, str, bool]]


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _encode_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def build_response_header(
    fields: dict[str, object], payload_bytes: int, with_payload: bool
) -> bytes:
    """Build the WARC and HTTP headers for an HTML response, or for a header-only record such as a revisit."""
    http = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    block_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (payload_bytes if with_payload else 0),
    }
    return _encode_header(_VERSION, fields | block_fields) + http


def write_record(
    file: BinaryIO, header: bytes, chunks: Iterable[bytes], compression_level: int
) -> None:
    """Write a record as one gzip member."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    file.write(compressor.compress(header))
    for chunk in chunks:
        file.write(compressor.compress(chunk))
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[bytes, dict[str, str]]:
    """Read through the next blank line, up to ``max_bytes``, and return the raw header and its parsed fields."""
    header, fields, name = bytearray(), {}, ""
    while line := stream.readline(max_bytes - len(header)):
        header += line
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and name in fields:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.lower()] = value.strip()
    return bytes(header), fields


def _read_payload_chunks(
    stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[tuple[bytes, int, str, bool]]:
    """Yield (data, cumulative size, running SHA-1, is_last) per chunk. An empty payload yields one empty chunk."""
    digest = hashlib.sha1(usedforsecurity=False)
    for start in range(0, max(size, 1), chunk_bytes):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError("the archive ends inside a record")
        digest.update(data)
        yield data, end, base32(digest.digest()), end == size


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Record]:
    """Yield each record in the stream. Its chunks must be consumed before advancing to the next record.

    For HTTP messages, the payload is the body as transferred; otherwise it is the whole content block.
    If an HTTP header exceeds 1 MiB, the remainder is treated as the body.
    """
    while line := stream.readline(64):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:20]!r}")
        header, fields = _read_header(stream, 1 << 31)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record does not state its length")
        block_size = int(fields["content-length"])
        http = b""
        payload_fields = fields
        if fields.get("content-type", "").startswith("application/http"):
            http, payload_fields = _read_header(
                stream, min(block_size, _MAX_HTTP_HEADER_BYTES)
            )
        status = re.match(rb"HTTP/\S+ +(\d{3})", http)
        chunks = _read_payload_chunks(stream, block_size - len(http), chunk_bytes)
        yield Record(
            line + header + http,
            fields,
            status and int(status[1]),
            payload_fields.get("content-type"),
            chunks,
        )
