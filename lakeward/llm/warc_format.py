"""Serialize and parse WARC records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.I | re.M
)


class CorruptRecordError(ValueError):
    """Raised when stored bytes are malformed. The message is a short error code."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record, omitting header fields that are None."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (by lowercase name) and block from a plain or gzipped file."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for version_line in stream:
            if version_line.isspace():
                continue
            fields = _parse_fields(stream) if version_line.startswith(b"WARC/") else {}
            length = whole_number(fields.get("content-length"))
            if length is None or not 0 <= length < 2**31:
                raise CorruptRecordError("unreadable_record")
            if len(block := stream.read(length)) < length:
                raise CorruptRecordError("unreadable_record")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptRecordError("unreadable_record") from error


def whole_number(text: str | None) -> int | None:
    """Parse an integer field. Return None if it is missing, malformed or overflows int64."""
    if text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def encode_chunked(body: bytes, chunk_size: int) -> bytes:
    """Apply HTTP chunked transfer encoding to ``body``, with chunks of ``chunk_size`` bytes."""
    chunks = (
        body[offset : offset + chunk_size] for offset in range(0, len(body), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    headers, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise CorruptRecordError("bad_http_head")
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        if body[chunk_end : chunk_end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : chunk_end])
        offset = chunk_end + 2
    raise CorruptRecordError("bad_chunks")


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in lines:
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and fields:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields
