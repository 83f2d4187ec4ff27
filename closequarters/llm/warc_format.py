"""Parse and serialise WARC 1.1 records (ISO 28500) and their HTTP messages (RFC 9112)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

# Larger bodies are reported as corrupt, so a decompression bomb cannot exhaust executor memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

_DIGEST_METHODS = ("md5", "sha1", "sha256", "sha512")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?(\r?\n)")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_MAX_BLOCK_BYTES = (1 << 31) - 1


class FramingError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record, omitting null fields and percent-encoding control characters in values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        line if line.isprintable() else _escape_control_chars(line) for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise FramingError("no record starts where the last one ended")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = _parse_header_fields(b"".join(header_lines))
        length = parse_int64(fields.get("content-length"))
        if length is None or not 0 <= length <= _MAX_BLOCK_BYTES:
            raise FramingError("a record has no usable length")
        block = stream.read(length)
        if len(block) < length:
            raise FramingError("the file ends inside a record")
        yield fields, block


def parse_int64(value: str | None) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing or invalid."""
    number = int(value) if value and re.fullmatch(r"-?[0-9]{1,19}", value) else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply chunked transfer encoding to a payload."""
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def extract_http_body(message: bytes) -> tuple[bytes, list[str]]:
    """Return the raw body of an HTTP message and its transfer codings in the order applied."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        raise FramingError("the HTTP head does not end")
    codings = _parse_header_fields(message[: header_end.start()]).get(
        "transfer-encoding", ""
    )
    return message[header_end.end() :], codings.lower().replace(",", " ").split()


def decode_transfer_codings(body: bytes, codings: Sequence[str]) -> bytes:
    """Decode a body to its payload, removing chunk framing, extensions, trailers and compression."""
    for coding in reversed(codings):
        if coding == "chunked":
            body = _decode_chunked(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = _decompress(body)
        elif coding != "identity":
            raise FramingError("the transfer coding is unknown")
    return body


def is_digest_mismatch(digest: str | None, content: bytes) -> bool:
    """Return True if a hex or base32 digest does not match ``content``; False for unknown formats."""
    algorithm, _, expected = (digest or "").lower().rstrip("=").partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_METHODS:
        return False
    actual = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip("=")
    return any(
        len(expected) == len(encoded) and expected != encoded for encoded in encodings
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        size = int(header[1], 16)
        if not size:
            return b"".join(chunks)
        end = header.end() + size
        if not body.startswith(header[2], end):
            break
        chunks.append(body[header.end() : end])
        offset = end + len(header[2])
    raise FramingError("the chunked framing is broken")


def _decompress(body: bytes) -> bytes:
    decompressor = zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
    try:
        payload = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as exc:
        raise FramingError("the compressed body is broken") from exc
    if not decompressor.eof:
        raise FramingError(
            "the compressed body is cut short or inflates beyond the limit"
        )
    return payload


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }


def _escape_control_chars(line: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
