"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
CHUNK_BYTES = 4096

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_NUMBER = re.compile(r"[0-9]{1,18}")
_READ_BYTES = 1 << 24


class WarcFormatError(ValueError):
    """Raised for malformed WARC data. The message gives the reason."""


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive byte chunks that buffers one chunk at a time."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._piece.readinto(buffer)
        while (
            bytes_read < len(buffer) and (chunk := next(self._pieces, None)) is not None
        ):
            self._piece = io.BytesIO(chunk)
            bytes_read += self._piece.readinto(buffer[bytes_read:])
        return bytes_read


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_chunked_response(payload: bytes | None) -> bytes:
    """Build a chunked HTTP response for an HTML ``payload``, or only the headers if it is ``None``."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if payload is None:
        return headers
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the HTTP response body with any chunked framing removed. Chunk extensions and trailers are skipped."""
    headers_end = _BLANK_LINE.search(block)
    if not headers_end:
        raise WarcFormatError("HTTP head without an end")
    if not _CHUNKED.search(block[: headers_end.start()]):
        return block[headers_end.end() :]
    chunks, offset = [], headers_end.end()
    while (chunk_header := _CHUNK_HEADER.match(block, offset)) and (
        size := int(chunk_header[1], 16)
    ) < len(block):
        if size == 0:
            return b"".join(chunks)
        chunks.append(block[chunk_header.end() : chunk_header.end() + size])
        if not (line_end := _LINE_END.match(block, chunk_header.end() + size)):
            break
        offset = line_end.end()
    raise WarcFormatError("broken chunk framing")


def segments(
    fields: Mapping[str, str], block: bytes, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the record unchanged if its block fits ``segment_bytes``, otherwise a first segment and continuations."""
    if len(block) <= segment_bytes:
        yield dict(fields), block
        return
    yield {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{fields['WARC-Record-ID'][:-1]}#{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = len(block)
        yield continuation, block[start : start + segment_bytes]


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF
        + CRLF
    )


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in an uncompressed or gzipped archive. Field names are lowercased."""
    stream = io.BufferedReader(_ConcatenatedStream(chunks))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _read_fields(stream)
                yield fields, _read_block(
                    stream, parse_unsigned_int(fields.get("content-length"))
                )
            elif line.strip():
                raise WarcFormatError("bytes outside any record")
    except (EOFError, OSError, zlib.error) as error:
        raise WarcFormatError("broken compression") from error


def parse_unsigned_int(value: str | None) -> int | None:
    """Parse a field value as an unsigned integer, returning ``None`` if it is missing or invalid."""
    return int(value) if value and _NUMBER.fullmatch(value) else None


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _read_block(stream: BinaryIO, length: int | None) -> bytes:
    """Read a block in chunks, so a corrupt length cannot allocate more memory than the archive's data needs."""
    if length is None:
        raise WarcFormatError("record without a length")
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise WarcFormatError("record cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)
