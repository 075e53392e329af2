"""Serialize WARC records (ISO 28500) and recover them from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_HEAD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_HEADER_FIELD = re.compile(rb"([!-9;-~]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-record-id", "warc-date", "warc-type", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    """A validated record, with its byte range in the file (or that of its gzip member)."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """An unreadable byte range in a file, with the first validation check that failed."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(ValueError):
    """Raised when validation fails. The message is the name of the failed check."""


def format_digest(data: bytes) -> str:
    """Return the digest in the conventional WARC format: "sha1:" followed by the Base32 hash."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting headers set to None."""
    headers = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    return "\r\n".join(["WARC/1.1", *fields]).encode() + _HEAD_END + block + _HEAD_END


def gzip_member(data: bytes) -> bytes:
    """Compress data into a gzip member with no timestamp, so the output is deterministic."""
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW_BITS)
    return compressor.compress(data) + compressor.flush()


def split_block(record: Record) -> tuple[str | None, bytes]:
    """Split a record's block into its HTTP head (None for non-HTTP blocks) and its payload."""
    if not record.headers.get("content-type", "").startswith("application/http"):
        return None, record.block
    http_head, _, payload = record.block.partition(_HEAD_END)
    return http_head.decode("latin-1"), payload


def recover_records(data: bytes) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive.

    Length fields in corrupt data are unreliable, so after a failed check the scan for a gzip member
    or version line resumes at the next byte. The corrupt range extends until a candidate passes all
    checks.
    """
    return _scan(data, _MEMBER_OR_VERSION_LINE)


def _scan(data: bytes, marker: re.Pattern) -> Iterator[Record | CorruptRange]:
    position, last_valid_end, reason = 0, 0, None
    while candidate := marker.search(data, position):
        start = candidate.start()
        read_entries = _read_member if candidate[0] == _GZIP_MAGIC else _read_record
        try:
            entries, position = read_entries(data, start)
        except _CorruptRecordError as error:
            position, reason = start + 1, (
                str(error) if start == last_valid_end else reason
            )
            continue
        if start > last_valid_end:
            yield CorruptRange(last_valid_end, start, reason or "no_record_start")
        yield from entries
        last_valid_end, reason = position, None
    if last_valid_end < len(data):
        yield CorruptRange(last_valid_end, len(data), reason or "no_record_start")


def _read_member(
    data: bytes, start: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    """Decompress a gzip member and return its entries and end offset.

    Decompressed entries have no file offsets of their own, so they inherit the member's byte range.
    """
    decompressor, parts, end = zlib.decompressobj(_GZIP_WINDOW_BITS), [], start
    while not decompressor.eof:
        chunk = data[end : end + _INFLATE_CHUNK_BYTES]
        if not chunk:
            raise _CorruptRecordError("truncated_member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt_member") from error
        end += len(chunk) - len(decompressor.unused_data)
    entries = _scan(b"".join(parts), _VERSION_LINE)
    return (entry._replace(start=start, end=end) for entry in entries), end


def _read_record(data: bytes, start: int) -> tuple[list[Record], int]:
    headers, block_start = _read_headers(data, _VERSION_LINE.match(data, start).end())
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("bad_length")
    block_end = block_start + int(headers["content-length"])
    end = block_end + len(_HEAD_END)
    if data[block_end:end] != _HEAD_END:
        raise _CorruptRecordError(
            "truncated_record" if end > len(data) else "bad_length"
        )
    block = data[block_start:block_end]
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptRecordError("bad_digest")
    return [Record(start, end, headers, block)], end


def _read_headers(data: bytes, position: int) -> tuple[dict[str, str], int]:
    headers: dict[str, str] = {}
    while field := _HEADER_FIELD.match(data, position):
        name = field[1].decode().lower()
        value = _HEADER_FOLD.sub(" ", field[2].decode(errors="replace")).strip()
        # A truncated header runs into the next record's header, producing duplicate fields.
        if name in headers and name in _MANDATORY_FIELDS:
            raise _CorruptRecordError("bad_header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
        position = field.end()
    if (
        not data.startswith(b"\r\n", position)
        or not _MANDATORY_FIELDS <= headers.keys()
    ):
        raise _CorruptRecordError("bad_header")
    return headers, position + 2


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Return whether a block matches its digest. Digests with an unknown algorithm always pass."""
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return expected_digest.rstrip("=") in (digest.hex(), base32_digest)
