"""Serialize WARC records and recover the valid records from a corrupt file."""

import base64
import hashlib
import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

from tallyhouse.llm.gzip_member import CORRUPT, GzipMember

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"

REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
_CHUNK_SIZE = 16 * 1024


class Record(NamedTuple):
    """A valid record, with lowercase field names and its byte range (or that of its gzip member).

    The payload is the ``block``, excluding the HTTP header if the block is an HTTP message.
    """

    start: int
    end: int
    fields: dict[str, str]
    block: bytes | None
    payload_bytes: int
    payload_digest: str

    @property
    def payload(self) -> bytes | None:
        """The payload, or ``None`` if the block was not loaded."""
        return self.block and self.block[len(self.block) - self.payload_bytes :]


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    fault: str


class _CorruptRecordError(ValueError):
    """Raised when a record fails validation."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding its digest and length and omitting null fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return b"".join(
        [VERSION_LINES[-1], "\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def recover_records(
    file: BinaryIO,
    blocks: bool = True,
    first_byte: int = 0,
    last_byte: float = math.inf,
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges that together cover a seekable file.

    Records may be uncompressed or in gzip members. After a validation error, the scan for the next
    member or version line resumes at the next byte, since the corrupt record's length can't be
    trusted. The same scan runs inside a member. Records recovered from a corrupt member have empty
    byte ranges, because all of the member's bytes belong to the corrupt range that follows.

    Validation is streaming, so records and members may be of any size. A block is loaded into
    memory only if its record is valid and ``blocks`` is true.

    A split from ``first_byte`` to ``last_byte`` yields the records that start in it, each with the
    entire corrupt range after it. Bytes before its first record belong to an earlier split.
    """
    size = file.seek(0, io.SEEK_END)
    position = first_byte
    gap = None
    is_synced = first_byte == 0
    while position is not None and position < size:
        try:
            entries, end, error = _read_entries_at(file, position, size, blocks)
        except _CorruptRecordError as exc:
            error = str(exc)
        else:
            if gap:
                yield gap._replace(end=position)
            if position > last_byte:
                return
            yield from entries
            position, gap, is_synced = end, None, True
        if error:
            if is_synced:
                gap = gap or CorruptRange(position, size, error)
            position = _find_next_record_start(
                file, position + 1, size if is_synced else min(size, last_byte + 1)
            )
    if gap:
        yield gap


def _read_entries_at(
    file: BinaryIO, position: int, size: int, blocks: bool
) -> tuple[Iterable[Record | CorruptRange], int, str | None]:
    """Return the entries at ``position`` (at least one record), their end offset and any error."""
    file.seek(position)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        record = _read_record(file, position, size, blocks)
        return [record], record.end, None

    member, buffered = GzipMember(file, position), []
    entries = _read_member_entries(member, blocks)
    for entry in entries:
        buffered.append(entry)
        if isinstance(entry, Record):
            file_entries = (
                item._replace(start=position, end=member.end)
                for item in chain(buffered, entries)
            )
            return file_entries, member.end, member.fault
    raise _CorruptRecordError(
        member.fault or (buffered[0].fault if buffered else "no version line")
    )


def _read_member_entries(
    member: GzipMember, blocks: bool
) -> Iterator[Record | CorruptRange]:
    """Yield a gzip member's records and, if the member itself is valid, its corrupt ranges."""

    def get_corrupt_ranges(end: int) -> list[CorruptRange]:
        should_report = error and not member.fault
        return (
            [
                CorruptRange(
                    valid_end, end, f"{error} in unpacked bytes {valid_end} to {end}"
                )
            ]
            if should_report
            else []
        )

    stream, position, valid_end, error = io.BufferedReader(member), 0, 0, None
    while position is not None and position < member.size:
        try:
            record = _read_record(stream, position, member.size, blocks)
        except _CorruptRecordError as exc:
            error, position = error or str(exc), _find_next_record_start(
                stream, position + 1, member.size
            )
            continue
        yield from get_corrupt_ranges(position)
        # Without a valid member checksum, a record needs its own digest. The last record is not
        # trusted: it is the most likely to be corrupt, and its digest does not cover its header.
        is_verified = _parse_declared_digest(record.fields) and record.end < member.size
        if is_verified or member.fault != CORRUPT:
            yield record
        position, valid_end, error = record.end, record.end, None
    yield from get_corrupt_ranges(member.size)


def _read_record(file: BinaryIO, start: int, size: int, blocks: bool) -> Record:
    file.seek(start)
    fields = _read_header(file)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong length")
    block_start = file.tell()
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > size:
        raise _CorruptRecordError("wrong length")

    algorithm, declared_digest = _parse_declared_digest(fields) or ("md5", None)
    block_hash = hashlib.new(algorithm)
    payload_hash = hashlib.sha1()
    payload_bytes = 0
    http_header = (
        b"" if fields.get("content-type", "").startswith("application/http") else None
    )
    for offset in range(0, length, _CHUNK_SIZE):
        chunk = file.read(min(_CHUNK_SIZE, length - offset))
        block_hash.update(chunk)
        if http_header is not None:
            http_header, separator, chunk = (
                http_header[-len(BLANK_LINE) :] + chunk
            ).partition(BLANK_LINE)
            http_header = None if separator else http_header
        payload_hash.update(chunk)
        payload_bytes += len(chunk)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    base32_digest = base64.b32encode(block_hash.digest()).decode().lower().rstrip("=")
    if declared_digest not in (None, block_hash.hexdigest(), base32_digest):
        raise _CorruptRecordError("wrong digest")

    if blocks:
        file.seek(block_start)
    block = file.read(length) if blocks else None
    digest = base64.b32encode(payload_hash.digest())
    return Record(start, end, fields, block, payload_bytes, digest.decode())


def _parse_declared_digest(fields: Mapping[str, str]) -> tuple[str, str] | None:
    algorithm, _, value = fields.get("warc-block-digest", "").lower().partition(":")
    return (algorithm, value.rstrip("=")) if algorithm in DIGEST_ALGORITHMS else None


def _read_header_line(file: BinaryIO) -> bytes:
    """Read a line of any length, stopping early so a run of NUL bytes can't exhaust memory."""
    chunks = [file.readline(_CHUNK_SIZE)]
    while (
        len(chunks[-1]) == _CHUNK_SIZE
        and not chunks[-1].endswith(b"\n")
        and 0 not in chunks[-1]
    ):
        chunks.append(file.readline(_CHUNK_SIZE))
    return b"".join(chunks)


def _read_header(file: BinaryIO) -> dict[str, str]:
    if file.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        raise _CorruptRecordError("no version line")
    fields, name = {}, None
    while (line := _read_header_line(file)) != b"\r\n":
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".strip()
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, repeating required fields.
        is_duplicate = name in REQUIRED_FIELDS and name in fields
        if is_duplicate or not colon or not text.endswith("\r\n"):
            raise _CorruptRecordError("broken header")
        fields[name] = value.strip()
    if not REQUIRED_FIELDS <= fields.keys():
        raise _CorruptRecordError("missing field")
    return fields


def _find_next_record_start(file: BinaryIO, position: int, end: int) -> int | None:
    for start in range(position, end, _CHUNK_SIZE):
        file.seek(start)
        match = _RECORD_START_PATTERN.search(
            file.read(_CHUNK_SIZE + len(VERSION_LINES[0]))
        )
        if match and start + match.start() < end:
            return start + match.start()
    return None
