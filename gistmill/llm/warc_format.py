"""Encode and parse WARC records (ISO 28500), and recover valid records from corrupt files."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from copy import deepcopy
from dataclasses import dataclass

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20
MAX_RECORD_BYTES = 1 << 30

_GZIP = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_BYTES = 10
_READ_CHUNK_BYTES = 16 << 10
_WINDOW_BYTES = 4 << 20
_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_SUPPORTED_DIGESTS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A valid record spanning byte offsets `start` to `end`. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A corrupt byte range from `start` to `end`. `fault` names the first failed check."""

    start: int
    end: int
    fault: str


class _ParseError(Exception):
    pass


def encode_record(
    fields: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record with its length and digest, as a gzip member unless `level` is None."""
    digest_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest())
    }
    fields = {**fields, **digest_fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {v}" for name, v in fields.items() if v is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return record if level is None else zlib.compress(record, level, _GZIP)


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def parse_digest(field_value: str) -> tuple[str, bytes]:
    """Parse a hex or base32 digest field into (algorithm, digest); the digest is empty if invalid."""
    algorithm, _, value = field_value.lower().partition(":")
    try:
        is_hex = (
            len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value
        )
        padded = value + "=" * (-len(value) % 8)
        return algorithm, (
            bytes.fromhex(value) if is_hex else base64.b32decode(padded, True)
        )
    except ValueError:
        return algorithm, b""


def recover_records(file: pa.NativeFile) -> Iterator[Record | CorruptRange]:
    """Yield a file's valid records and corrupt ranges, which together cover every byte.

    Records may be uncompressed or in gzip members. After a failed check, the scan resynchronizes
    at the next gzip header or version line that starts a valid record. Each member is scanned the
    same way while it is decompressed. Its records share the member's `start` and `end`, and any
    failures within it are reported as a single corrupt range after those records.
    """
    gap = None
    for entry in _scan(_Window(file)):
        if isinstance(entry, CorruptRange):
            gap = CorruptRange(gap.start, entry.end, gap.fault) if gap else entry
            continue
        if gap:
            yield gap
        yield entry
        gap = None
    if gap:
        yield gap


class _Inflater:
    """A gzip member cursor: `at` is the file offset and `offset` is the decompressed offset."""

    def __init__(self, start: int) -> None:
        self.at, self.offset, self.fault = start, 0, None
        self._state = zlib.decompressobj(_GZIP)
        self._step = _READ_CHUNK_BYTES

    def pieces(self, source: "_Window", until: float = math.inf) -> Iterator[bytes]:
        """Yield decompressed chunks up to offset `until`, the end of the member or a `fault`."""
        while self.offset < until and not self._state.eof and not self.fault:
            compressed = source.read(self.at, self._step)
            state = self._state.copy()
            try:
                chunk = state.decompress(
                    compressed, min(until - self.offset, _WINDOW_BYTES)
                )
            except zlib.error:
                # A failed call returns no output, so use smaller reads to get up to the corruption.
                self._step //= 2
                self.fault = None if self._step else "bad_member"
                continue
            if not (compressed or chunk or state.eof):
                self.fault = "cut_member"
            self.at += len(compressed) - len(state.unused_data or state.unconsumed_tail)
            self._state, self.offset = state, self.offset + len(chunk)
            yield chunk

    def skip(self, source: "_Window", until: float = math.inf) -> None:
        for _ in self.pieces(source, until):
            pass


class _GzipMemberReader:
    """A file-like view of a gzip member that caches its head and decompresses the rest on demand.

    Attributes:
        needed_from: the lowest offset that the caller may still read.
    """

    def __init__(self, source: "_Window", start: int) -> None:
        probe = _Inflater(start)
        self._head = b"".join(probe.pieces(source, _WINDOW_BYTES))
        probe.skip(source)
        self.end = probe.at
        self.fault = probe.fault
        self.needed_from = 0
        self._source = source
        self._size = probe.offset
        self._behind = _Inflater(start)

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, start: int) -> bytes:
        if start + n_bytes <= len(self._head):
            return self._head[start : start + n_bytes]
        self._behind.skip(self._source, self.needed_from)
        inflater = deepcopy(self._behind)
        inflater.skip(self._source, start)
        return b"".join(inflater.pieces(self._source, start + n_bytes))


class _Window:
    """A random-access file reader with a single read-ahead buffer."""

    def __init__(self, file: pa.NativeFile | _GzipMemberReader) -> None:
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, start: int, n_bytes: int) -> bytes:
        end = min(start + n_bytes, self.size)
        if start < end and not self._start <= start <= end <= self._start + len(
            self._buffer
        ):
            read_size = min(max(n_bytes, _WINDOW_BYTES), self.size - start)
            self._start, self._buffer = start, self._file.read_at(read_size, start)
        return (
            self._buffer[start - self._start : end - self._start]
            if start < end
            else b""
        )


def _find_next_start(
    source: _Window, offset: int, pattern: re.Pattern = _RECORD_START
) -> int:
    for start in range(offset, source.size, _READ_CHUNK_BYTES):
        if match := pattern.search(
            source.read(start, _READ_CHUNK_BYTES + _START_BYTES)
        ):
            return start + match.start()
    return source.size


def _scan(source: _Window) -> Iterator[Record | CorruptRange]:
    offset = 0
    while offset < source.size:
        try:
            is_member = source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            entries = (
                _scan_member(source, offset)
                if is_member
                else [_read_record(source, offset)]
            )
        except _ParseError as exc:
            entries = [
                CorruptRange(offset, _find_next_start(source, offset + 1), str(exc))
            ]
        for entry in entries:
            yield entry
            offset = entry.end


def _scan_member(source: _Window, start: int) -> Iterator[Record | CorruptRange]:
    member = _GzipMemberReader(source, start)
    inflated, fault = _Window(member), member.fault
    offset = last_valid_end = 0
    while offset < inflated.size:
        member.needed_from = offset
        try:
            record = _read_record(inflated, offset)
        except _ParseError as exc:
            offset, fault = _find_next_start(
                inflated, offset + 1, _VERSION_LINE
            ), fault or str(exc)
            continue
        # In a single-record member, the gzip checksum also validates the record.
        if member.fault and _is_only_record(record, inflated):
            break
        offset = record.end
        # Any byte of a corrupt member may be wrong, so its records must have their own digests.
        if member.fault != "bad_member" or _has_supported_digest(record):
            yield Record(start, member.end, record.fields, record.block)
            last_valid_end = offset

    if not last_valid_end:
        yield CorruptRange(
            start, _find_next_start(source, start + 1), fault or "no_version_line"
        )
    elif member.fault:
        # Decompression may have overrun into the next member, so search from the last valid record.
        inflater = _Inflater(start)
        inflater.skip(source, last_valid_end)
        yield CorruptRange(
            start, _find_next_start(source, inflater.at - _START_BYTES), fault
        )
    elif fault:
        yield CorruptRange(start, member.end, fault)


def _is_only_record(record: Record, source: _Window) -> bool:
    """Return True if there is no other record, not even the first byte of a version line."""
    if record.start > 0 or source.read(record.end, 1) == b"W":
        return False
    return _find_next_start(source, record.end, _VERSION_LINE) == source.size


def _has_supported_digest(record: Record) -> bool:
    return (
        parse_digest(record.fields.get("warc-block-digest", ""))[0]
        in _SUPPORTED_DIGESTS
    )


def _read_record(source: _Window, start: int) -> Record:
    if not _VERSION_LINE.match(source.read(start, _START_BYTES)):
        raise _ParseError("no_version_line")
    for n_bytes in (_READ_CHUNK_BYTES, MAX_HEADER_BYTES):
        header, terminator, _ = source.read(start, n_bytes).partition(_BLANK_LINE)
        if terminator:
            break
    else:
        raise _ParseError("bad_header")
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    block_start = start + len(header) + len(_BLANK_LINE)
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _ParseError("bad_length")
    if length > MAX_RECORD_BYTES:
        raise _ParseError("oversized")
    block = source.read(block_start, length)
    algorithm, digest = parse_digest(fields.get("warc-block-digest", ""))
    if (
        algorithm in _SUPPORTED_DIGESTS
        and hashlib.new(algorithm, block).digest() != digest
    ):
        raise _ParseError("bad_digest")
    return Record(start, block_start + length + len(_BLANK_LINE), fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    # A truncated header runs into the next record's version line.
    if (
        _VERSION_LINE.search(header, 1)
        or not all(colon for _, colon, _ in lines)
        or not all(name in fields for name in _REQUIRED_FIELDS)
        or not re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _ParseError("bad_header")
    return fields
