"""Write web pages to WARC archives and read them back, recovering records from corrupt files."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gistmill.llm.arrays import iter_chunk_slices
from gistmill.llm.file_sets import (
    commit_files,
    read_manifest,
    unique_file_name,
    create_file_set,
)
from gistmill.llm.warc_format import (
    CorruptRange,
    Record,
    encode_record,
    parse_digest,
    recover_records,
    format_sha1_digest,
)
from gistmill.operators.joins import lookup_join
from gistmill.sources.batches import flat_map
from gistmill.sources.tree import find_files
from gistmill.storage.location import Address, Location, resolve_location
from gistmill.storage.workspace import work_scope

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

# Standard WARC profile for a revisit record whose payload duplicates another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE)
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]|(?<=WARC)/(?=1\.[01]\Z)")

_ENTRY_SCHEMA = (
    "start long, end long, fault string, record_type string, record_id string, url string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


class DamagedArchiveError(Exception):
    """Raised in strict mode when an archive contains a corrupt byte range."""


def write_archives(
    pages: DataFrame,
    output: Address,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> Archives:
    """Write one record per row of `page_id`, `url` and `html` to archives in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    a response record, and the others become revisit records that reference it and omit the payload.
    Rows tied for the largest id are all responses, and a null id ranks lowest. Null `html` is
    treated as empty, a null `url` becomes `about:blank`, and other columns are ignored. Ids are
    stored in the `Page-ID` and `Refers-To-Page-ID` headers. Each record is a separate gzip member,
    or uncompressed if `gzip_level` is None.
    """
    output_dir = create_file_set(output)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    suffix = ".warc" if gzip_level is None else ".warc.gz"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        records = (
            encode_record(*_build_page_record(warc_date, **row), gzip_level)
            for row in rows
        )
        for first_record in records:
            file_name, n_bytes = unique_file_name(suffix), 0
            with (output_dir / file_name).create() as stream:
                for record in chain([first_record], records):
                    n_bytes += stream.write(record)
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch({"path": [file_name], "n_bytes": [n_bytes]})

    with work_scope():
        enriched_pages = _with_original_ids(pages, min_revisit_bytes)
        commit_files(
            enriched_pages.mapInArrow(write_partition, "path string, n_bytes long"),
            output_dir,
        )
    return Archives.written_to(pages.sparkSession, output_dir)


@dataclass(frozen=True)
class Archives:
    """WARC files, uncompressed or gzipped per record or per file. Each is streamed by one task.

    Attributes:
        files: one row per file, with its `path` relative to `root`.
    """

    root: Location
    files: DataFrame

    @classmethod
    def written_to(cls, spark: SparkSession, directory: Address) -> Archives:
        """Load the archives that `write_archives` committed to a directory."""
        return cls(
            resolve_location(directory),
            read_manifest(spark, resolve_location(directory)),
        )

    @classmethod
    def find(
        cls, spark: SparkSession, root: Address, pattern: str = "**/*.warc*"
    ) -> Archives:
        """Find archives under `root` that match `pattern`, including those from other tools."""
        listing = find_files(spark, root, pattern)
        return cls(listing.root, listing.spread())

    def entries(self, payloads: bool = True, strict: bool = False) -> DataFrame:
        """Return one row per valid record or corrupt range, with its `path`, `start` and `end`.

        A corrupt range is a run of bytes that failed gzip, syntax, length or digest validation. It
        is logged, and `fault` is its only other non-null column. With `strict`, it fails the job
        instead. I/O errors are not treated as corruption: they fail the task so Spark retries it.

        Records have `record_type`, `record_id`, `url`, `page_id` and `refers_to`, plus the length
        and hex SHA-1 of the payload. For revisit records, the length and digest describe the
        referenced payload. `payload` is null for revisits, and for all rows if `payloads` is False.
        """
        root = self.root

        def read_archive(path: str) -> Iterator[tuple]:
            with (root / path).open() as file:
                for entry in recover_records(file):
                    if isinstance(entry, Record):
                        yield _record_to_row(entry, payloads)
                    elif strict:
                        raise DamagedArchiveError(f"{root / path}: {entry}")
                    else:
                        yield _gap_to_row(root / path, entry)

        return flat_map(
            self.files.select("path"), read_archive, ["path"], _ENTRY_SCHEMA
        )

    def records(self, payloads: bool = True, strict: bool = False) -> DataFrame:
        """Return only the valid records from `entries`."""
        return (
            self.entries(payloads, strict).filter(F.col("fault").isNull()).drop("fault")
        )

    def gaps(self) -> DataFrame:
        """Return the quarantine log: `path`, `start`, `end` and `fault` for each corrupt range."""
        entries = self.entries(payloads=False)
        return entries.filter(F.col("fault").isNotNull()).select(
            "path", "start", "end", "fault"
        )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the id of the canonical page, to pages with a duplicate payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    normalized = pages.select(F.col("page_id").cast("long"), "url", payload)
    # SHA-1 is unsafe as a deduplication key because colliding files exist on the web.
    hashed = normalized.withColumn("sha256", F.unhex(F.sha2("payload", 256)))
    groups = hashed.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha256")
    group_stats = groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("n_pages")
    )
    originals = group_stats.filter(F.col("n_pages") > 1).drop("n_pages")
    return lookup_join(hashed, originals, "sha256", "page_id", "left")


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha256: bytes,
    original: int | None,
) -> tuple[dict, bytes]:
    def make_record_id(target_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_id}:{sha256.hex()}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda m: quote(m[0], ""), url or "about:blank"
        ),
        "WARC-Payload-Digest": format_sha1_digest(hashlib.sha1(payload).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if original in (None, page_id):
        return fields, _HTTP_HEAD % len(payload) + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return fields | revisit_fields, _HTTP_HEAD % len(payload)


def _record_to_row(record: Record, include_payload: bool) -> tuple:
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        algorithm, digest = parse_digest(fields.get("warc-payload-digest", ""))
        sha1 = digest.hex() if algorithm == "sha1" and digest else None
        payload_values = int(length_match[1]) if length_match else None, sha1, None
    else:
        payload_values = (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            payload if include_payload else None,
        )
    metadata = (
        fields["warc-type"],
        fields["warc-record-id"],
        fields.get("warc-target-uri"),
    )
    page_ids = (
        _try_parse_int(fields.get(name, ""))
        for name in ("page-id", "refers-to-page-id")
    )
    return record.start, record.end, None, *metadata, *page_ids, *payload_values


def _gap_to_row(file: Location, gap: CorruptRange) -> tuple:
    log.warning(
        "Quarantined bytes %d to %d of %s: %s", gap.start, gap.end, file, gap.fault
    )
    return gap.start, gap.end, gap.fault, *[None] * 8


def _try_parse_int(text: str) -> int | None:
    is_int64 = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None
