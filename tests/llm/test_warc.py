"""Tests for WARC writing and record recovery. All archive corruption is synthetic."""

import gzip
import hashlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gistmill.llm import warc_format
from gistmill.llm.queries import warc_round_trip
from gistmill.llm.sql import ARCHIVE_RECORDS_SQL
from gistmill.llm.warc import Archives, write_archives
from gistmill.llm.warc_format import (
    CorruptRange,
    Record,
    encode_record,
    recover_records,
)
from tests.llm.corpora import generate_prose
from tests.support import assert_rows, configured

BLOCKS = [generate_prose(n, 20).encode() for n in range(5)]
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}


def scan(content):
    return list(recover_records(pa.BufferReader(content)))


def scan_blocks_and_errors(content):
    return [
        entry.block if isinstance(entry, Record) else entry.fault
        for entry in scan(content)
    ]


def make_single_member_gzip(blocks, level=6, damage=lambda content: content):
    return gzip.compress(
        damage(b"".join(encode_record(WARC_HEADERS, b, None) for b in blocks)), level
    )


def create_pages_df(spark, payloads):
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(payloads)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip_matches_sql(spark, corpus):
    assert_rows(
        corpus.run(spark, warc_round_trip),
        corpus.sql(ARCHIVE_RECORDS_SQL),
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint",
    )


@settings(max_examples=500)
@given(
    st.sampled_from([None, 6]),
    st.integers(0, 2000),
    st.integers(0, 400),
    st.binary(max_size=9),
)
def test_recovers_all_intact_records(level, start, n_deleted, inserted_bytes):
    records = [encode_record(WARC_HEADERS, block, level) for block in BLOCKS]
    archive = b"".join(records)
    offsets = [0, *accumulate(map(len, records))]
    end = start + n_deleted
    corrupted = archive[:start] + inserted_bytes + archive[end:]
    entries = scan(corrupted)
    assert [0, *(entry.end for entry in entries)] == [
        *(e.start for e in entries),
        len(corrupted),
    ]
    intact_blocks = {
        block
        for block, lo, hi in zip(BLOCKS, offsets, offsets[1:])
        if hi <= start or lo >= end
    }
    assert (
        intact_blocks
        <= {entry.block for entry in entries if isinstance(entry, Record)}
        <= set(BLOCKS)
    )


@pytest.mark.parametrize(
    "fault, level, damage",
    [
        ("no_version_line", None, lambda record: record[1:]),
        (
            "bad_header",
            None,
            lambda record: record.replace(b"WARC-Date:", b"WARC-Date"),
        ),
        ("bad_header", None, lambda record: record[:40]),
        (
            "bad_length",
            None,
            lambda record: record.replace(b"Length: ", b"Length: 99999999999"),
        ),
        ("bad_digest", None, lambda record: record.replace(b" the ", b" thy ")),
        ("bad_member", 6, lambda record: record[:-8] + bytes(8)),
    ],
)
def test_corrupt_range_reports_failed_check(fault, level, damage):
    first, second, third = (
        encode_record(WARC_HEADERS, block, level) for block in BLOCKS[:3]
    )
    _, corrupt_range, last = scan(first + damage(second) + third)
    assert (corrupt_range, last.block) == (
        CorruptRange(len(first), len(first + damage(second)), fault),
        BLOCKS[2],
    )


def test_parses_format_variations_from_other_writers():
    digest = hashlib.md5(b"hi").hexdigest().encode()
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: today\r\n"
        b"Note: one\r\n\ttwo\r\nWARC-Block-Digest: md5:%b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    ) % digest
    entries = scan(gzip.compress(record * 2) + record)
    assert [(entry.fields["note"], entry.block) for entry in entries] == [
        ("one two", b"hi")
    ] * 3


def test_size_limit_applies_per_record_in_stream(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1 << 20)
    blocks = [block * 2000 for block in BLOCKS] * 5
    assert scan_blocks_and_errors(make_single_member_gzip(blocks * 2)) == blocks * 2
    assert scan_blocks_and_errors(
        make_single_member_gzip([*blocks, bytes(5 << 20), *blocks])
    ) == [*blocks * 2, "oversized"]


@pytest.mark.parametrize("lost", BLOCKS[::2])
def test_corrupt_record_does_not_affect_rest_of_stream(lost):
    stream = make_single_member_gzip(
        BLOCKS, damage=lambda content: content.replace(lost, lost[::-1])
    )
    assert scan_blocks_and_errors(stream) == [
        *(block for block in BLOCKS if block != lost),
        "bad_digest",
    ]


@pytest.mark.parametrize("level", [0, 6])
def test_corrupt_stream_yields_each_intact_record_once(level):
    stream = make_single_member_gzip(BLOCKS, level)
    next_record = encode_record(WARC_HEADERS, b"next", 6)
    assert scan_blocks_and_errors(stream[:-40]) == [*BLOCKS[:4], "cut_member"]
    assert scan_blocks_and_errors(stream[:-8] + bytes(8) + next_record) == [
        *BLOCKS,
        "bad_member",
        b"next",
    ]
    *recovered_blocks, _, last = scan_blocks_and_errors(stream[:-40] + next_record)
    assert (recovered_blocks, last) == (BLOCKS[:4], b"next")


def test_truncation_in_second_version_line_preserves_first_record():
    stream = make_single_member_gzip(BLOCKS[:2], 0)
    assert scan_blocks_and_errors(stream[: stream.rindex(b"WARC/1.1") + 3]) == [
        BLOCKS[0],
        "cut_member",
    ]


def test_corrupt_ranges_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    texts = [generate_prose(n) for n in range(9)]
    archives = write_archives(create_pages_df(spark, texts).coalesce(1), tmp_path)
    target_record = archives.records().filter("page_id = 4").first()
    with open(tmp_path / target_record.path, "r+b") as file:
        file.seek(target_record.start + 50)
        file.write(bytes(20))

    corrupted_archives = Archives.find(spark, tmp_path)
    expected = [(n, text.encode()) for n, text in enumerate(texts) if n != 4]
    assert_rows(corrupted_archives.records().select("page_id", "payload"), expected)
    assert_rows(
        corrupted_archives.gaps(),
        [(target_record.path, target_record.start, target_record.end, "bad_member")],
    )
    with pytest.raises(Exception, match="DamagedArchiveError"):
        corrupted_archives.records(strict=True).collect()


def test_skewed_payload_is_deduplicated_without_broadcast(spark, tmp_path):
    salting_conf = {
        "spark.gistmill.broadcastBytes": 0,
        "spark.gistmill.rowsPerSalt": 10,
    }
    with configured(spark, salting_conf):
        archives = write_archives(
            create_pages_df(spark, [generate_prose(0, 300)] * 50),
            tmp_path,
            archive_bytes=2000,
        )
    *revisits, response = archives.records().orderBy("page_id").collect()
    assert (response.page_id, response.payload) == (49, generate_prose(0, 300).encode())
    assert [(row.refers_to, row.payload) for row in revisits] == [(49, None)] * 49
    assert len({row.path for row in revisits}) > 8
