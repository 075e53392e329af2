"""Test WARC reading, writing and recovery. All pages and record corruption are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bidloom.llm.queries import archive_round_trip
from bidloom.llm.warc import (
    get_quarantined_gaps,
    read_archives,
    get_valid_records,
    write_archives,
)
from bidloom.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    gzip_member,
    recover_records,
)
from tests.llm.corpora import random_text

PAGE_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
BLOCKS = [random_text(seed, 30).encode() for seed in range(5)]
RECORDS = [format_record(HEADERS, block) for block in BLOCKS]
GZIP_MEMBERS = [gzip_member(record) for record in RECORDS]
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é x\r\nWARC-Type: evil", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (None, "http://d.example/", "<p>without an id</p>"),
    (4, "http://e.example/", None),
    (5, "http://f.example/", ""),
    (6, "http://g.example/", "\0\r\n\r\n漢" + RECORDS[0].decode()),
]


def parse_record_blocks(data):
    entries = list(recover_records(data))
    assert [entry.start for entry in entries] + [len(data)] == [0] + [
        entry.end for entry in entries
    ]
    return [entry.block for entry in entries if isinstance(entry, Record)]


@pytest.mark.parametrize(
    "parts", [RECORDS, GZIP_MEMBERS, [*RECORDS[:2], *GZIP_MEMBERS[2:]]]
)
@given(
    victim=st.integers(0, 4),
    at=st.integers(0, 200),
    cut=st.integers(0, 600),
    junk=st.binary(max_size=9),
)
@settings(max_examples=200, deadline=None)
def test_corrupt_record_does_not_affect_other_records(parts, victim, at, cut, junk):
    corrupted = parts[victim][:at] + junk + parts[victim][at + cut :]
    recovered = parse_record_blocks(
        b"".join([*parts[:victim], corrupted, *parts[victim + 1 :]])
    )
    assert recovered in (BLOCKS, BLOCKS[:victim] + BLOCKS[victim + 1 :])


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"stray bytes", "no_record_start"),
        (RECORDS[1][:60], "bad_header"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"), "bad_length"),
        (RECORDS[1][:-20], "bad_length"),
        (RECORDS[1][:-9] + b"XXXXX\r\n\r\n", "bad_digest"),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "corrupt_member"),
    ],
)
def test_corrupt_range_reports_exact_offsets_and_reason(damaged, reason):
    parts = [GZIP_MEMBERS[0], damaged, RECORDS[2]]
    start, end, _ = accumulate(map(len, parts))
    first, corrupt_range, last = recover_records(b"".join(parts))
    assert (first.block, corrupt_range, last.block) == (
        BLOCKS[0],
        CorruptRange(start, end, reason),
        BLOCKS[2],
    )


def test_handles_truncated_empty_and_single_member_gzip_files():
    assert [entry.reason for entry in recover_records(GZIP_MEMBERS[0][:-3])] == [
        "truncated_member"
    ]
    assert [entry.reason for entry in recover_records(RECORDS[0][:-9])] == [
        "truncated_record"
    ]
    assert [
        entry.block for entry in recover_records(gzip.compress(b"".join(RECORDS)))
    ] == BLOCKS
    assert parse_record_blocks(b"") == []


def test_record_embedded_in_valid_payload_is_not_parsed():
    assert parse_record_blocks(
        format_record(HEADERS, RECORDS[0] + GZIP_MEMBERS[1])
    ) == [RECORDS[0] + GZIP_MEMBERS[1]]


def test_reader_reports_corrupt_ranges_by_file(spark, tmp_path):
    (tmp_path / "hurt.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:50] + GZIP_MEMBERS[2]
    )
    (tmp_path / "plain.warc").write_bytes(RECORDS[3])
    (tmp_path / "empty.warc").touch()
    entries_df = read_archives(spark, str(tmp_path))
    assert {bytes(row.payload) for row in get_valid_records(entries_df).collect()} == {
        BLOCKS[0],
        *BLOCKS[2:4],
    }
    (corrupt_range,) = get_quarantined_gaps(entries_df).collect()
    assert corrupt_range.path.endswith("hurt.warc.gz")
    assert (corrupt_range.start, corrupt_range.end) == (
        len(GZIP_MEMBERS[0]),
        len(GZIP_MEMBERS[0]) + 50,
    )


def test_written_archives_are_gzipped_and_round_trip_all_payloads(
    spark, frame, tmp_path
):
    pages = [*PAGES, (8, "http://huge.example/", "x" * (1 << 24))]
    conflicting_columns = dict.fromkeys(["payload", "digest", "salt", "page"], F.lit(0))
    output_dir = tmp_path / "archives"
    write_archives(
        frame(PAGE_SCHEMA, pages).withColumns(conflicting_columns),
        str(output_dir),
        1,
        records_per_file=4,
    )
    assert (
        sum(
            len(parse_record_blocks(gzip.decompress(f.read_bytes())))
            for f in output_dir.glob("*.warc.gz")
        )
        == 10
    )

    records = read_archives(spark, str(output_dir)).collect()
    records_by_id = {row.headers["warc-record-id"]: row for row in records}
    restored = [
        (
            row.headers.get("page-id"),
            records_by_id.get(row.headers.get("warc-refers-to"), row).payload.decode(),
        )
        for row in records
    ]
    assert Counter(restored) == Counter(
        (page_id and str(page_id), html or "") for page_id, _, html in pages
    )
    assert Counter(row.headers["warc-type"] for row in records) == {
        "response": 6,
        "revisit": 4,
    }


@pytest.mark.parametrize("pages", [PAGES, []])
def test_report_identifies_response_record_for_each_payload(
    spark, frame, tmp_path, pages
):
    frame(PAGE_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id for other_id, _, text in pages if (text or "").encode() == payload
        ]
        response_id = max(matching_ids, key=lambda other_id: other_id or 0)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert Counter(
        map(tuple, archive_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected)
