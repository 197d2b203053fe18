"""Tests for WARC I/O and record recovery. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import gzip_member
from tallyhouse.llm.queries import page_archive
from tallyhouse.llm.warc import resolve_archived_pages, read_archive, write_archive
from tallyhouse.llm.warc_format import (
    GZIP_MAGIC,
    CorruptRange,
    Record,
    format_record,
    recover_records,
    format_sha1_digest,
)
from tests.llm.corpus import prose, read_sample_rows, frame_with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BLOCKS = [prose(n, 30).encode() for n in range(4)]


def record(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2024-01-01",
    }
    return format_record(headers, block)


def recover_blocks(data):
    entries = list(recover_records(io.BytesIO(data)))
    byte_ranges = sorted({entry[:2] for entry in entries})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    return [entry.block if isinstance(entry, Record) else entry for entry in entries]


def expected_pages(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = (
            min(matching_ids, default=None) if len(payload) >= min_bytes else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


@settings(max_examples=300, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 3),
    st.integers(0, 150),
    st.integers(1, 400),
    st.binary(),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, offset, num_deleted, garbage
):
    parts = [
        gzip.compress(record(block)) if compressed else record(block)
        for block in BLOCKS
    ]
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + garbage
        + parts[corrupt_index][offset + num_deleted :]
    )
    recovered = [
        entry
        for entry in recover_blocks(b"".join(parts))
        if not isinstance(entry, CorruptRange)
    ]
    assert recovered in (BLOCKS, BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :])


@pytest.mark.parametrize(
    "fault, damaged",
    {
        "wrong digest": record(b"text").replace(b"text", b"next"),
        "wrong length": record(b"text").replace(b"Length: 4", b"Length: 90"),
        "missing field": record(b"text").replace(b"WARC-Date", b"Other"),
        "broken header": record(b"text")[:50],
        "corrupt member": gzip.compress(record(b"text"))[:-8] + bytes(8),
        "no version line": bytes(16_380) + GZIP_MAGIC + b"WARC/1.0\r\n" + bytes(16_381),
    }.items(),
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_reports_exact_corrupt_range(fault, damaged):
    before = gzip.compress(record(b"a"))
    after = record(b"z")
    corrupt_range = CorruptRange(len(before), len(before) + len(damaged), fault)
    assert recover_blocks(before + damaged + after) == [b"a", corrupt_range, b"z"]


@pytest.mark.parametrize("window", [500, 10**6])
def test_recovers_records_within_single_gzip_stream(monkeypatch, window):
    monkeypatch.setattr(gzip_member, "WINDOW_BYTES", window)
    blocks = [prose(n, 900).encode() for n in range(100)]
    parts = list(map(record, blocks))
    intact = gzip.compress(b"".join(parts))
    assert recover_blocks(intact[:-20]) == [
        *blocks[:99],
        CorruptRange(0, len(intact) - 20, "cut-off member"),
    ]
    assert recover_blocks(intact[:-8] + bytes(8)) == [
        *blocks[:99],
        CorruptRange(0, len(intact), "corrupt member"),
    ]

    parts[40] = parts[40].replace(blocks[40], blocks[40].upper())
    stream = gzip.compress(b"".join(parts))
    corrupt_offsets = [sum(map(len, parts[:n])) for n in (40, 41)]
    corrupt_range = CorruptRange(
        0,
        len(stream),
        "wrong digest in unpacked bytes {} to {}".format(*corrupt_offsets),
    )
    assert recover_blocks(stream + record(b"z")) == [
        *blocks[:40],
        corrupt_range,
        *blocks[41:],
        b"z",
    ]


def test_reads_large_records_without_buffering_unrequested_blocks():
    payload = b"long " * 30_000_000
    file = io.BytesIO(gzip.compress(record(payload), 1))
    tracemalloc.start()
    [recovered] = recover_records(file, blocks=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert recovered.payload_bytes == len(payload)
    assert f"sha1:{recovered.payload_digest}" == format_sha1_digest(payload)
    assert peak_bytes < len(payload) / 5
    large_header_record = record(b"a").replace(
        b"\r\n", b"\r\nNote: " + b"x" * 20_000_000 + b"\r\n", 1
    )
    assert recover_blocks(large_header_record) == [b"a"]


def test_valid_format_variants_have_no_corrupt_ranges():
    nested = record(b"inner") + gzip.compress(record(b"inner"))
    folded_header_record = record(b"").replace(
        b"WARC/1.1\r\n", b"WARC/1.0\r\nNote: one\r\n two\r\n"
    )
    multi_record_member = gzip.compress(record(b"a") + record(b"b"))
    assert recover_blocks(
        record(nested) + folded_header_record + multi_record_member
    ) == [nested, b"", b"a", b"b"]
    assert recover_blocks(b"") == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.booleans(), st.sampled_from([0, 0, 7, 90]))),
    st.integers(1, 900),
)
def test_split_reads_match_sequential_read(record_specs, split_bytes):
    parts = (
        gzip.compress(record(BLOCKS[0])) if compressed else record(BLOCKS[1])
        for compressed, _ in record_specs
    )
    data = b"".join(
        part[:30] + part[30 + num_deleted :]
        for part, (_, num_deleted) in zip(parts, record_specs)
    )
    file = io.BytesIO(data)
    offsets = range(0, len(data), split_bytes)
    entries = [
        entry
        for offset in offsets
        for entry in recover_records(file, True, offset, offset + split_bytes - 1)
    ]
    assert entries == list(recover_records(file))


def test_split_reads_do_not_parse_payloads_as_records(spark, tmp_path):
    members = b"".join(gzip.compress(record(block)) for block in BLOCKS)
    (tmp_path / "damaged.warc.gz").write_bytes(
        bytes(500) + members[:-9] + bytes(700) + members
    )
    (tmp_path / "nested.warc").write_bytes(record(members) + record(b"after"))
    (tmp_path / "empty.warc").touch()
    unsplit, split = (
        read_archive(spark, str(tmp_path), split_bytes=n) for n in (10**6, 300)
    )
    # The truncated gzip member is missing its checksum but still contains a complete record.
    assert (unsplit.records.count(), unsplit.gaps.count()) == (10, 2)
    assert_rows_equal(split.records, collect_rows(unsplit.records))
    assert_rows_equal(split.gaps, collect_rows(unsplit.gaps))


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, at_scale, min_bytes):
    rows = [
        (9, "http://a.example/é b\r\nWARC-Type: x", "🙂\r\n\r\nWARC/1.1\r\n\x00"),
        (4, None, None),
        (3, "", ""),
        (None, "http://a.example/", "same"),
        (5, "http://a.example/long", prose(0, 300_000)),
        *[(10, "http://a.example/twice", "same")] * 2,
        *((n, f"http://b.example/{n}", "same") for n in range(11, 40)),
    ]
    archive_dir = str(tmp_path / "odd 100% archive")
    write_archive(
        frame_with_clashing_columns(spark, rows, PAGE_SCHEMA), archive_dir, min_bytes
    )
    records, gaps = read_archive(spark, archive_dir)
    assert_rows_equal(
        resolve_archived_pages(records).drop("url"), expected_pages(rows, min_bytes)
    )
    payloads = {
        payload.decode() for (payload,) in collect_rows(records.select("payload"))
    }
    assert payloads == {html or "" for _, _, html in rows} and gaps.isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(
            frame_with_clashing_columns(spark, rows, PAGE_SCHEMA), archive_dir
        )


def test_reports_corrupt_response_and_recovers_later_pages(spark, tmp_path):
    rows = [(1, "u", "lost"), (2, "u", "lost"), (3, "u", "safe")]
    write_archive(
        frame_with_clashing_columns(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "archive"),
    )
    [file] = (tmp_path / "archive").glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:40] + file.read_bytes()[45:])
    records, gaps = archive = read_archive(spark, str(file.parent))
    with pytest.raises(OSError, match="damaged from byte 0"):
        archive.whole()
    assert_rows_equal(
        gaps.select("start", "end"), [(0, file.read_bytes().index(GZIP_MAGIC, 1))]
    )
    pages = resolve_archived_pages(records).select(
        "page_id", "record_type", "payload_bytes"
    )
    assert_rows_equal(pages, [(2, "revisit", None), (3, "response", 4)])


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(
        frame_with_clashing_columns(spark, [], PAGE_SCHEMA), str(tmp_path / "archive")
    )
    assert (
        collect_rows(
            resolve_archived_pages(
                read_archive(spark, str(tmp_path / "archive")).records
            )
        )
        == []
    )


def test_query_returns_every_page(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert_rows_equal(page_archive(spark, sample_dir).drop("url"), expected_pages(rows))
