"""Tests for WARC reading, writing and recovery. Archives are synthetic, and most are intentionally corrupted."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import queries, sql
from farelens.llm.warc import reader
from farelens.llm.warc.records import build_record
from farelens.llm.warc.salvage import recover_records
from farelens.llm.warc.writer import write_archives
from tests.llm.support import (
    LONG_TEXT,
    sort_rows,
    random_text,
    make_corpus_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql

# Every payload embeds the WARC and gzip signatures, which the scanner must not mistake for record boundaries.
PAYLOADS = [
    b"WARC/1.1\r\n\x1f\x8b\x08\r\n\r\n" + random_text(seed, 30).encode()
    for seed in range(6)
]
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
PLAIN_RECORDS = [build_record(FIELDS, payload) for payload in PAYLOADS]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in PLAIN_RECORDS]
PAGE = "é" * 50


def scan(content: bytes, **limits) -> list[tuple]:
    segments = recover_records(pa.BufferReader(content), **limits)
    return [
        (
            segment.start,
            segment.end,
            segment.record.payload if segment.record else segment.damage,
        )
        for segment in segments
    ]


def read_resolved_records(spark, archive_dir) -> list[tuple]:
    records_df = reader.resolve_revisits(
        reader.with_payload_digests(reader.scan_archives(spark, str(archive_dir)))
    )
    return sort_rows(
        records_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )


def expected_record(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


@pytest.mark.parametrize(
    "records",
    [PLAIN_RECORDS, GZIPPED_RECORDS, PLAIN_RECORDS[:3] + GZIPPED_RECORDS[3:]],
    ids=["plain", "zipped", "mixed"],
)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.floats(0, 1),
    st.integers(0, 700),
    st.binary(max_size=20) | st.sampled_from([b"WARC/1.", b"\x1f\x8b\x08"]),
)
def test_recovers_all_records_outside_corrupted_range(
    records, relative_offset, n_removed, inserted_bytes
):
    archive = b"".join(records)
    offset = int(relative_offset * len(archive))
    corrupted = archive[:offset] + inserted_bytes + archive[offset + n_removed :]
    segments = scan(corrupted)
    assert [0, *(end for _, end, _ in segments)] == [
        *(start for start, _, _ in segments),
        len(corrupted),
    ]
    spans = zip(PAYLOADS, pairwise(accumulate(map(len, records), initial=0)))
    intact_payloads = {
        payload
        for payload, (start, end) in spans
        if end <= offset or start >= offset + n_removed
    }
    assert (
        intact_payloads
        <= {result for *_, result in segments if isinstance(result, bytes)}
        <= set(PAYLOADS)
    )


@pytest.mark.parametrize(
    ("broken", "damage"),
    [
        (b"junk" * 10_000, "no version line"),
        (PLAIN_RECORDS[0][:60], "malformed header"),
        (
            PLAIN_RECORDS[0].replace(b"WARC-Date", b"WARC-Hate"),
            "mandatory field missing",
        ),
        (PLAIN_RECORDS[0].replace(b"Length: ", b"Length: 9"), "length does not fit"),
        (PLAIN_RECORDS[0][:-9] + b"?" + PLAIN_RECORDS[0][-8:], "digest does not fit"),
        (GZIPPED_RECORDS[0][:-8] + bytes(8), "gzip member corrupt"),
        (gzip.compress(PLAIN_RECORDS[0][:-1]), "length does not fit"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failure_reason(broken, damage):
    assert scan(broken + PLAIN_RECORDS[1]) == [
        (0, len(broken), damage),
        (len(broken), len(broken + PLAIN_RECORDS[1]), PAYLOADS[1]),
    ]


def test_truncated_and_oversized_gzip_members_are_reported_as_gaps():
    assert [
        result for *_, result in scan(GZIPPED_RECORDS[0] + GZIPPED_RECORDS[1][:-3])
    ] == [PAYLOADS[0], "gzip member cut off"]
    gzip_bomb = gzip.compress(bytes(10**7))
    assert [
        result
        for *_, result in scan(gzip_bomb + GZIPPED_RECORDS[0], max_record_bytes=1000)
    ][1:] == [PAYLOADS[0]]


@pytest.mark.parametrize("level", [0, 6], ids=["verbatim", "deflated"])
def test_recovers_records_before_truncation_in_single_member_gzip(level):
    archive = gzip.compress(b"".join(PLAIN_RECORDS[:5]), level)
    for cutoff in range(len(archive) * 2 // 3, len(archive)):
        decompressed_size = len(
            zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(archive[:cutoff])
        )
        intact_payloads = [
            payload
            for payload, end in zip(PAYLOADS, accumulate(map(len, PLAIN_RECORDS)))
            if end <= decompressed_size
        ]
        assert scan(archive[:cutoff]) == [
            *((0, 0, payload) for payload in intact_payloads),
            (0, cutoff, "gzip member cut off"),
        ]
        segments = scan(archive[:cutoff] + GZIPPED_RECORDS[5])
        assert segments[-2][:2] == (0, cutoff) and segments[-1] == (
            cutoff,
            cutoff + len(GZIPPED_RECORDS[5]),
            PAYLOADS[5],
        )


def test_gzip_crc_mismatch_drops_only_corrupted_record():
    archive = gzip.compress(b"".join(PLAIN_RECORDS), 0).replace(
        PAYLOADS[2], PAYLOADS[2].upper()
    )
    assert [result for *_, result in scan(archive)] == [
        *PAYLOADS[:2],
        *PAYLOADS[3:],
        "gzip member corrupt",
    ]


def test_reads_large_gzip_member_in_bounded_memory():
    archive = gzip.compress(build_record(FIELDS, bytes(100_000)) * 1000, 1)
    tracemalloc.start()
    segments = [
        (segment.start, segment.end, len(segment.record.payload))
        for segment in recover_records(pa.BufferReader(archive), 100_000)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert segments == [(0, len(archive), 100_000)] * 1000 and peak_bytes < 20_000_000


def test_supports_third_party_warc_conventions():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Date: 2026\r\nContent-Length: 23\r\n"
        b"Content-Type: application/http\r\nWARC-Payload-Digest: sha1:%b\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    ) % digest
    single_member_archive = gzip.compress(
        record + record.replace(b"body", b"bady") + record
    )
    assert [result for *_, result in scan(single_member_archive)] == [
        b"body",
        "digest does not fit",
        b"body",
    ]


def test_query_matches_reference_sql(spark, medium, tmp_path):
    assert_same_rows(
        queries.archived_pages(spark, medium, str(tmp_path)),
        run_sql(medium, sql.ARCHIVE_RECORDS),
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path, either_size):
    responses = [
        (3, PAGE),
        (3, PAGE),
        (10, PAGE[1:] + "e"),
        (11, PAGE[1:] + "e"),
        (12, None),
        (13, ""),
    ]
    responses += [(-1, LONG_TEXT), (None, PLAIN_RECORDS[0].decode(errors="replace"))]
    revisits = [(7, PAGE, 3), (7, PAGE, 3), (None, PAGE, 3), (2**63 - 1, LONG_TEXT, -1)]
    urls = [None, "http://example.org/a b\r\nWARC-Type: x", "http://example.org/é"]
    rows = [
        (page[0], urls[i % 3], page[1]) for i, page in enumerate(responses + revisits)
    ]
    archive_dir = tmp_path / "web archives"
    manifest_df = write_archives(
        with_clashing_columns(make_corpus_df(spark, "pages", rows)).coalesce(2),
        str(archive_dir),
        max_file_bytes=900,
    )
    assert manifest_df.count() > 2 and manifest_df.groupBy().sum("n_records").first()[
        0
    ] == len(rows)
    assert read_resolved_records(spark, archive_dir) == sort_rows(
        expected_record(*page) for page in responses + revisits
    )
    actual_urls = {
        row.url
        for row in reader.scan_archives(spark, str(archive_dir)).select("url").collect()
    }
    assert actual_urls == {
        None,
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
        urls[2],
    }


def test_corrupted_response_is_quarantined_and_leaves_revisit_unresolved(
    spark, tmp_path
):
    write_archives(
        make_corpus_df(
            spark, "pages", [(1, "u", PAGE), (2, "u", PAGE), (3, "u", "")]
        ).coalesce(1),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.warc.gz")
    content = file.read_bytes()
    assert gzip.decompress(content).count(PAGE.encode()) == 1
    file.write_bytes(content[:40] + bytes(8) + content[48:])
    assert read_resolved_records(spark, tmp_path) == [
        (2, None, None, "revisit", None),
        expected_record(3, ""),
    ]
    gaps_df = reader.get_quarantined_gaps(reader.scan_archives(spark, str(tmp_path)))
    assert sort_rows(gaps_df.drop("damage")) == [
        (f"file:{file}", 0, scan(content)[0][1])
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(make_corpus_df(spark, "pages", []), str(tmp_path)).isEmpty()
        and read_resolved_records(spark, tmp_path) == []
    )
