"""Tests for WARC reading and writing. All archives are synthetic, and some are intentionally corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

from forgepulse.llm import queries
from forgepulse.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpus import (
    force_distributed_execution,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_rows

CAPTURE_TIME = datetime(2025, 3, 31, 9, tzinfo=UTC)
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def make_warc_record(
    record_id: str, block: bytes, *extra_headers: str, kind: str = "response"
) -> bytes:
    headers = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"warc-record-id: {record_id}",
        "Content-Type: application/http",
        *extra_headers,
    ]
    return (
        "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def make_continuation_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    headers = [
        f"WARC-Segment-Origin-ID: {origin_id}",
        f"WARC-Segment-Number: {segment_number}",
    ]
    headers += [f"WARC-Segment-Total-Length: {total_length}"] if total_length else []
    return make_warc_record(
        f"{origin_id}-{segment_number}", block, *headers, kind="continuation"
    )


def test_round_trip_query_matches_python_reference(spark, corpus):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in read_rows(corpus, "pages", "page_id", "html")
    }
    response_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_id_by_payload[payload] == page_id
            else ("revisit", response_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert sorted(collect_rows(queries.warc_round_trip(spark, corpus))) == expected


def test_segmented_pages_round_trip_across_multiple_files(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0é" * 40
    htmls = [
        "",
        warc_like_html,
        warc_like_html,
        "日本語" * 300,
        *("x" * size for size in range(1, 40)),
    ]
    rows = [
        (page_id, f"http://site.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    archive_dir = tmp_path / "archives"
    with force_distributed_execution(spark):
        write_archives(
            make_pages_df(spark, rows),
            str(archive_dir),
            CAPTURE_TIME,
            layout=ArchiveLayout(60, 11, records_per_file=9),
        )
        resolved_df = resolve_revisits(
            read_archives(spark, str(archive_dir)), ["payload"]
        )
        assert sorted(collect_rows(resolved_df, "page_id", "url", "payload")) == [
            (page_id, url, html.encode()) for page_id, url, html in rows
        ]
    assert collect_multiset(resolved_df, "captured_at", "error") == {
        (CAPTURE_TIME.replace(tzinfo=None), None): len(rows)
    }

    compressed_files = [path.read_bytes() for path in archive_dir.glob("*.warc.gz")]
    record_ids = re.findall(
        rb"WARC-Record-ID: (\S+)", b"".join(map(gzip.decompress, compressed_files))
    )
    assert len(set(record_ids)) == len(record_ids) > 3 * len(rows)
    first_member = zlib.decompressobj(31).decompress(compressed_files[0])
    assert (
        re.fullmatch(rb"WARC/1\.1\r\n.*\r\n\r\n", first_member, re.DOTALL)
        and first_member.count(b"WARC-Type") == 1
    )


def test_deduplication_handles_small_payloads_null_ids_and_duplicate_rows(
    spark, tmp_path
):
    rows = [
        (1, "u", "abc"),
        (2, "u", "abc"),
        (None, None, "abcd"),
        *[(7, "u", "abcd")] * 3,
        (3, "v", None),
    ]
    write_archives(
        with_conflicting_columns(make_pages_df(spark, rows), "payload", "copy"),
        str(tmp_path / "a"),
        CAPTURE_TIME,
        4,
    )
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path / "a")))
    assert collect_multiset(
        resolved_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == Counter(
        [
            (1, "response", None, 3),
            (2, "response", None, 3),
            (3, "response", None, 0),
            (7, "response", None, 4),
        ]
        + [(None, "revisit", 7, 4), (7, "revisit", 7, 4), (7, "revisit", 7, 4)]
    )


def test_reassembles_external_archives_and_reports_errors(spark, tmp_path):
    message = (
        CHUNKED_RESPONSE_HEADER
        + b"4;note=1\r\nWiki\r\nA\r\npedia in\r\n\r\n0\r\nExpires: never\r\n\r\n"
    )
    head = message[:20]
    middle = message[20:60]
    tail = message[60:]
    total_length = len(message)
    first_segment_header = "WARC-Segment-Number: 1"
    first_segments = b"".join(
        make_warc_record(record_id, head, first_segment_header)
        for record_id in ("whole", "gap", "short", "unfinished")
    )
    remaining_records = [
        *[
            make_continuation_record("whole", 3, tail, total_length),
            make_continuation_record("whole", 2, middle),
            make_continuation_record("whole", 2, middle),
        ],
        *[
            make_continuation_record("gap", 3, tail, total_length),
            make_continuation_record("short", 2, tail, total_length),
        ],
        *[
            make_continuation_record("unfinished", 2, middle),
            make_continuation_record("orphan", 2, tail, total_length),
        ],
        make_warc_record("plain", b"HTTP/1.0 200 OK\r\n\r\n5\r\nbody"),
        make_warc_record(
            "framing", CHUNKED_RESPONSE_HEADER + b"FF\r\nWiki\r\n0\r\n\r\n"
        ),
        make_warc_record("altered", message, "WARC-Payload-Digest: sha1:" + "A" * 32),
        make_warc_record("lonely", b"", "WARC-Refers-To: elsewhere", kind="revisit"),
    ]
    (tmp_path / "a.warc").write_bytes(
        first_segments + make_warc_record("cut", message)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, remaining_records)) + b"no gzip"
    )
    (tmp_path / "c.warc").write_bytes(b"<html>")
    assert collect_multiset(
        resolve_revisits(read_archives(spark, str(tmp_path))),
        "record_id",
        "payload",
        "error",
    ) == Counter(
        [
            ("whole", b"Wikipedia in\r\n", None),
            ("plain", b"5\r\nbody", None),
            ("lonely", None, None),
        ]
        + [
            (record_id, None, "missing_segments")
            for record_id in ("gap", "unfinished", "orphan-2")
        ]
        + [
            ("short", None, "length_mismatch"),
            ("framing", None, "bad_chunking"),
            ("altered", None, "digest_mismatch"),
        ]
        + [
            (None, None, error)
            for error in ("truncated_file", "damaged_gzip", "malformed_record")
        ]
    )
