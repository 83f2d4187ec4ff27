"""Tests for reading handcrafted and corrupt WARC archives, and for write/read round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest

from closequarters.llm import queries, warc
from closequarters.llm.warc_format import chunked
from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns

pytestmark = pytest.mark.side_by_side

PAGES_SCHEMA = "page_id long, url string, html string"

# All records in this file, including the corrupt ones, are synthetic test data.
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=1\r\nHello\r\nC\r\n, \r\n0\r\nworld\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"Hello, \r\n0\r\nworld"


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(record_id: str, block: bytes, *fields: str) -> bytes:
    type_fields = (
        "WARC-Type: response",
        "Content-Type:\r\n application/http; msgtype=response",
    )
    return record(block, f"WARC-Record-ID: {record_id}", *type_fields, *fields)


def segments(record_id: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    first_block, *continuations = (
        CHUNKED_RESPONSE[i : i + 7] for i in range(0, len(CHUNKED_RESPONSE), 7)
    )
    records = [response(record_id, first_block, "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(continuations, start=2):
        fields = [
            "WARC-Type: continuation",
            f"WARC-Record-ID: {record_id}-{segment_number}",
        ]
        fields += [
            f"WARC-Segment-Origin-ID: {record_id}",
            f"WARC-Segment-Number: {segment_number}",
        ]
        fields += [f"WARC-Segment-Total-Length: {total}"] * (
            segment_number == len(continuations) + 1
        )
        records.append(record(block, *fields))
    return records


def outcomes(spark, archive_dir) -> list[tuple]:
    rows = warc.read_archives(spark, str(archive_dir)).collect()
    return [(row.record_id, row.payload or row.problem) for row in rows]


def test_reassembles_segments_across_files_in_any_order(spark, tmp_path):
    records = segments("a")
    assert len(records) > 10
    (tmp_path / "1.warc").write_bytes(
        b"".join(records[:4:-1]) + response("b", CHUNKED_RESPONSE)
    )
    (tmp_path / "2 [x].warc.gz").write_bytes(b"".join(map(gzip.compress, records[:7])))
    (tmp_path / "notes.txt").write_text("no archive")
    assert to_multiset(outcomes(spark, tmp_path)) == to_multiset(
        [("a", PAYLOAD), ("b", PAYLOAD)]
    )


def test_reports_corrupt_records_without_affecting_valid_ones(spark, tmp_path):
    records = segments("gap")[:3] + segments("gap")[4:] + segments("long", total=1_000)
    records += segments("headless")[1:] + segments("endless")[:-1]
    records += [
        response("chunks", CHUNKED_RESPONSE.replace(b"C\r\n", b"D\r\n")),
        response("digest", CHUNKED_RESPONSE, "WARC-Payload-Digest: sha256:" + "0" * 64),
        response("plain", b"HTTP/1.0 200 OK\r\n\r\n5\r\n"),
        response("cut", CHUNKED_RESPONSE)[:-20],
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    (tmp_path / "2.warc.gz").write_bytes(b"not gzip")
    missing_segment_error = "a segment is missing or ambiguous"
    assert to_multiset(outcomes(spark, tmp_path)) == to_multiset(
        [
            *[
                (record_id, missing_segment_error)
                for record_id in ("gap", "headless", "endless")
            ],
            ("long", "the segments do not add up to their total length"),
            ("chunks", "the chunked framing is broken"),
            ("digest", "the payload does not match its digest"),
            ("plain", b"5\r\n"),
            (None, "unreadable from here on: the file ends inside a record"),
            (None, "unreadable from here on: Not a gzipped file (b'no')"),
        ]
    )


def test_validates_digest_formats_used_by_other_crawlers(spark, tmp_path):
    def make_response_with_digest(record_id: str, content: bytes) -> bytes:
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        return response(
            record_id, CHUNKED_RESPONSE, f"WARC-Payload-Digest: sha1:{digest}"
        )

    records = [
        make_response_with_digest("payload", PAYLOAD),
        make_response_with_digest("framed", CHUNKED_RESPONSE.partition(b"\r\n\r\n")[2]),
    ]
    records += [
        make_response_with_digest("wrong", b"x"),
        response("unknown", CHUNKED_RESPONSE, "WARC-Payload-Digest: x:1"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    expected = dict.fromkeys(("payload", "framed", "unknown"), PAYLOAD)
    expected["wrong"] = "the payload does not match its digest"
    assert dict(outcomes(spark, tmp_path)) == expected


def test_decompresses_chunked_bodies(spark, tmp_path):
    def make_encoded_response(record_id: str, encoding: bytes, body: bytes) -> bytes:
        header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %b, chunked\r\n\r\n" % encoding
        return response(record_id, header + chunked(body, 5))

    records = [
        make_encoded_response("gzip", b"GZIP", gzip.compress(PAYLOAD)),
        make_encoded_response("deflate", b"deflate", zlib.compress(PAYLOAD)),
        make_encoded_response("cut", b"gzip", gzip.compress(PAYLOAD)[:-9]),
        make_encoded_response("plain", b"gzip", PAYLOAD),
        make_encoded_response("unknown", b"other", PAYLOAD),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(records))
    assert dict(outcomes(spark, tmp_path)) == {
        **dict.fromkeys(("gzip", "deflate"), PAYLOAD),
        "cut": "the compressed body is cut short or inflates beyond the limit",
        "plain": "the compressed body is broken",
        "unknown": "the transfer coding is unknown",
    }


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    long_text = generate_text(1, 40_000)
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\x00"
    expected = [
        (1, "http://a.example/é", None, "response", None),
        (2, None, "", "response", None),
        (None, "u", warc_like_text, "response", None),
        *[(3, "u", long_text, "response", None)] * 2,
        (4, "v", long_text, "revisit", 3),
        (None, "w", long_text, "revisit", 3),
        (6, "u", "é" * 50, "revisit", -5),
        (-5, "u", "é" * 50, "response", None),
        *[(page_id, "u", "x" * 99, "response", None) for page_id in (7, 8)],
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in expected], PAGES_SCHEMA)
    )
    layout = warc.ArchiveLayout(segment_bytes=1_000, chunk_bytes=333)
    files = warc.write_archives(pages_df, str(tmp_path), layout).collect()
    assert sum(file.n_pages for file in files) == len(expected)
    assert len(list(tmp_path.iterdir())) == len(files)
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert to_multiset(
        records_df.select("page_id", "url", "payload", "record_type", "refers_to")
    ) == to_multiset(
        (page_id, url, (html or "").encode(), *rest)
        for page_id, url, html, *rest in expected
    )


def test_writes_one_gzip_member_per_record_and_prevents_header_injection(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(1, "u\r\nWARC-Type: x", "ab")] * 2, PAGES_SCHEMA
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path))
    (archive_path,) = tmp_path.glob("*.warc.gz")
    first_record = zlib.decompressobj(wbits=31).decompress(archive_path.read_bytes())
    assert first_record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert first_record.count(b"\nWARC-Type") == 1
    assert first_record.endswith(b"chunked\r\n\r\n2\r\nab\r\n0\r\n\r\n\r\n\r\n")


@pytest.mark.parametrize("n_pages", [0, 250])
def test_query_returns_every_page(spark, month_dir, tmp_path, n_pages):
    pages = queries.read_table(spark, month_dir, "pages").limit(n_pages).collect()
    duplicates = [(page.page_id + 1_000, *page[1:]) for page in pages[:20]]
    spark.createDataFrame(pages + duplicates, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def make_expected_row(page_id, _, html):
        type_and_reference = (
            ("revisit", page_id - 1_000) if page_id >= 1_000 else ("response", None)
        )
        return (
            page_id,
            len(html.encode()),
            hashlib.sha256(html.encode()).hexdigest(),
            *type_and_reference,
        )

    result_df = queries.warc_round_trip(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        make_expected_row(*page) for page in pages + duplicates
    )
