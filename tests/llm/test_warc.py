"""Tests for WARC archives. All pages and archives are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from platbook.llm import warc
from tests.llm.support import table, collect_sorted_tuples, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\0\r\n\r\r\n"
)
ROWS = [
    (5, "https://a.example/", "<p>é😀</p>"),
    (2, "https://b.example/x y\r\nWARC-Type: forged", "<p>é😀</p>"),
    (None, "https://c.example/", "<p>é😀</p>"),
    (3, None, None),
    (4, "https://d.example/", ""),
    (6, "https://e.example/", WARC_LIKE_PAYLOAD),
    (6, "https://e.example/", WARC_LIKE_PAYLOAD),
    *((number, f"https://hot.example/{number}", "parked") for number in range(10, 60)),
]


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_reference_records(archive_dir) -> list[tuple[dict, bytes]]:
    """Return each record's header fields and content block, asserting exactly one record per gzip member."""
    records = []
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            raw_record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            header, _, block = raw_record.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and decompressor.eof
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            records.append((fields, block[:-4]))
    return records


def responses(spark, rows):
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    return warc.build_response_records(pages_df, date=F.lit("2025-03-04T05:06:07Z"))


@pytest.mark.parametrize("size", ["as_if_midsized", "as_if_large"])
def test_archives_are_well_formed_and_payloads_are_deduplicated(
    spark, tmp_path, request, size
):
    request.getfixturevalue(size)
    records_df = warc.deduplicate(responses(spark, ROWS))
    warc.write_archives(records_df, str(tmp_path / "warc"))
    stored_records = read_reference_records(tmp_path / "warc")
    by_id = {
        fields["WARC-Record-ID"]: (fields, block.partition(b"\r\n\r\n")[2])
        for fields, block in stored_records
    }

    pages = []
    for fields, block in stored_records:
        original, payload = by_id[
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        ]
        assert (fields["WARC-Block-Digest"], fields["WARC-Payload-Digest"]) == (
            digest(block),
            digest(payload),
        )
        if fields["WARC-Type"] == "revisit":
            assert (
                block.endswith(b"\r\n\r\n")
                and fields["WARC-Profile"] == warc.REVISIT_PROFILE
            )
            assert fields["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        pages.append(
            (fields.get("X-Page-ID", "None"), original["X-Page-ID"], payload.decode())
        )
    original_ids = {"<p>é😀</p>": "2", "": "3", WARC_LIKE_PAYLOAD: "6", "parked": "10"}
    assert sorted(pages) == sorted(
        (str(page_id), original_ids[html or ""], html or "")
        for page_id, _, html in ROWS
    )
    assert collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path / "warc"))
    ) == collect_sorted_tuples(records_df)


def test_deduplicate_skips_payloads_below_min_bytes(spark):
    resolved_df = warc.resolve_revisits(
        warc.deduplicate(responses(spark, ROWS[:5]), min_bytes=1)
    )
    assert collect_sorted_tuples(
        resolved_df.select("page_id", "payload_bytes", "original.page_id")
    ) == [
        (2, 13, None),
        (3, 0, None),
        (4, 0, None),
        (5, 13, 2),
        (None, 13, 2),
    ]


def test_merging_crawls_points_old_revisits_at_the_new_original(spark):
    previous_df = warc.deduplicate(
        responses(
            spark,
            [(7, "u7", "same"), (8, "u8", "same"), (9, "u9", "x"), (10, "u", "x")],
        )
    )
    merged_df = warc.deduplicate(
        previous_df.filter("page_id != 9").union(responses(spark, [(1, "u1", "same")]))
    )
    assert collect_sorted_tuples(
        warc.resolve_revisits(merged_df).select(
            "page_id", "refers_to_uri", "payload_bytes"
        )
    ) == [
        (1, None, 4),
        (10, "u9", None),
        (7, "u1", 4),
        (8, "u1", 4),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "u", "long page\r\n\r\n" * 1000 + "x" * 17_000_000), (2, "u", "next")]],
)
def test_round_trips_empty_tables_and_large_payloads(spark, tmp_path, rows):
    warc.write_archives(
        warc.deduplicate(responses(spark, rows)).coalesce(1), str(tmp_path / "warc")
    )
    stored_df = warc.read_archives(spark, str(tmp_path / "warc")).select(
        "page_id", warc.sha1_digest(F.col("payload"))
    )
    assert collect_sorted_tuples(stored_df) == [
        (page_id, digest(html.encode())) for page_id, _, html in rows
    ]


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    def build_record(record_type: str, block: bytes) -> bytes:
        return b"WARC/1.0\r\nwarc-type:%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
            record_type.encode(),
            len(block),
            block,
        )

    binary_record = build_record(
        "response", b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256))
    )
    content = (
        build_record("warcinfo", b"software: test")
        + binary_record
        + b"stray text\r\n\r\n"
        + binary_record
        + binary_record[:-100]
    )
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(content))
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert [row.record_type for row in records] == [
        "response",
        "damaged",
        "response",
        "damaged",
    ]
    assert (records[0].payload, records[0].payload_digest) == (
        bytes(range(256)),
        digest(bytes(range(256))),
    )
    assert (records[1].payload, records[3].payload) == (
        b"stray text",
        binary_record[:-100],
    )
