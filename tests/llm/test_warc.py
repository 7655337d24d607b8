"""Tests for WARC write/read round trips and deduplication into revisit records."""

import gzip
import io
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from ledgertide.errors import WorkspaceError
from ledgertide.llm import queries, warc
from ledgertide.llm.warc_format import parse_records
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, sha256, read_sample_rows

# A synthetic payload that mimics a WARC record boundary.
FAKE_RECORD_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
PAGES = [
    (5, "http://a/5", "é" * 50),
    (3, "http://a/3\r\nWARC-Type: forged", "é" * 50),
    (None, "http://a/none", "é" * 50),
    (9, None, "é" * 50),
    (9, None, "é" * 50),
    (10, "http://a/10", "x" * 99),
    (11, "http://a/11", "x" * 99),
    (12, "http://a/12", None),
    (13, "http://a/13", ""),
    (14, "http://a/14", FAKE_RECORD_PAYLOAD),
    (14, "http://a/14", FAKE_RECORD_PAYLOAD),
    (15, "http://a/15", FAKE_RECORD_PAYLOAD),
    (16, "http://a/16", prose(1, 20_000) * 40),
]
REFERS_TO = {5: 3, None: 3, 9: 3, 15: 14}


def pages(spark, rows):
    schema = "page_id bigint, url string, html string, payload string, first string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def make_third_party_record(record_type, name, body, digest="sha1:MADEUPFORTHETEST"):
    """Build a synthetic WARC record formatted like a third-party crawler's output."""
    block = f"HTTP/1.0 200 OK\r\nServer: {name}\r\n\r\n{body}"
    headers = f"warc-type: {record_type}\r\nWARC-Record-ID:\r\n <{name}>\r\nWARC-Date: 2020-01-01T00:00:00Z"
    content_headers = f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n{content_headers}\r\n\r\n{block}\r\n\r\n".encode()


def iter_gzip_members(directory):
    for file in Path(directory).glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_round_trip_restores_payloads_and_stores_duplicates_once(
    spark, output, either_route
):
    records = warc.deduplicate(warc.build_response_records(pages(spark, PAGES)))
    assert warc.write_archives(records, output) == len(PAGES)
    resolved = warc.resolve_revisits(warc.read_archives(spark, output))
    record_types = {
        page_id: "revisit" if page_id in REFERS_TO else "response"
        for page_id, _, _ in PAGES
    }
    assert_same_rows(
        resolved.select("page_id", "record_type", "refers_to", "payload"),
        [
            (
                page_id,
                record_types[page_id],
                REFERS_TO.get(page_id),
                (html or "").encode(),
            )
            for page_id, _, html in PAGES
        ],
    )

    headers = []
    for member in iter_gzip_members(output):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, body[int(fields["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert fields["WARC-Block-Digest"] == f"sha256:{sha256(body[:-4])}"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        headers.append(fields | {"has_copy": ("é" * 50).encode() in body})
    assert sum(fields["has_copy"] for fields in headers) == 1
    headers_by_page = {fields.get("WARC-Page-ID"): fields for fields in headers}
    assert (
        headers_by_page["5"]["WARC-Refers-To"] == headers_by_page["3"]["WARC-Record-ID"]
    )
    assert headers_by_page["5"]["WARC-Profile"].endswith("identical-payload-digest")


def test_deduplicates_third_party_archives(spark, tmp_path, output):
    source = tmp_path / "crawl"
    source.mkdir()
    plain = [("response", "b", "x" * 200), ("request", "r", ""), ("revisit", "c", "")]
    gzipped = [("response", "a", "x" * 200), ("revisit", "d", "", "sha1:ELSEWHERE")]
    (source / "1.warc").write_bytes(
        b"".join(make_third_party_record(*args) for args in plain)
    )
    (source / "2.warc.gz").write_bytes(
        gzip.compress(b"".join(make_third_party_record(*args) for args in gzipped))
    )
    assert warc.deduplicate_archives(spark, str(source), output) == 4

    rows = warc.resolve_revisits(warc.read_archives(spark, output)).collect()
    assert all(f"Server: {row.record_id[1]}".encode() in row.http_head for row in rows)
    assert_same_rows(
        [
            (row.record_id, row.record_type, row.refers_to_record, row.payload_bytes)
            for row in rows
        ],
        [
            ("<a>", "response", None, 200),
            ("<b>", "revisit", "<a>", 200),
            ("<c>", "revisit", "<a>", 200),
            ("<d>", "revisit", None, None),
        ],
    )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "content",
    [
        make_third_party_record("response", "a", "payload")[:-10],
        make_third_party_record(
            "response", "a", "payload", f"sha256:{sha256('another')}"
        ),
        b"not an archive\r\n",
    ],
    ids=["cut short", "wrong digest", "no version"],
)
def test_malformed_record_raises_value_error(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_empty_input_writes_empty_archive_and_rejects_overwrite(spark, output):
    records = warc.deduplicate(warc.build_response_records(pages(spark, [])))
    assert warc.write_archives(records, output) == 0
    assert warc.resolve_revisits(warc.read_archives(spark, output)).collect() == []
    with pytest.raises(WorkspaceError):
        warc.write_archives(records, output)


def test_archived_pages_query_reports_round_tripped_records(
    spark, sample_dir, tmp_path
):
    samples = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    rows = [(page_id + 100, *rest) for page_id, *rest in samples] + PAGES[:-1]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        expected.append(
            (
                page_id,
                len(payload),
                sha256(payload),
                record_type,
                REFERS_TO.get(page_id),
            )
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_deduplication_preserves_payloads_with_incorrect_digest(spark):
    rows = [(1, "u", "a" * 100), (2, "u", "b" * 100), (3, "u", "a" * 100)]
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    # Use a dummy digest to simulate a faulty crawler.
    records = warc.build_response_records(pages_df).withColumn(
        "payload_digest", lit("sha1:" + "A" * 32)
    )
    assert_same_rows(
        warc.deduplicate(records).select(
            "page_id", "record_type", col("payload").cast("string")
        ),
        [(1, "response", "a" * 100), (2, "response", "b" * 100), (3, "revisit", None)],
    )
