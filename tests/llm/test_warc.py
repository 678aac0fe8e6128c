import gzip
import hashlib
import io
import re
import zlib

import pytest
from pyspark.sql import datasource as pushed

from hourmart.llm import queries
from hourmart.llm.warc import records
from hourmart.llm.warc.files import plan_partitions
from hourmart.llm.warc.pages import archive_pages, list_archived_pages
from hourmart.llm.warc.predicates import evaluate_filter
from hourmart.llm.warc.source import read_warc, write_warc
from tests.helpers import assert_same_rows
from tests.llm.corpus import get_physical_plan, generate_text, read_sample_rows

HTTP = "application/http; msgtype=response"


def make_warc_record(record_type: str, block: bytes, **headers: str) -> bytes:
    return records.encode_record({"WARC-Type": record_type, **headers}, block)


def scan_warc_content(
    content: bytes, scan, needs_block=lambda headers: True
) -> list[tuple]:
    scanned_records = scan(io.BytesIO(content), len(content), needs_block)
    return [(record.headers["warc-type"], record.block) for record in scanned_records]


def expected_listing(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, listing = {}, []
    for page_id, html in sorted((page_id, html or "") for page_id, html in pages):
        payload = html.encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        dedup_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        listing.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields)
        )
    return listing


def test_sample_round_trip(spark, sample_source):
    pages = read_sample_rows(sample_source, "pages", "page_id", "html")
    assert_same_rows(
        queries.archived_pages(spark, sample_source), expected_listing(pages)
    )


def test_archive_handles_revisits_and_edge_case_pages(spark, tmp_path):
    nested_record = make_warc_record(
        "response", b"a page that quotes an archive " * 5
    ).decode()
    htmls = [
        "é" * 50,
        "x" * 99,
        None,
        "",
        nested_record,
        "\r\n\r\n",
        generate_text(0, 200_000),
    ] * 2
    pages = [*zip(range(100, 0, -1), htmls), (100, htmls[0]), (93, htmls[0])]
    urls = [None, "http://example.org/\r\nWARC-Type: forged"] * 8
    rows = [(page_id, url, html, "clash") for (page_id, html), url in zip(pages, urls)]
    schema = "page_id long, url string, html string, payload string"
    archive_pages(spark.createDataFrame(rows, schema), str(tmp_path))
    assert_same_rows(list_archived_pages(spark, str(tmp_path)), expected_listing(pages))
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        archive_bytes.count(htmls[-1].encode()) == 1
        and archive_bytes.count(b"x" * 99) == 2
    )


@pytest.mark.parametrize("level", [0, 1], ids=["plain", "gzip"])
def test_file_splitting_and_filter_pushdown(spark, tmp_path, level):
    record_types = ["response", "request", "metadata"]
    rows = [
        (
            record_types[n % 3],
            f"<urn:n:{n}>",
            "2025-01-01",
            generate_text(n, 50).encode(),
        )
        for n in range(90)
    ]
    columns = ["record_type", "record_id", "date", "payload"]
    options = {"compressionLevel": level, "splitBytes": 2000, "maxFileBytes": 20_000}
    write_warc(
        spark.createDataFrame(rows, columns).coalesce(1), str(tmp_path), **options
    )
    (tmp_path / "_draft-of-a-lost-task.warc").write_bytes(b"WARC/1.1\r\n")
    assert len(plan_partitions(str(tmp_path), 4000)) > 5
    assert len(plan_partitions(str(tmp_path), 1 << 30)) == 1

    predicate = "record_type != 'request' AND record_id LIKE '<urn:n:1%'"
    filtered_df = read_warc(spark, str(tmp_path), *columns, where=predicate)
    assert_same_rows(
        filtered_df, [row for row in rows if row[0] != "request" and row[1][7] == "1"]
    )
    # The predicate is fully pushed down, so Spark has no residual filter to evaluate.
    assert not re.search(r"Filter .*record_(type|id)", get_physical_plan(filtered_df))

    archive_df = read_warc(spark, str(tmp_path), *columns, maxPartitionBytes=10_000)
    assert archive_df.filter("record_type = 'request'").count() == 30
    # Filters from one query must not leak into other queries on the same table.
    assert_same_rows(archive_df, rows)
    assert_same_rows(
        archive_df.filter("record_type = 'request'").union(archive_df),
        rows + rows[1::3],
    )


def test_skipped_blocks_are_not_decompressed():
    member = bytearray(
        records.encode_gzip_member(
            make_warc_record("resource", generate_text(0, 50_000).encode()), 1
        )
    )
    # Deliberately corrupt the gzip member well past the headers.
    member[-2000:-1000] = bytes(1000)
    content = bytes(member) + records.encode_gzip_member(
        make_warc_record("response", b"wanted"), 1
    )
    actual = scan_warc_content(
        content, records.scan_gzip, lambda headers: headers["warc-type"] == "response"
    )
    assert actual == [("resource", None), ("response", b"wanted")]
    with pytest.raises((records.WarcError, zlib.error)):
        scan_warc_content(content, records.scan_gzip)


@pytest.mark.parametrize("by_record", [True, False])
def test_reads_third_party_archives(by_record):
    folded_header_record = (
        b"WARC/1.0\r\nwarc-type: two\r\n  lines\r\nCONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    )
    raw_records = [make_warc_record("resource", bytes(100_000)), folded_header_record]
    content = (
        b"".join(map(gzip.compress, raw_records))
        if by_record
        else gzip.compress(b"".join(raw_records))
    )
    actual = scan_warc_content(
        content, records.scan_gzip, lambda headers: headers["content-length"] == "2"
    )
    assert actual == [("resource", None), ("two lines", b"hi")]


@pytest.mark.parametrize("needs_block", [True, False])
def test_truncated_archive_raises_error(needs_block):
    record = make_warc_record("response", generate_text(0, 5000).encode())
    content_by_scanner = {
        records.scan_plain: record,
        records.scan_gzip: records.encode_gzip_member(record, 1),
    }
    for scan, content in content_by_scanner.items():
        with pytest.raises(records.WarcError):
            scan_warc_content(content[:-100], scan, lambda headers: needs_block)


def test_decodes_http_transfer_and_content_encodings():
    body = gzip.compress(b"<p>hello</p>")
    chunks = b"5\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    warc_headers = {"content-type": HTTP}
    expected = "HTTP/1.1 200 OK\r\n\r\n", b"<p>hello</p>"
    assert records.split_block(warc_headers, http_headers + chunks) == expected
    assert records.split_block(warc_headers, http_headers + b"not so") == (
        http_headers.decode(),
        b"not so",
    )


@pytest.mark.parametrize(
    "coding, body",
    [
        (b"gzip", gzip.compress(bytes(1000))),
        (b"gzip", gzip.compress(bytes(500)) * 2),
        (b"deflate", zlib.compress(bytes(1000))),
        (b"deflate", zlib.compress(bytes(1000))[2:-4]),
    ],
    ids=["gzip", "two members", "wrapped deflate", "bare deflate"],
)
def test_payload_is_decompressed_unless_oversized_or_truncated(coding, body):
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Encoding: %s\r\n\r\n" % coding
    warc_headers = {"content-type": HTTP}
    assert records.split_block(warc_headers, http_headers + body, 1000)[1] == bytes(
        1000
    )
    assert records.split_block(warc_headers, http_headers + body, 999) == (
        http_headers.decode(),
        body,
    )
    assert records.split_block(warc_headers, http_headers + body[:-2]) == (
        http_headers.decode(),
        body[:-2],
    )


def test_filters_use_sql_null_semantics_for_missing_fields():
    uri = ("target_uri",)
    assert evaluate_filter(pushed.Not(pushed.EqualTo(uri, "x")), {}) is None
    assert evaluate_filter(pushed.Not(pushed.EqualNullSafe(uri, "x")), {}) is True
    assert (
        evaluate_filter(
            pushed.Not(pushed.In(uri, ("x", None))), {"warc-target-uri": "y"}
        )
        is None
    )
    assert (
        evaluate_filter(
            pushed.GreaterThan(("content_length",), 9), {"content-length": "10"}
        )
        is True
    )
