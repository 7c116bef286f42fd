"""Byte-exact round-trip tests for WARC records and the content-addressed archive."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentmill.llm import jobs, warc
from rentmill.llm.content_archive import ContentArchive
from rentmill.sources import files
from tests.llm.support import EDGE_CASE_TEXTS, collect_tuples
from tests.support.tables import DataFolder, assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_type, block, *headers):
    lines = [
        b"WARC/1.0",
        b"warc-type:  " + record_type,
        *headers,
        b"content-length: %d" % len(block),
    ]
    return b"\r\n".join([*lines, b"", block, b"", b""])


# Synthetic records with irregular header spacing and non-UTF-8 bytes.
HTTP = b"Content-Type: application/http"
IMAGE = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
THIRD_PARTY_RECORDS = [
    record(b"warcinfo", b"software: none\r\n"),
    record(b"request", b"GET / HTTP/1.1\r\n\r\n", HTTP),
    record(b"resource", IMAGE, b"X-Note: caf\xe9"),
    *(
        record(b"response", b"HTTP/1.1 200\r\nAge: %d\r\n\r\n" % n + IMAGE, HTTP)
        for n in range(99)
    ),
    *[record(b"metadata", b"")] * 2,
]


def split(spark, *contents):
    return warc.split_records(spark.createDataFrame(zip(contents), "content binary"))


def collect_contents(archive):
    return sorted(bytes(row.content) for row in archive.records().collect())


def test_page_archive_matches_reference_sql(spark, given):
    data = given("sf0.01")
    assert_same_rows(
        jobs.page_archive(spark, data.path),
        data.sql(jobs.load_reference_sql("page_archive")),
    )


def test_handles_edge_case_pages_and_skewed_payloads(
    spark, tiny_limits, tmp_path, output
):
    bodies = [*EDGE_CASE_TEXTS, "é" * 50, "a" * 99, "x\r\n\r\nWARC/1.1\r\n" * 9] * 2
    bodies += ["hot" * 50, ""] * 90
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://ü.example/"]
    pages = [
        {"page_id": 50 - n, "url": urls[n % 4], "html": body, "digest": 1, "payload": 2}
        for n, body in enumerate(bodies)
    ]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    expected = DataFolder(tmp_path).sql(jobs.load_reference_sql("page_archive"))
    assert_same_rows(jobs.page_archive(spark, tmp_path, output), expected)
    payloads = {(body or "").encode() for body in bodies}
    stored = collect_tuples(ContentArchive(spark, output).payloads.read())
    assert stored == sorted(
        (hashlib.sha256(payload).hexdigest(), payload) for payload in payloads
    )


def test_handles_null_and_duplicate_page_ids(spark):
    html_a = "1" * 100
    html_b = "2" * 101
    html_c = "3" * 102
    rows = [
        (1, html_a),
        (1, html_a),
        (1, html_b),
        (2, html_b),
        (None, html_a),
        (None, html_c),
        (None, html_c),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, None, html) for page_id, html in rows], PAGES_SCHEMA
    )
    summary_df = warc.summarise_page_records(warc.build_page_records(pages_df))
    assert collect_tuples(summary_df, "page_id", "payload_bytes", "refers_to") == [
        *[(1, 100, None), (1, 100, None), (1, 101, None), (2, 101, 1)],
        *[(None, 100, 1), (None, 102, None), (None, 102, None)],
    ]


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path, output):
    (input_dir := tmp_path / "given").mkdir()
    (input_dir / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:40]))
    (input_dir / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS[40:]))
    )
    for name in ("a.warc", "b.warc.gz"):
        ContentArchive(spark, output).add(
            warc.read_files(spark, f"{input_dir}/{name}"), name
        )
    archive = ContentArchive(spark, output)
    assert collect_contents(archive) == sorted(THIRD_PARTY_RECORDS)
    assert archive.payloads.read().count() == 3

    warc.write_files(archive.records(), f"{tmp_path}/exported", records_per_file=30)
    exported = warc.read_files(spark, f"{tmp_path}/exported").collect()
    assert sorted(row.head + row.payload + b"\r\n\r\n" for row in exported) == sorted(
        THIRD_PARTY_RECORDS
    )


def test_failed_batch_can_be_retried_but_committed_batch_is_rejected(
    spark, output, monkeypatch
):
    archive = ContentArchive(spark, output)
    records_df = split(spark, *THIRD_PARTY_RECORDS[:5])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        archive.add(records_df, "first")
    assert collect_contents(archive) == []
    archive.add(records_df, "first")
    with pytest.raises(FileExistsError):
        archive.add(records_df, "first")
    assert collect_contents(archive) == sorted(THIRD_PARTY_RECORDS[:5])


def test_corrupt_data_raises(spark, output):
    # All three inputs are deliberately corrupted.
    with pytest.raises(Exception, match="cut short"):
        split(spark, THIRD_PARTY_RECORDS[2][:-9]).collect()
    archive = ContentArchive(spark, output)
    valid_payload = b"genuine"
    bad_digest_record = record(
        b"response", b"x", b"WARC-Payload-Digest: sha256:" + b"0" * 64
    )
    with pytest.raises(Exception, match="stated digest"):
        archive.add(split(spark, bad_digest_record), "first")
    corrupt_rows = [(hashlib.sha256(valid_payload).hexdigest(), b"altered")]
    archive.payloads.append_new(
        spark.createDataFrame(corrupt_rows, "digest string, payload binary")
    )
    archive.add(split(spark, record(b"resource", valid_payload)), "first")
    with pytest.raises(Exception, match="damaged payload"):
        collect_contents(archive)


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.page_archive(spark, tmp_path).count() == 0
