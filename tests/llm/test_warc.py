"""Test that WARC records round-trip through the content-addressed archive byte for byte."""

import gzip
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from shelflake.llm import warc
from tests.llm.corpora import with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 50, "x" * 99
ADVERSARIAL_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n\x00😀" * 20_000
)

ROWS = [
    (7, "http://a.example/", LARGE, "revisit", -3),
    (-3, "http://b.example/ \r\nWARC-Type: forged", LARGE, "response", None),
    (9, None, LARGE, "revisit", -3),
    (9, None, LARGE, "revisit", -3),
    (None, "http://c.example/", LARGE, "response", None),
    (1, "http://d.example/é", SMALL, "response", None),
    (2, "", SMALL, "response", None),
    (3, "http://e.example/", None, "response", None),
    (4, "http://f.example/", "", "response", None),
    (5, "http://g.example/", ADVERSARIAL_PAYLOAD, "response", None),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("archive"))
    warc.archive_pages(
        with_clashing_columns(
            spark.createDataFrame([row[:3] for row in ROWS], PAGE_SCHEMA)
        ),
        path,
    )
    return path


def test_read_archive_returns_record_type_and_payload_for_every_page(spark, archive):
    result_df = warc.read_archive(spark, archive).select(
        warc.extract_page_id(warc.extract_warc_field("WARC-Record-ID")),
        col("payload").cast("string"),
        warc.extract_warc_field("warc-type"),
        warc.extract_page_id(warc.extract_warc_field("WARC-Refers-To")),
    )
    expected = [
        (page_id, html or "", record_type, refers_to)
        for page_id, _, html, record_type, refers_to in ROWS
    ]
    assert Counter(result_df.collect()) == Counter(expected)


def test_payloads_are_deduplicated_by_digest(spark, archive):
    payloads = {(row[2] or "").encode() for row in ROWS}
    stored = spark.read.parquet(f"{archive}/payloads").collect()
    assert sorted(stored) == sorted(
        (sha256(body).hexdigest(), body) for body in payloads
    )


def test_exported_files_parse_and_revisit_payloads_are_empty(spark, archive, tmp_path):
    warc.write_warc(warc.read_archive(spark, archive), str(tmp_path / "files"))
    parsed = warc.read_warc(spark, str(tmp_path / "files")).collect()
    expected = [
        (row[2] or "").encode() if row[3] == "response" else b"" for row in ROWS
    ]
    assert sorted(row.payload for row in parsed) == sorted(expected)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256))
    http_response = b"HTTP/1.0 200 Gut\xfc\r\nContent-Length: 1\r\n\r\n" + body
    records = [
        b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length:256 \r\n\r\n"
        + body
        + b"\r\n\r\n",
        b"WARC/1.0\r\nX-Note: \xff\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
        b"%s\r\n\r\n" % (len(http_response), http_response),
        b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_path = str(tmp_path / "archive")
    warc.archive_records(
        warc.read_warc(spark, str(tmp_path / "in.warc.gz")), archive_path
    )
    restored = warc.read_archive(spark, archive_path).collect()
    assert sorted(row.record for row in restored) == sorted(records)
    assert spark.read.parquet(f"{archive_path}/payloads").count() == 2


@pytest.mark.parametrize("fault", ["damaged", "missing"])
def test_read_archive_raises_on_corrupt_or_missing_payload(
    spark, archive, tmp_path, fault
):
    spark.read.parquet(f"{archive}/headers").write.parquet(str(tmp_path / "headers"))
    payloads_df = spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", lit(b"made up")
    )
    payloads_df.limit(0 if fault == "missing" else 99).write.parquet(
        str(tmp_path / "payloads")
    )
    with pytest.raises(Exception, match=f"{fault} payload"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()
