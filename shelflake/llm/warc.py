"""A content-addressed archive of WARC records.

A record consists of a ``header``, the exact bytes before its payload (WARC fields, then any HTTP
fields), and a ``payload``. The archive stores two Parquet tables: headers with the SHA-256 digest
of their payload, and payloads deduplicated by digest. A join restores the records byte for byte.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    format_string,
    length,
    lit,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    substring_index,
    when,
    xxhash64,
)

from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize, scratch_scope, store

# Below this size a revisit record would be longer than the payload it saves.
MIN_REVISIT_BYTES = 100

_BLANK_LINE = "\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**23


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a new archive with a record for each row of ``page_id``, ``url`` and ``html``.

    The payload is the full HTML in UTF-8, or empty if null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the lowest ``page_id`` becomes the response record and the rest become
    revisit records. A row without an id is always a response, and duplicate rows produce duplicate
    records. A null URL becomes ``about:blank``, and whitespace in URLs is escaped. Empty input
    produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = _with_digest(pages.select("page_id", "url", payload.alias("payload")))
    with scratch_scope(pages.sparkSession):
        size = length("payload").alias("size")
        index = materialize(
            pages.select("page_id", "url", "digest", size), "page-digests"
        )
        originals = (
            index.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .filter(col("original") < col("last"))
        )
        header = _build_page_header(captured_at or datetime.now(UTC)).alias("header")
        headers = join_summary(index, originals, ["digest"], "left").select(
            header, "digest"
        )
        _write_archive(headers, pages, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from ``header`` and ``payload`` rows, as :func:`read_warc` returns."""
    records = _with_digest(records.select("header", "payload"))
    _write_archive(records.select("header", "digest"), records, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` as its original bytes, with its ``header``, ``payload`` and ``digest``.

    For a revisit of an archived page, ``payload`` holds the referenced content even though
    ``record`` omits it. Digests are verified, and a missing or corrupt payload fails the read.
    """
    headers = spark.read.schema("header binary, digest string").parquet(
        f"{path}/headers"
    )
    payloads = spark.read.schema("digest string, payload binary").parquet(
        f"{path}/payloads"
    )
    verified_payload = _validate_column(
        "payload", sha2("payload", 256) == col("digest"), "damaged payload "
    )
    joined = headers.join(payloads.select("digest", verified_payload), "digest", "left")
    required_payload = _validate_column(
        "payload", col("payload").isNotNull(), "missing payload "
    )

    header = col("header")
    fields_length = octet_length(substring_index(header.cast("string"), _BLANK_LINE, 1))
    expected_length = (
        fields_length
        + len(_BLANK_LINE)
        + extract_warc_field("Content-Length").cast("long")
    )
    block = when(length(header) < expected_length, concat(header, "payload")).otherwise(
        header
    )
    record = concat(block, lit(_BLANK_LINE.encode()))
    return joined.select("header", "digest", required_payload).withColumn(
        "record", record
    )


def extract_warc_field(name: str) -> Column:
    """Extract a WARC field's value from the ``header`` column, or null if it is missing."""
    fields = substring_index(col("header").cast("string"), _BLANK_LINE, 1)
    value = regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1)
    return nullif(rtrim(value), lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id written by :func:`archive_pages`, else null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory of standard WARC files, one per task."""
    unterminated = substring("record", 1, length("record") - len(_BLANK_LINE))
    lines = records.select(unterminated.cast("string"))
    lines.write.text(path, compression=compression, lineSep=_BLANK_LINE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in plain or gzipped WARC files.

    Each task loads one whole file at a time, which Spark limits to 2 GB. A malformed file fails
    the read.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read_files, "header binary, payload binary")


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", sha2("payload", 256))


def _validate_column(name: str, condition: Column, error_prefix: str) -> Column:
    error = raise_error(concat(lit(error_prefix), "digest"))
    return when(condition, col(name)).otherwise(error).alias(name)


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write payloads before headers, so that an archive with headers is always complete.

    Payloads are partially deduplicated before the shuffle, and an independent checksum detects
    digest collisions.
    """
    checksums_match = (F.min("checksum") == F.max("checksum")).alias("same")
    deduplicated = (
        payloads.withColumn("checksum", xxhash64("payload"))
        .groupBy("digest")
        .agg(first("payload").alias("payload"), checksums_match)
    )
    verified_payload = _validate_column(
        "payload", col("same"), "different payloads share the digest "
    )
    store(deduplicated.select("digest", verified_payload), f"{path}/payloads")
    store(headers, f"{path}/headers")


def _build_page_header(captured_at: datetime) -> Column:
    def build_record_id(id_col: str) -> Column:
        return format_string("<urn:page:%s:%s>", id_col, substring("digest", 1, 16))

    is_revisit = coalesce(col("page_id") > col("original"), lit(False))
    http_header = format_string(_HTTP_HEADER_TEMPLATE + _BLANK_LINE, "size")
    target_uri = regexp_replace(
        coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(warc_header, lit(_BLANK_LINE), http_header).cast("binary")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (file.as_py() for batch in batches for file in batch["content"]):
        stream = BytesIO(content)
        is_gzip = content.startswith(b"\x1f\x8b")
        for header, payload in _parse_records(
            gzip.GzipFile(fileobj=stream) if is_gzip else stream
        ):
            rows.append({"header": header, "payload": payload})
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = _BLANK_LINE.encode()
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError("not the start of a WARC record")
        while not warc_header.endswith(blank_line) and (line := stream.readline()):
            warc_header += line
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(blank_line)) != blank_line:
            raise ValueError("a WARC record does not have its stated length")
        is_http = re.search(rb"(?i)\ncontent-type:[ \t]*application/http", warc_header)
        http_header, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield warc_header + http_header + separator, payload
