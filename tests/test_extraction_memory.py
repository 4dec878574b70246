"""Test that extraction bounds the records held in Python memory. All pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, rpad

from shelflake.functions.markup import Field, RecordScanner
from shelflake.operators import extraction
from shelflake.plans.registry import get_queries
from tests.rows import card, make_response, run, write_tables

PAGES = 600

QUERIES = {
    "ingest_catalogue": PAGES,
    "json_preview": 3,
    "extract_price_text": PAGES,
    "stamp_provenance": PAGES,
}


def test_python_memory_does_not_scale_with_batch_size():
    scanner = RecordScanner("article", [Field("title", "h3")])
    arrow_type = pa.list_(pa.struct([("title", pa.string())]))

    def measure_peak_memory(page_count: int) -> int:
        pages = pa.array(["<article><h3>" + "x" * 2000] * page_count + [None])
        tracemalloc.start()
        records = extraction.scan_batch(scanner, pages, arrow_type)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert records.to_pylist() == [[{"title": "x" * 2000}]] * page_count + [[]]
        return peak_bytes

    assert measure_peak_memory(2000) < 2 * measure_peak_memory(200)


@pytest.mark.parametrize("name", QUERIES)
def test_query_releases_records_from_processed_pages(
    spark, tmp_path, monkeypatch, name
):
    class TrackedRecords(list):
        alive = 0

        def __init__(self, records):
            super().__init__(records)
            TrackedRecords.alive += 1
            if TrackedRecords.alive > 200:
                raise MemoryError("the records of too many pages are held at once")

        def __del__(self):
            TrackedRecords.alive -= 1

    class TrackingScanner(RecordScanner):
        def scan(self, pages):
            return map(TrackedRecords, RecordScanner.scan(self, pages))

    monkeypatch.setattr(extraction, "RecordScanner", TrackingScanner)
    pages = [make_response(1, page + 1) for page in range(PAGES)]
    data_dir = write_tables(
        tmp_path, fetched_pages=pages, crawl_runs=[run(1, max_pages=PAGES)]
    )
    assert len(get_queries()[name](spark, data_dir).collect()) == QUERIES[name]


def test_arrow_batch_size_is_bounded_for_large_pages(spark):
    @arrow_udf("long")
    def batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([pages.nbytes] * len(pages))

    pages_df = spark.range(0, 3000, 1, 1).select(rpad("id", 10_000, "x").alias("html"))
    sizes_df = extraction.materialize_extracted(
        pages_df.select(batch_bytes("html").alias("size"))
    )
    row_count, max_batch_bytes = sizes_df.agg(count("*"), F.max("size")).first()
    assert row_count == 3000 and max_batch_bytes < 5_000_000
