"""Extract records from a table of HTML pages using site-specific selectors."""

from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelflake.functions.markup import Field, RecordScanner
from shelflake.functions.text import strip_whitespace
from shelflake.session import SMALL_BATCH_SETTINGS, temporary_settings
from shelflake.sources.scratch import materialize

# Values take several times more memory as Python objects, so limit the pages held at once.
PAGES_PER_CHUNK = 64


def scan_batch(
    scanner: RecordScanner, pages: pa.Array, arrow_type: pa.DataType
) -> pa.Array:
    """Extract the records of each page, converting them to Arrow in chunks."""
    page_records = scanner.scan(page.as_py() for page in pages)
    arrays = [pa.array([], arrow_type)]
    while chunk := list(islice(page_records, PAGES_PER_CHUNK)):
        arrays.append(pa.array(chunk, arrow_type))
    return pa.concat_arrays(arrays)


def find_records(html: Column, record_selector: str, fields: Sequence[Field]) -> Column:
    """Return an array with one struct of ``fields`` per record in a page; empty for a null page.

    Only the HTML is sent to Python, in Arrow batches, and only the extracted values are returned.
    """
    if not fields:
        raise ValueError("at least one field is needed")
    scanner = RecordScanner(record_selector, fields)
    arrow_type = pa.list_(pa.struct([(field.name, pa.string()) for field in fields]))
    spark_type = ArrayType(
        StructType([StructField(field.name, StringType()) for field in fields])
    )

    @arrow_udf(spark_type)
    def scan_pages(pages: pa.Array) -> pa.Array:
        records = scan_batch(scanner, pages, arrow_type)
        # Workers are reused across tasks, and Arrow would retain memory freed by earlier batches.
        pa.default_memory_pool().release_unused()
        return records

    return scan_pages(html)


def extract_records(
    pages: DataFrame, record_selector: str, fields: Sequence[Field], html: str = "html"
) -> DataFrame:
    """Return one row per record with its page's other columns, 1-based ``position`` and fields.

    Text values are trimmed; attribute values are not. Missing values are null.
    """
    passthrough_columns = [name for name in pages.columns if name != html]
    records = posexplode(find_records(col(html), record_selector, fields))

    def get_field_value(field: Field) -> Column:
        value = col("_record")[field.name]
        return (value if field.attribute else strip_whitespace(value)).alias(field.name)

    return pages.select(
        *passthrough_columns, records.alias("_index", "_record")
    ).select(
        *passthrough_columns,
        (col("_index") + 1).alias("position"),
        *map(get_field_value, fields),
    )


def materialize_extracted(rows: DataFrame) -> DataFrame:
    """Materialize extracted rows, limiting the batches sent to Python to a few megabytes."""
    with temporary_settings(rows.sparkSession, SMALL_BATCH_SETTINGS):
        return materialize(rows, "extracted")
