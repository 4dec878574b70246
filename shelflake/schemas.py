"""Schemas for the input tables and data lake zones."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw record fields, raw partition columns and curated columns, each in storage order.
RAW_RECORD_SCHEMA = _schema(
    title=_STRING,
    price_raw=_STRING,
    rating=_INT,
    availability=_STRING,
    detail_url=_STRING,
    page=_INT,
    scraped_at=_STRING,
)
UPLOAD_DAY_SCHEMA = _schema(year=_STRING, month=_STRING, day=_STRING)
CURATED_SCHEMA = _schema(
    title=_STRING,
    rating=_INT,
    availability=_STRING,
    detail_url=_STRING,
    source_page=_INT,
    scraped_at=_STRING,
    price_gbp=_DOUBLE,
    in_stock=_BOOLEAN,
    price_category=_STRING,
    processed_at=_TIMESTAMP,
    rating_band=_STRING,
)

RAW_FIELDS = tuple(RAW_RECORD_SCHEMA.names)
DAY_COLUMNS = tuple(UPLOAD_DAY_SCHEMA.names)

INPUT_SCHEMAS = {
    "shops": _schema(shop_id=_LONG, host=_STRING),
    "crawl_runs": _schema(
        run_id=_LONG,
        shop_id=_LONG,
        base_url=_STRING,
        max_pages=_INT,
        delay_s=_DOUBLE,
        dry_run=_BOOLEAN,
        started_at=_TIMESTAMP,
        ended_at=_TIMESTAMP,
    ),
    "fetched_pages": _schema(
        run_id=_LONG, page=_INT, status=_INT, html=_STRING, fetched_at=_TIMESTAMP
    ),
    "raw_files": _schema(
        file_id=_LONG, run_id=_LONG, uploaded_at=_TIMESTAMP, body=_STRING
    ),
    "job_bookmarks": _schema(
        file_id=_LONG, attempt_id=_LONG, read_at=_TIMESTAMP, committed_at=_TIMESTAMP
    ),
    "raw_books": StructType(
        [*_schema(run_id=_LONG, shop_id=_LONG), *RAW_RECORD_SCHEMA, *UPLOAD_DAY_SCHEMA]
    ),
    "pages": _schema(page_id=_LONG, url=_STRING, html=_STRING),
}
