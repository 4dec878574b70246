"""Queries that read, validate and catalogue uploaded JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelflake.jobs.discover import discover_raw, evolve_raw_schema
from shelflake.jobs.publish import publish_typed_raw
from shelflake.jobs.upkeep import scan_raw_zone
from shelflake.operators import accounting, records, relational, schema_drift, sellers
from shelflake.plans.shared_sql import FILE_RECORDS, LINES, RAW_COLUMNS
from shelflake.plans.workspace import (
    create_populated_raw_zone,
    raw_books,
    create_scratch_database,
)
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS
from shelflake.sources.catalog import RAW_TABLE, read_catalog_table
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.tables import read_table

_KEY_VALUES = f"""(
    SELECT upload_date, e.key AS column_name,
           CASE e.type WHEN 'UBIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                WHEN 'OBJECT' THEN 'struct' ELSE nullif(lower(e.type), 'null') END AS kind
    FROM {FILE_RECORDS} r, json_each(r.record) e)"""
_WIDEST_TYPE = """CASE WHEN len(kinds) = 1 THEN kinds[1]
    WHEN list_sort(kinds) = ['bigint', 'double'] THEN 'double' ELSE 'string' END"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_lines(read_table(spark, data_dir, "raw_files"), "file_id")


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw zone's records with their upload date and quarantine corrupt lines."""
    raw_zone = create_populated_raw_zone(spark, data_dir)
    return scan_raw_zone(spark, raw_zone, scratch_folder(spark, "quarantine"))


RAW_TABLE_SCAN_SQL = f"SELECT {RAW_COLUMNS}, year, month, day FROM {FILE_RECORDS}"


def discover_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw zone as a catalog table and count that table's records per partition."""
    database = create_scratch_database(spark)
    discover_raw(spark, create_populated_raw_zone(spark, data_dir), database)
    raw_df = read_catalog_table(spark, database, RAW_TABLE)
    counts_df = raw_df.groupBy(*DAY_COLUMNS).agg(count("*").alias("records"))
    return counts_df.withColumn(
        "table_columns", lit(len(raw_df.columns) - len(DAY_COLUMNS))
    )


DISCOVER_RAW_TABLE_SQL = f"""
SELECT year, month, day, count(*) AS records,
       (SELECT count(DISTINCT column_name) FROM {_KEY_VALUES})::INT AS table_columns
FROM {FILE_RECORDS} GROUP BY 1, 2, 3"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for all raw files and report each column's completeness."""
    return schema_drift.infer_schema(_lines(spark, data_dir))


JSON_SCHEMA_INFERENCE_SQL = f"""
SELECT column_name, {_WIDEST_TYPE} AS data_type, filled,
       (SELECT count(*) FROM {FILE_RECORDS}) - filled AS unfilled
FROM (SELECT column_name, list_distinct(list(DISTINCT kind)) AS kinds, count(kind) AS filled
      FROM {_KEY_VALUES} GROUP BY 1)"""


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the raw table's schema to match its files and return each day's changes."""
    return evolve_raw_schema(
        spark,
        create_populated_raw_zone(spark, data_dir),
        create_scratch_database(spark),
    )


SCHEMA_EVOLUTION_SQL = f"""
WITH seen AS (SELECT DISTINCT * FROM {_KEY_VALUES} WHERE kind IS NOT NULL),
so_far AS (
    SELECT d.upload_date, column_name, list(DISTINCT kind) AS kinds,
           max(seen.upload_date) < d.upload_date AS is_missing
    FROM (SELECT DISTINCT upload_date FROM {FILE_RECORDS}) d
    JOIN seen ON seen.upload_date <= d.upload_date GROUP BY 1, 2),
typed AS (
    SELECT *, {_WIDEST_TYPE} AS data_type,
           lag(data_type) OVER (PARTITION BY column_name ORDER BY upload_date) AS earlier
    FROM so_far)
SELECT upload_date, column_name,
       CASE WHEN earlier IS NULL THEN 'added' WHEN is_missing THEN 'missing'
            WHEN earlier <> data_type THEN 'retyped' END AS change, data_type
FROM typed WHERE change IS NOT NULL"""


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw records with schema drift to fixed names and types, casting numeric strings."""
    return records.map_lines(_lines(spark, data_dir))


APPLY_MAPPING_SQL = rf"""
SELECT file_id, line_no, title, price_raw,
       try_cast(regexp_extract(record ->> 'rating', '^ *([+-]?\d+) *$', 1) AS INT) AS rating,
       availability, detail_url,
       try_cast(regexp_extract(record ->> 'page', '^ *([+-]?\d+) *$', 1) AS INT) AS source_page,
       scraped_at
FROM {FILE_RECORDS}"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw table with records from newly landed files, keeping duplicates."""
    landed_df = records.parse_file_records(
        read_table(spark, data_dir, "raw_files"), "run_id"
    )
    return relational.union_batches(
        raw_books(spark, data_dir).select(
            lit("table").alias("origin"), "run_id", *RAW_FIELDS
        ),
        landed_df.withColumn("origin", lit("file")),
    )


UNION_BATCHES_SQL = f"""
SELECT 'table' AS origin, run_id, {RAW_COLUMNS} FROM raw_books
UNION ALL SELECT 'file', run_id, {RAW_COLUMNS} FROM {FILE_RECORDS}"""


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line with its file ID, line number and first schema violation."""
    return records.find_schema_violations(_lines(spark, data_dir))


VALIDATE_RAW_LINES_SQL = rf"""
WITH fields AS (
    SELECT *, unnest({list(RAW_FIELDS)}) AS name, unnest(range({len(RAW_FIELDS)})) AS place
    FROM {LINES} WHERE regexp_matches(line, '[^\s\x0b]')),
checked AS (
    SELECT *, json_type(record, name) AS kind,
           CASE WHEN record IS NULL THEN 'not_an_object' WHEN kind IS NULL THEN 'missing_key'
                WHEN kind = 'NULL' THEN NULL
                WHEN name NOT IN ('rating', 'page') THEN if(kind = 'VARCHAR', NULL, 'wrong_type')
                WHEN kind NOT LIKE '%BIGINT' OR try_cast(record ->> name AS INT) IS NULL
                THEN 'wrong_type' END AS fault
    FROM fields)
SELECT file_id, line_no, fault, if(record IS NULL, NULL, name) AS field, line
FROM checked WHERE fault IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY fault, place) = 1"""


def expiring_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload dates that still have uncurated files, with their retention expiry dates."""
    files_df = read_table(spark, data_dir, "raw_files")
    return accounting.expiring_uploads(
        files_df, read_table(spark, data_dir, "job_bookmarks")
    )


EXPIRING_UPLOADS_SQL = """
WITH committed AS (SELECT file_id FROM job_bookmarks WHERE committed_at IS NOT NULL)
SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS upload_date, count(*) AS files,
       count(*) FILTER (file_id NOT IN (FROM committed)) AS uncurated_files,
       upload_date + 30 AS expires_on
FROM raw_files GROUP BY 1 HAVING uncurated_files > 0"""


def seller_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw files as a typed table, and report its offers by seller and tag."""
    raw_zone = create_populated_raw_zone(spark, data_dir)
    output_dir = scratch_folder(spark, "typed")
    typed_df = publish_typed_raw(
        spark, raw_zone, output_dir, create_scratch_database(spark)
    )
    return sellers.seller_tag_report(typed_df)
