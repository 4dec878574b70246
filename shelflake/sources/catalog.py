"""Register directories as tables in the Spark catalog so they can be queried by name."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflake.functions.quoting import quote_name, quote_sql_string
from shelflake.sources.storage import Folder

log = logging.getLogger(__name__)

# Default names in the catalog.
DATABASE = "books_db"
RAW_TABLE = "raw_books"
CURATED_TABLE = "curated_books"
DATED_TABLE = "curated_books_by_day"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist."""
    location_clause = (
        f" LOCATION {quote_sql_string(Folder(spark, location).uri())}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{location_clause}")


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a registered table or view."""
    return spark.table(quote_name(database, table))


def describe_table(spark: SparkSession, qualified_name: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as ``Type``, ``Provider`` and ``Location``."""
    return {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
    }


def list_partition_paths(spark: SparkSession, database: str, table: str) -> list[str]:
    """List a table's registered partitions as paths relative to its location."""
    partitions_df = spark.sql(f"SHOW PARTITIONS {quote_name(database, table)}")
    return [row.partition for row in partitions_df.collect()]


def drop_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    partitions: Sequence[Mapping[str, str]],
) -> None:
    """Drop an external table's partitions from the catalog without deleting data files."""
    if partition_specs := ", ".join(map(_format_partition_spec, partitions)):
        spark.sql(
            f"ALTER TABLE {quote_name(database, table)} DROP IF EXISTS {partition_specs}"
        )


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or update an external table at ``location`` and recover its partitions.

    New columns and type changes are applied. Existing columns missing from ``schema`` are logged
    and retained. Only catalog metadata changes; data files are not modified.
    """
    create_database(spark, database)
    qualified_name = quote_name(database, table)
    folder = Folder(spark, location)
    folder.create()
    columns = _column_types(schema)
    if spark.catalog.tableExists(qualified_name):
        columns = _alter_or_drop(spark, qualified_name, columns, folder.uri())

    table_options = {**(options or {}), "path": folder.uri()}
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {qualified_name} ({_format_columns_ddl(columns)})
        USING {file_format}
        OPTIONS ({", ".join(f"{key} {quote_sql_string(value)}" for key, value in table_options.items())})
        {partition_clause}
        """)
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)


def register_partitions(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    root: str,
    partitions: Mapping[str, Mapping[str, str]],
    partition_by: Sequence[str],
) -> None:
    """Register a Parquet table containing exactly the given partitions.

    ``partitions`` maps directories relative to ``root`` to their partition values.
    """
    qualified_name = quote_name(database, table)
    root_uri = Folder(spark, root).uri()
    # A new, empty location forces the table to be recreated, clearing its registered partitions.
    location = f"{root}/_registered/{uuid4().hex}"
    register_external_table(
        spark, database, table, location, "parquet", schema, partition_by
    )
    partition_clauses = [
        f"{_format_partition_spec(values)} LOCATION {quote_sql_string(f'{root_uri}/{partition_dir}')}"
        for partition_dir, values in partitions.items()
    ]
    if partition_clauses:
        spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(partition_clauses)}")


def _alter_or_drop(
    spark: SparkSession, qualified_name: str, new_types: dict[str, str], location: str
) -> dict[str, str]:
    """Add new columns to an external table and return the merged column-to-type mapping.

    Spark cannot change a file-based table's column types or relocate its partitions with it. If a
    type or the location has changed, the catalog entry is dropped for the caller to recreate.
    """
    metadata = describe_table(spark, qualified_name)
    if metadata.get("Type") != "EXTERNAL":
        raise ValueError(f"{qualified_name} exists and is not an external table")

    old_types = _column_types(spark.table(qualified_name).schema)
    for missing_column in sorted(old_types.keys() - new_types.keys()):
        log.warning(
            "column %s of %s is in no file any more; it is kept",
            missing_column,
            qualified_name,
        )

    type_changed = any(
        old_types[column] != new_types[column]
        for column in old_types.keys() & new_types.keys()
    )
    location_changed = Folder(spark, metadata["Location"]).uri() != location
    if type_changed or location_changed:
        spark.sql(f"DROP TABLE {qualified_name}")
    elif added_columns := {
        column: dtype for column, dtype in new_types.items() if column not in old_types
    }:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD COLUMNS ({_format_columns_ddl(added_columns)})"
        )
    return old_types | new_types


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _format_columns_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_name(column)} {dtype}" for column, dtype in columns.items()
    )


def _format_partition_spec(values: Mapping[str, str]) -> str:
    pairs = (
        f"{quote_name(column)} = {quote_sql_string(value)}"
        for column, value in values.items()
    )
    return f"PARTITION ({', '.join(pairs)})"
