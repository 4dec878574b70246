"""Catalog table and view for the raw zone.

``<table>_lines`` is a partitioned table of unparsed lines. ``<table>`` is a typed view of the lines
that parse as records. Corrupt lines therefore never appear as all-null rows, and a schema change
only replaces the view, atomically.
"""

import re
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions import json_lines
from shelflake.functions.quoting import quote_name
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS
from shelflake.sources.catalog import (
    list_partition_paths,
    read_catalog_table,
    register_external_table,
)
from shelflake.sources.raw_zone import LINE_OPTIONS, LINE_SCHEMA
from shelflake.sources.storage import Folder

# Maps each JSON key to its type, or to None if all of its values have been null.
KeyTypes = dict[str, str | None]

# Members of nested values stay JSON strings, so nested schema drift never changes the table.
_COLUMN_TYPES = {
    None: "string",
    "array": "array<string>",
    "struct": "map<string,string>",
}


def get_lines_table_name(table: str) -> str:
    """Return the name of the lines table that backs a raw table."""
    return f"{table}_lines"


def register_lines_table(
    spark: SparkSession, zone_path: str, database: str, table: str
) -> DataFrame:
    """Create or refresh the lines table and all its partitions, and return it."""
    lines_table = get_lines_table_name(table)
    register_external_table(
        spark,
        database,
        lines_table,
        zone_path,
        "text",
        LINE_SCHEMA,
        DAY_COLUMNS,
        LINE_OPTIONS,
    )
    return read_catalog_table(spark, database, lines_table)


def get_usage_by_day(
    spark: SparkSession, zone_path: str, database: str, table: str
) -> dict[str, list[int]]:
    """Return the file count and size in bytes of each registered day partition.

    The zone is append-only, so a partition with the same file count and size has not changed.
    """
    zone_folder = Folder(spark, zone_path)
    partition_paths = list_partition_paths(spark, database, get_lines_table_name(table))
    return {path: list(zone_folder.usage(path)) for path in partition_paths}


def register_records_view(
    spark: SparkSession, database: str, table: str, key_types: KeyTypes
) -> None:
    """Create or replace the records view, with one column per key in ``key_types``."""
    column_types = {
        key: _COLUMN_TYPES.get(key_type, key_type)
        for key, key_type in key_types.items()
    }
    parse_expr = json_lines.parse_unless_compact(
        "line", json_lines.parse_json_record("line", column_types)
    )
    field_exprs = json_lines.extract_record_fields(
        "line", "mark", "record", column_types
    )
    columns = [
        f"{expr} AS `{name}`"
        for expr, name in zip(field_exprs, column_names(key_types))
    ]
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quote_name(database, table)} AS
        SELECT {", ".join([*columns, *DAY_COLUMNS])}
        FROM {quote_name(database, get_lines_table_name(table))}
        LATERAL VIEW {parse_expr} parsed AS mark, record
        WHERE mark IS NULL OR record IS NOT NULL
        """)


def column_names(keys: Iterable[str]) -> list[str]:
    """Sanitize JSON keys into column names, suffixing case-insensitive collisions (``Title_2``)."""
    used_names = {*DAY_COLUMNS, *RAW_FIELDS}
    names = []
    for key in keys:
        name = sanitized = re.sub(r"\W", "_", key, flags=re.ASCII) or "_"
        if key not in RAW_FIELDS and sanitized.lower() in used_names:
            name = next(
                f"{sanitized}_{n}"
                for n in count(2)
                if f"{sanitized}_{n}".lower() not in used_names
            )
        used_names.add(name.lower())
        names.append(name)
    return names
