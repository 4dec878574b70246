"""Publish plain, typed catalog tables that any SQL engine or dashboard can read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflake.functions.quoting import quote_name
from shelflake.operators import mart, records, schema_drift
from shelflake.schemas import DAY_COLUMNS
from shelflake.sources import raw_zone
from shelflake.sources.catalog import DATABASE, read_catalog_table
from shelflake.sources.raw_table import column_names
from shelflake.sources.snapshots import SnapshotTable

TYPED_RAW_TABLE = "raw_books_typed"

_FieldPath = tuple[str | None, ...]


def publish_typed_raw(
    spark: SparkSession, zone: str, target: str, database: str = DATABASE
) -> DataFrame:
    """Write the raw zone as Parquet partitioned by day, inferring top-level and nested types.

    Corrupt lines are skipped, and a rerun overwrites the table. Returns the table as read from the
    catalog.
    """
    lines_df = raw_zone.read_lines(spark, zone)
    types = schema_drift.infer_nested_types(lines_df) or {("title",): None}
    keys = _get_child_keys((), types)
    source_types = {
        key: _build_column_type((key,), types, plain_names=False) for key in keys
    }
    names = column_names(keys)
    target_types = [_build_column_type((key,), types, plain_names=True) for key in keys]
    columns = [
        col(name).cast(data_type) for name, data_type in zip(names, target_types)
    ]
    typed_df = records.parse_records(lines_df, source_types, names).select(
        *columns, *DAY_COLUMNS
    )
    table = SnapshotTable(spark, target, partition_by=DAY_COLUMNS)
    table.overwrite(typed_df)
    table.register(database, TYPED_RAW_TABLE)
    return read_catalog_table(spark, database, TYPED_RAW_TABLE)


def publish_mart(
    raw_df: DataFrame, shops_df: DataFrame, target: str, database: str = DATABASE
) -> mart.StarSchema:
    """Rebuild the star schema under ``target``, and return its tables as read from the catalog.

    Nothing is overwritten unless every fact matches exactly one row in each dimension, and the
    catalog is updated only after all four tables are written.
    """
    spark = raw_df.sparkSession
    star = mart.build_star_schema(raw_df, shops_df)
    if invalid_dimensions := mart.find_invalid_dimensions(star):
        raise ValueError(
            f"facts do not match exactly one row of {', '.join(invalid_dimensions)}"
        )
    tables = {name: SnapshotTable(spark, f"{target}/{name}") for name in star._fields}
    for table, df in zip(tables.values(), star):
        table.overwrite(df)
    for name, table in tables.items():
        table.register(database, name)
    return mart.StarSchema(
        *(read_catalog_table(spark, database, name) for name in tables)
    )


def _get_child_keys(
    path: _FieldPath, types: Mapping[_FieldPath, str | None]
) -> list[str]:
    """Return the keys directly under ``path``.

    Lowercase identifiers sort first, so ``code`` keeps its name when it collides with ``Code``.
    """
    keys = [
        field_path[-1]
        for field_path in types
        if field_path[:-1] == path and field_path[-1] is not None
    ]
    return sorted(
        keys, key=lambda key: (not (key.isidentifier() and key.islower()), key)
    )


def _build_column_type(
    path: _FieldPath, types: Mapping[_FieldPath, str | None], plain_names: bool
) -> str:
    """Build the DDL type string for the field at ``path``.

    Struct fields use their JSON keys, or sanitized unique names if ``plain_names`` is set.
    """
    data_type = types.get(path) or "string"
    if data_type == "array":
        return f"array<{_build_column_type((*path, None), types, plain_names)}>"
    if data_type != "struct":
        return data_type
    keys = _get_child_keys(path, types)
    fields = [
        f"{quote_name(name)}: {_build_column_type((*path, key), types, plain_names)}"
        for name, key in zip(column_names(keys) if plain_names else keys, keys)
    ]
    # Parquet cannot store a struct without fields.
    return f"struct<{', '.join(fields)}>" if fields else "map<string,string>"
