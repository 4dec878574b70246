"""Schema discovery: register the lake's folders as catalog tables and keep their schemas current.

Discovery state is stored in the zone's ``_discoveries`` folder. The next run uses it to read only
what has changed, and to restore the table if it is missing from the catalog.
"""

import logging
from datetime import UTC, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelflake.functions.times import upload_date
from shelflake.operators import schema_drift
from shelflake.schemas import DAY_COLUMNS, RAW_FIELDS
from shelflake.sources import catalog, curated_zone, raw_table, raw_zone
from shelflake.sources.catalog import CURATED_TABLE, DATABASE, RAW_TABLE
from shelflake.sources.commits import Journal
from shelflake.sources.compaction import finish_compaction
from shelflake.sources.raw_table import KeyTypes
from shelflake.sources.scratch import materialize
from shelflake.sources.storage import Folder

log = logging.getLogger(__name__)

# A file's modification time can precede the commit that makes it visible by up to this long.
_MAX_WRITE_DURATION = timedelta(days=1)

_EMPTY_DISCOVERY_STATE = {"types": {}, "days": {}}


def discover_raw(
    spark: SparkSession,
    zone: str,
    database: str = DATABASE,
    table: str = RAW_TABLE,
    *,
    by_file: bool = False,
) -> KeyTypes:
    """Register the raw zone with all its partitions and a schema merged across all its files.

    New keys become columns and types are widened. A key missing from the new files is logged and
    kept. A changed day partition is read in full. With ``by_file``, only its new files are read, at
    the cost of listing the zone. Returns the type of every key.
    """
    journal = _open_discovery_journal(spark, zone)
    version, entry = journal.latest()
    state = entry or _EMPTY_DISCOVERY_STATE
    # Compute the watermark before registering partitions, so that it never covers an unread file.
    watermark, is_new = (
        _compute_file_watermark(spark, zone, state.get("files"))
        if by_file
        else (None, lit(True))
    )
    lines_df = raw_table.register_lines_table(spark, zone, database, table)

    usage_by_day = raw_table.get_usage_by_day(spark, zone, database, table)
    unchanged_days = [
        folder
        for folder, usage in usage_by_day.items()
        if state["days"].get(folder) == usage
    ]

    types = state["types"]
    if len(unchanged_days) < len(usage_by_day):
        inferred_types = _infer_key_types(
            lines_df.filter(
                is_new & ~raw_zone.day_partition_path().isin(unchanged_days)
            )
        )
        types = _merge_key_types(types, inferred_types)
        for key in sorted(types.keys() - inferred_types.keys()):
            log.warning(
                "key %r of %s.%s is in no new file; it is kept", key, database, table
            )
        journal.write(
            version + 1, {"types": types, "days": usage_by_day, "files": watermark}
        )
    raw_table.register_records_view(spark, database, table, types)
    return types


def evolve_raw_schema(
    spark: SparkSession, zone: str, database: str = DATABASE, table: str = RAW_TABLE
) -> DataFrame:
    """Evolve the raw table's schema day by day, and return the change log.

    All days are profiled in one pass. New columns and type changes are applied to the table in date
    order; missing columns are only logged.
    """
    lines_df = raw_table.register_lines_table(spark, zone, database, table)
    counts_df = schema_drift.key_counts(lines_df, *DAY_COLUMNS).withColumn(
        "upload_date", upload_date()
    )
    changes_df = materialize(
        schema_drift.detect_schema_changes(materialize(counts_df, "keys")), "changes"
    )
    journal = _open_discovery_journal(spark, zone)
    version, entry = journal.latest()
    state = entry or _EMPTY_DISCOVERY_STATE

    is_missing = col("change") == "missing"
    # Safe to collect: each column is added once and widened at most twice.
    changes_to_apply = changes_df.filter(~is_missing).orderBy("upload_date").collect()
    types = state["types"]
    for _, day_changes in groupby(
        changes_to_apply, key=lambda change: change.upload_date
    ):
        types = _merge_key_types(
            types, {change.column_name: change.data_type for change in day_changes}
        )
        raw_table.register_records_view(spark, database, table, types)
    journal.write(version + 1, {**state, "types": types})

    for key, day_count in (
        changes_df.filter(is_missing).groupBy("column_name").count().collect()
    ):
        log.warning(
            "key %r of %s.%s is missing on %d days; it is kept",
            key,
            database,
            table,
            day_count,
        )
    return changes_df


def discover_curated(
    spark: SparkSession, zone: str, database: str = DATABASE, table: str = CURATED_TABLE
) -> None:
    """Register the curated zone with the schema of its files, and add new partitions."""
    Folder(spark, zone).create()
    finish_compaction(spark, zone)
    journal = _open_discovery_journal(spark, zone)
    now = datetime.now(UTC)
    version, entry = journal.latest()
    known_schema = StructType.fromJson(entry["schema"]) if entry else StructType()
    since = datetime.fromisoformat(entry["at"]) - _MAX_WRITE_DURATION if entry else None
    inferred_schema = curated_zone.read_merged_schema(spark, zone, since)
    schema = StructType(
        list(
            {field.name: field for field in [*known_schema, *inferred_schema]}.values()
        )
    )
    journal.write(version + 1, {"schema": schema.jsonValue(), "at": now.isoformat()})
    partition_by = [curated_zone.BAND_COLUMN]
    catalog.register_external_table(
        spark, database, table, zone, "parquet", schema, partition_by
    )


def _open_discovery_journal(spark: SparkSession, zone: str) -> Journal:
    return Journal(spark, f"{zone}/_discoveries")


def _compute_file_watermark(
    spark: SparkSession, zone: str, previous: dict | None
) -> tuple[dict, Column]:
    """Return the zone's file watermark and a filter matching all files added since ``previous``.

    Old files are identified by modification time. If a file arrives with an old timestamp or is
    deleted, the digest of the old files changes and every file is treated as new. Spark lists the
    files without opening them.
    """
    Folder(spark, zone).create()
    modified_ms = unix_millis("_metadata.file_modification_time")
    file_hash = xxhash64("path", "length")
    is_new = modified_ms > previous["newest"] if previous else lit(True)
    files_df = spark.read.format("binaryFile").load(zone, recursiveFileLookup=True)
    max_modified_ms, digest, old_files_digest = files_df.select(
        zeroifnull(F.max(modified_ms)),
        bit_xor(file_hash),
        bit_xor(when(~is_new, file_hash)),
    ).first()
    digest_matches = previous and old_files_digest == previous["digest"]
    return {"newest": max_modified_ms, "digest": digest}, (
        is_new if digest_matches else lit(True)
    )


def _infer_key_types(lines_df: DataFrame) -> KeyTypes:
    """Infer each key's type and collect the result, since the catalog needs the full schema."""
    rows = schema_drift.key_types(lines_df).dropna(subset="column_name").collect()
    return {row.column_name: row.data_type for row in rows}


def _merge_key_types(known_types: KeyTypes, inferred_types: KeyTypes) -> KeyTypes:
    """Merge and widen types. Known keys keep their order; new ones follow, raw fields first."""
    expected_keys = [key for key in RAW_FIELDS if key in inferred_types]
    keys = dict.fromkeys([*known_types, *expected_keys, *sorted(inferred_types)])
    return {
        key: schema_drift.widen(known_types.get(key), inferred_types.get(key))
        for key in keys
    }
