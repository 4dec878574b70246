"""Schema inference and schema drift detection for JSON lines.

Inference is a single aggregation over the top-level keys. All downstream steps work on one row per
key, or per key and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    lag,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from shelflake.functions.json_lines import (
    COMPACT_FIELD_TYPES,
    infer_value_type,
    extract_members,
    parse_json_line,
    parse_unless_compact,
)
from shelflake.sources.scratch import materialize

_NUMERIC_TYPES = ("bigint", "double")


def widen(known: str | None, found: str | None) -> str | None:
    """Return the narrowest common supertype. ``None`` represents an all-null column."""
    if known is None or found is None or known == found:
        return known or found
    return "double" if {known, found} == set(_NUMERIC_TYPES) else "string"


def _widest_type(types: Column) -> Column:
    """Apply the :func:`widen` rules to an array of distinct types."""
    return (
        when(size(types) <= 1, get(types, 0))
        .when(array_sort(types) == lit(list(_NUMERIC_TYPES)), "double")
        .otherwise("string")
    )


def _deduplicate_map_entries(record: Column) -> Column:
    """Return a map's entries, keeping only the last per key, since JSON allows duplicate keys."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def key_counts(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``values`` by ``group_cols``, ``column_name`` and value type (``kind``).

    ``records`` counts each record under its first key only, so its sum is the number of records.
    A record without keys has a null ``column_name``. Compact lines all share one schema, so they
    are counted without parsing and the count is then expanded to one row per key.
    """
    parsed = expr(
        parse_unless_compact("line", parse_json_line("line", "map<string,string>"))
    )
    is_compact = col("mark").isNull()
    entries = posexplode_outer(_deduplicate_map_entries(col("record"))).alias(
        "index", "entry"
    )
    compact_keys = [
        struct(lit(key), lit(value_type), col("records") * int(index == 0))
        for index, (key, value_type) in enumerate(COMPACT_FIELD_TYPES.items())
    ]
    keys_schema = "array<struct<column_name: string, kind: string, records: bigint>>"
    parsed_key = array(struct("column_name", "kind", "records"))
    keys = when(is_compact, array(*compact_keys).cast(keys_schema)).otherwise(
        parsed_key
    )
    value_type = expr(infer_value_type("entry.value")).alias("kind")
    return (
        lines.select(*group_cols, parsed.alias("mark", "record"))
        .filter(is_compact | col("record").isNotNull())
        .select(*group_cols, "mark", entries)
        .groupBy(*group_cols, "mark", col("entry.key").alias("column_name"), value_type)
        .agg(
            count("*").alias("values"),
            count_if(zeroifnull("index") == 0).alias("records"),
        )
        .select(*group_cols, "values", inline(keys))
        .groupBy(*group_cols, "column_name", "kind")
        .agg(F.sum("values").alias("values"), F.sum("records").alias("records"))
    )


def key_types(lines: DataFrame) -> DataFrame:
    """Return each key's ``data_type`` (null if all its values are null) and non-null count."""
    return (
        key_counts(lines)
        .groupBy("column_name")
        .agg(
            _widest_type(collect_set("kind")).alias("data_type"),
            F.sum(when(col("kind").isNotNull(), col("values")).otherwise(0)).alias(
                "filled"
            ),
            F.sum("records").alias("records"),
        )
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each key's type, with non-null (``filled``) and null/absent (``unfilled``) counts."""
    key_types_df = materialize(key_types(lines), "keys")
    total_records = key_types_df.agg(F.sum("records")).scalar()
    return key_types_df.dropna(subset="column_name").select(
        "column_name",
        coalesce("data_type", lit("string")).alias("data_type"),
        "filled",
        (total_records - col("filled")).alias("unfilled"),
    )


def detect_schema_changes(daily_counts_df: DataFrame) -> DataFrame:
    """Detect daily schema changes from :func:`key_counts` grouped by ``upload_date``.

    A column is ``added`` on the first day it has a non-null value, ``retyped`` when a day's values
    widen its type, and ``missing`` on each later day that has records but no non-null value for it.
    """
    non_null_df = daily_counts_df.filter(col("kind").isNotNull())
    daily_types_df = non_null_df.groupBy("column_name", "upload_date").agg(
        collect_set("kind").alias("kinds")
    )
    dates_df = daily_counts_df.select("upload_date").distinct()
    first_seen_df = non_null_df.groupBy("column_name").agg(
        F.min("upload_date").alias("since")
    )
    date_spine_df = (
        first_seen_df.withColumn("until", dates_df.agg(F.max("upload_date")).scalar())
        .select("column_name", explode(sequence("since", "until")).alias("upload_date"))
        .join(dates_df, "upload_date", "left_semi")
    )

    column_window = Window.partitionBy("column_name").orderBy("upload_date")
    cumulative_types = array_distinct(flatten(collect_set("kinds").over(column_window)))
    previous_type = lag("data_type").over(column_window)
    change = (
        when(previous_type.isNull(), "added")
        .when(col("kinds").isNull(), "missing")
        .when(previous_type != col("data_type"), "retyped")
    )
    return (
        date_spine_df.join(daily_types_df, ["column_name", "upload_date"], "left")
        .withColumn("data_type", _widest_type(cumulative_types))
        .select("upload_date", "column_name", change.alias("change"), "data_type")
        .filter(col("change").isNotNull())
    )


def infer_nested_types(lines: DataFrame) -> dict[tuple[str | None, ...], str | None]:
    """Infer the type of every nested field path. ``None`` in a path denotes array elements.

    Each nesting level takes one pass over the distinct objects and arrays of its parent level.
    """
    record = explode(expr(parse_json_line("line", "map<string,string>"))).alias(
        "record"
    )
    members_df = lines.select(record).select(
        inline(_deduplicate_map_entries(col("record")))
    )
    values_df = members_df.select(array("key").alias("path"), "value")
    types = {}
    while True:
        value_type = expr(infer_value_type("value"))
        nested_value = when(value_type.isin("struct", "array"), col("value"))
        level_df = values_df.select(
            "path", value_type.alias("kind"), nested_value.alias("value")
        ).distinct()
        level_df = materialize(level_df, "nested-values")
        level_types = (
            level_df.groupBy("path").agg(_widest_type(collect_set("kind"))).collect()
        )
        types |= {tuple(path): data_type for path, data_type in level_types}
        if not any(data_type in ("struct", "array") for _, data_type in level_types):
            return types
        members_df = level_df.select("path", inline(expr(extract_members("value"))))
        values_df = members_df.select(
            array_append("path", col("key")).alias("path"), "value"
        )
