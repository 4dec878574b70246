"""Parse JSON lines into records. A valid line contains exactly one JSON object."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_contains_key,
    posexplode,
    replace,
    split,
    struct,
    when,
)

from shelflake.functions import json_lines
from shelflake.operators.curation import BOOK_MAPPINGS, FieldMapping, apply_mapping
from shelflake.schemas import RAW_FIELDS, RAW_RECORD_SCHEMA

RAW_TYPES = {field.name: field.dataType.simpleString() for field in RAW_RECORD_SCHEMA}


def split_lines(files_df: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode ``body`` into one row per ``line``, with a 1-based ``line_no`` and ``keep_cols``."""
    lines = split(replace("body", lit("\r\n"), lit("\n")), "\n")
    numbered_df = files_df.select(
        *keep_cols, posexplode(lines).alias("line_no", "line")
    )
    return numbered_df.withColumn("line_no", col("line_no") + 1)


def _is_non_blank() -> Column:
    return col("line").startswith("{") | col("line").rlike(r"\S")


def _with_parsed_record(lines_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Drop blank lines and add a ``_parsed`` marker and, for parsed lines, the ``_record``."""
    parsed = F.expr(
        json_lines.parse_unless_compact(
            "line", json_lines.parse_json_record("line", types)
        )
    )
    return lines_df.filter(_is_non_blank()).select(
        "*", parsed.alias("_parsed", "_record")
    )


def _is_corrupt() -> Column:
    return col("_parsed").isNotNull() & col("_record").isNull()


def parse_records(
    lines_df: DataFrame,
    types: Mapping[str, str] = RAW_TYPES,
    aliases: Sequence[str] = (),
) -> DataFrame:
    """Replace ``line`` with one column per key of ``types``, renamed to ``aliases`` if given.

    Missing keys and values of the wrong type become null, except that string fields accept any
    value as its JSON text. Blank and corrupt lines are dropped.
    """
    keep_cols = [name for name in lines_df.columns if name != "line"]
    field_exprs = json_lines.extract_record_fields("line", "_parsed", "_record", types)
    fields = [
        F.expr(expr).alias(name) for name, expr in zip(aliases or types, field_exprs)
    ]
    return (
        _with_parsed_record(lines_df, types)
        .filter(~_is_corrupt())
        .select(*keep_cols, *fields)
    )


def parse_file_records(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse uploaded file bodies into raw records, retaining each file's ``keep_cols``."""
    return parse_records(split_lines(files_df, *keep_cols).drop("line_no"))


def find_corrupt_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that cannot be parsed as a record."""
    return (
        _with_parsed_record(lines_df, RAW_TYPES)
        .filter(_is_corrupt())
        .drop("_parsed", "_record")
    )


def map_lines(
    lines_df: DataFrame, mappings: Sequence[FieldMapping] = BOOK_MAPPINGS
) -> DataFrame:
    """Parse lines, then rename and cast fields per ``mappings``, coercing numeric strings."""
    keep_cols = [name for name in lines_df.columns if name != "line"]
    strings_df = parse_records(
        lines_df, {mapping.source: "string" for mapping in mappings}
    )
    return apply_mapping(strings_df, mappings, keep=keep_cols)


def find_schema_violations(lines_df: DataFrame) -> DataFrame:
    """Return the lines that violate the raw schema, with the first ``fault`` and its ``field``."""
    keep_cols = [name for name in lines_df.columns if name != "line"]
    record = explode(F.expr(json_lines.parse_json_line("line", "map<string,string>")))
    parsed_df = lines_df.filter(_is_non_blank()).withColumn("_record", record)
    # If a line has duplicate keys, use the last value.
    values = {
        f"_{key}": F.expr(
            f"try_element_at(filter(map_entries(_record), e -> e.key = '{key}'), -1).value"
        )
        for key in RAW_FIELDS
    }
    first_fault = coalesce(
        _fault_if(col("_record").isNull(), "not_an_object", None),
        *(
            _fault_if(~map_contains_key("_record", key), "missing_key", key)
            for key in RAW_FIELDS
        ),
        *(
            _fault_if(~_matches_raw_type(f"_{key}", key), "wrong_type", key)
            for key in RAW_FIELDS
        ),
    )
    return parsed_df.withColumns(values).select(*keep_cols, inline(first_fault), "line")


def _matches_raw_type(value_col: str, key: str) -> Column:
    """Check whether a type-tagged value is JSON null or matches the raw schema type of ``key``."""
    if RAW_TYPES[key] == "string":
        return col(value_col).isNull() | (
            F.expr(json_lines.infer_value_type(value_col)) == "string"
        )
    return (
        col(value_col).isNull()
        | F.expr(json_lines.cast_json_value(value_col, RAW_TYPES[key])).isNotNull()
    )


def _fault_if(condition: Column, fault: str, field: str | None) -> Column:
    """Return a one-element fault array if ``condition`` holds, else null (explodes to no rows)."""
    row = struct(lit(fault).alias("fault"), lit(field).cast("string").alias("field"))
    return when(condition, array(row))
