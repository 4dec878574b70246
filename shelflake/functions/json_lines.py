"""Strict JSON Lines parsing.

These helpers return SQL strings, because the raw table's catalog view stores the same expressions
that DataFrame readers evaluate.

Every value is first read as a string, which cannot fail, so a bad value affects only its own field.
To distinguish ``"4"`` from ``4``, each string value is prefixed with a space before parsing. Values
in this encoding are called *marked*.

A line is *compact* if it matches the format this library writes: raw fields in schema order with
the expected types, no whitespace between them, and no escapes other than quotes. Compact lines take
a fast path that validates them with one regex and extracts values as substrings. All other lines
fall back to the JSON parser.
"""

import re
from collections.abc import Mapping

from shelflake.functions.quoting import quote_name, quote_sql_string
from shelflake.schemas import RAW_RECORD_SCHEMA

# Maps each key of a compact line to its type, as reported by :func:`infer_value_type`.
COMPACT_FIELD_TYPES = {
    field.name: "string" if field.dataType.simpleString() == "string" else "bigint"
    for field in RAW_RECORD_SCHEMA
}

# Java regexes match listed characters with one table lookup, but test ranges sequentially.
_UNESCAPED_CHARS = re.escape(
    "".join(c for c in map(chr, range(0x20, 0x7F)) if c not in '"\\')
)
_COMPACT_VALUE_PATTERNS = {
    # Exclude U+FFFD: it may indicate invalid UTF-8 bytes, which only the parser replaces.
    "string": rf'"(?:(?>[{_UNESCAPED_CHARS}]+)|\\"|[^\x00-\x7f\x{{fffd}}])*+"',
    "bigint": "(?:0|-?[1-9][0-9]{0,8})",
}


def is_compact(line: str) -> str:
    """Check whether a line is in the compact format."""
    members = ",".join(
        f'"{key}":{_COMPACT_VALUE_PATTERNS[data_type]}'
        for key, data_type in COMPACT_FIELD_TYPES.items()
    )
    pattern = rf"\A\{{{members}\}}\z"
    return f"({line} RLIKE {quote_sql_string(pattern)})"


def parse_unless_compact(line: str, parse_expr: str) -> str:
    """Build a generator that emits one row: a parsed flag and the element of ``parse_expr``.

    For a compact line both are null, and ``parse_expr`` is not evaluated.
    """
    return f"posexplode_outer(if({is_compact(line)}, NULL, {parse_expr}))"


def parse_json_line(line: str, record_type: str) -> str:
    """Parse ``line`` as ``record_type`` and wrap the result in a single-element array.

    The element is null unless the line is exactly one JSON object. ``record_type`` is a struct or
    map of strings, which are returned marked. A quote after a colon either opens a value or closes
    a string, and in the second case the added space has no effect.

    ``from_json`` stops after the first value, so it accepts concatenated records. To reject them,
    the line is wrapped in an envelope and must be followed directly by its own hash, which the line
    itself cannot contain. Exploding the array parses each line once, regardless of how many filters
    and fields use the result.
    """
    marked_line = rf"""regexp_replace({line}, r':\s*+"', '$0 ')"""
    envelope = f"""concat('{{"found":[', {marked_line}, '],"seal":', string(xxhash64({line})), '}}')"""
    schema = quote_sql_string(f"found array<{record_type}>, seal bigint, damage string")
    options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
        "'columnNameOfCorruptRecord', 'damage')"
    )
    is_valid = f"e.seal = xxhash64({line}) AND e.damage IS NULL AND size(e.found) = 1"
    return (
        f"transform(array(from_json({envelope}, {schema}, {options})), "
        f"e -> if({is_valid}, get(e.found, 0), NULL))"
    )


def parse_json_record(line: str, field_types: Mapping[str, str]) -> str:
    """Parse the keys in ``field_types`` with :func:`parse_json_line`.

    Unpack the result with :func:`extract_record_fields`. Fields are renamed by position, because
    JSON keys are case-sensitive and column names are not.
    """
    named_fields = ", ".join(f"{quote_name(key)}: string" for key in field_types)
    positional_fields = ", ".join(
        f"f{position}: string" for position in range(len(field_types))
    )
    return f"cast({parse_json_line(line, f'struct<{named_fields}>')} AS array<struct<{positional_fields}>>)"


def extract_record_fields(
    line: str, parsed_flag: str, record: str, field_types: Mapping[str, str]
) -> list[str]:
    """Return one typed expression per key in ``field_types``. Type mismatches evaluate to null.

    ``parsed_flag`` and ``record`` are the outputs of :func:`parse_unless_compact` applied to a
    :func:`parse_json_record` expression.
    """

    def extract_field(position: int, key: str) -> str:
        parsed = cast_json_value(f"{record}.f{position}", field_types[key])
        if key not in COMPACT_FIELD_TYPES:
            return parsed
        return f"if({parsed_flag} IS NULL, {_extract_compact_value(line, key, field_types[key])}, {parsed})"

    return [extract_field(position, key) for position, key in enumerate(field_types)]


def _extract_compact_value(line: str, key: str, data_type: str) -> str:
    """Extract a value from a compact line.

    Quotes inside strings are escaped, so string content cannot be mistaken for a key.
    """
    is_string = COMPACT_FIELD_TYPES[key] == "string"
    keys = list(COMPACT_FIELD_TYPES)
    quote = '"' if is_string else ""
    next_keys = keys[keys.index(key) + 1 :]
    start = quote_sql_string(f'"{key}":{quote}')
    end = (
        quote_sql_string(f'{quote},"{next_keys[0]}":')
        if next_keys
        else rf"'{quote}}}\n'"
    )
    # Search from whichever end of the line is closer to the field.
    if 2 * len(next_keys) >= len(keys) - 1:
        value = f"substring_index(substring_index({line}, {end}, 1), {start}, -1)"
    else:
        value = (
            rf"substring_index(substring_index({line}, {start}, -1) || '\n', {end}, 1)"
        )

    if is_string:
        unescaped = rf"""replace({value}, r'\"', '"')"""
        return unescaped if data_type == "string" else "NULL"
    if data_type in ("string", "int", "bigint"):
        return f"try_cast({value} AS {data_type})"
    return cast_json_value(value, data_type)


def infer_value_type(marked_value: str) -> str:
    """Infer the narrowest column type for a marked value, or null for JSON null."""
    return f"""CASE left({marked_value}, 1)
        WHEN ' ' THEN 'string' WHEN '{{' THEN 'struct' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        ELSE CASE {_is_integer(marked_value)} WHEN true THEN 'bigint' WHEN false THEN 'double' END END"""


def extract_members(marked_value: str) -> str:
    """Extract the ``key`` and marked ``value`` of each object member or array element."""
    elements = f"from_json({marked_value}, 'array<string>')"
    # Array elements have no preceding colon, so reparse with all quotes marked to detect strings.
    marked_elements = (
        f"""from_json(replace({marked_value}, '"', '" '), 'array<string>')"""
    )
    entry = "named_struct('key', string(NULL), 'value', if(startswith(p, ' '), ' ' || e, e))"
    return f"""if(startswith({marked_value}, '['),
        zip_with({elements}, {marked_elements}, (e, p) -> {entry}),
        map_entries(from_json({marked_value}, 'map<string,string>')))"""


def cast_json_value(marked_value: str, data_type: str) -> str:
    """Cast a marked value to ``data_type``, returning null on a type mismatch.

    Casting a non-string value to ``string`` returns its JSON representation.
    """
    is_string = f"startswith({marked_value}, ' ')"
    as_json = f"""replace({marked_value}, ':" ', ':"')"""
    if data_type == "string":
        return f"if({is_string}, substr({marked_value}, 2), {as_json})"
    if "<" in data_type:
        return f"from_json(if({is_string}, NULL, {as_json}), {quote_sql_string(data_type)})"
    is_compatible = (
        _is_integer(marked_value)
        if data_type in ("int", "bigint")
        else f"NOT {is_string}"
    )
    return f"if({is_compatible}, try_cast({marked_value} AS {data_type}), NULL)"


def _is_integer(marked_value: str) -> str:
    return f"({marked_value} RLIKE '^-?[0-9]+$')"
