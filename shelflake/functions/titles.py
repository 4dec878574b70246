"""Title normalization and tokenization for matching across shops."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    encode,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

_COMBINING_ACCENTS = r"[̀-ͯ]"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Symbols that represent words, as in "Salt & Stone", "C++" and "C#".
_SYMBOL_REPLACEMENTS = {
    "&": " and ",
    r"(?<=[\p{L}+])\+": " plus ",
    r"(?<=\p{L})#(?!\d)": " sharp ",
}

# Matches through the last opening bracket, comma, colon, tab, newline or standalone dash.
_BEFORE_SUFFIX_PATTERN = r"(?s)\A.*(?:[(\[,:\t\n]|\s\p{Pd}\s)"


def repair_encoding(text: Column) -> Column:
    """Fix mojibake from decoding UTF-8 as Latin-1, as in ``CafÃ©``. Other text is unchanged."""
    original_bytes = when(~text.rlike(r"[^\x00-\xff]"), encode(text, "ISO-8859-1"))
    return coalesce(try_validate_utf8(original_bytes.cast("string")), text)


@arrow_udf(StringType())
def _normalize_nfkd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, "NFKD")


def normalize_title(title: Column) -> Column:
    """Lowercase a title, strip accents and expand symbols that represent words."""
    decomposed = lower(_normalize_nfkd(repair_encoding(title)))
    text = regexp_replace(decomposed, _COMBINING_ACCENTS, "")
    for pattern, replacement in _SYMBOL_REPLACEMENTS.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def tokenize_title(text: Column) -> Column:
    """Split a title into an array of alphanumeric tokens."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def extract_title_suffix(text: Column) -> Column:
    """Return the tokens after the last separator in :func:`normalize_title` output, or null."""
    suffix = regexp_replace(text, _BEFORE_SUFFIX_PATTERN, "")
    return when(suffix != text, tokenize_title(suffix))


def hash_deletion_variants(text: Column) -> Column:
    """Hash a string and each of its single-character deletion variants.

    Two strings share a hash if they differ by one deletion, insertion, substitution or adjacent
    transposition.
    """
    positions = sequence(lit(1), length(text) + 1)
    hashes = transform(positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)))
    return array_distinct(hashes)


def extract_title_numbers(text: Column) -> Column:
    """Extract Arabic and Roman numerals. They identify volumes, so are never treated as typos."""
    numbers = regexp_extract_all(text, lit(r"\d+|(?<!\S)[ivx]+(?!\S)"), 0)
    return array_join(numbers, " ")
