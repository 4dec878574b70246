"""Normalization of scraped text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from shelflake.functions.books import UNKNOWN

# The characters with Unicode's White_Space property.
UNICODE_WHITESPACE = (
    " \t\n\x0b\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(UNICODE_WHITESPACE))


def class_tokens(classes: Column) -> Column:
    """Split an HTML ``class`` attribute into tokens."""
    return regexp_extract_all(classes, lit(r"(?U)\S+"), 0)


def title_key(title: Column) -> Column:
    """Lowercase a title and collapse whitespace. Return null for missing or placeholder titles."""
    key = trim(regexp_replace(lower(title), r"\s+", " "))
    # Unlike a conditional, this references the expensive key expression only once.
    return get(array_except(array(key), lit(["", UNKNOWN.lower()])), 0)


def wording(text: Column) -> Column:
    """Normalize a phrase: lowercase it, collapse whitespace and replace each number with ``#``."""
    masked = regexp_replace(lower(text), "[0-9]+", "#")
    return trim(regexp_replace(masked, r"(?U)\s+", " "))
