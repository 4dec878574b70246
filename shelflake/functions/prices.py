"""Price parsing, and price arithmetic that is exact to the penny."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    get,
    lit,
    nullifzero,
    regexp_extract_all,
    replace,
    rint,
    size,
    translate,
    try_divide,
    when,
    zeroifnull,
)

# Characters removed before parsing a price: the pound sign, commas and ASCII whitespace.
PRICE_STRIP_CHARS = "£, \t\n\x0b\f\r"

_PLAIN_PRICE_PATTERN = r"\A£[0-9]{1,12}\.[0-9]{2}\z"
_NUMBER_PATTERN = (
    r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|Infinity)\z"
)
_NUMERAL_PATTERN = r"[0-9](?:[0-9,.]*[0-9])?"
_DECIMAL_COMMA_PATTERN = r"\A[0-9]+,[0-9]{2}\z"

# Upper price limits for summing pence as longs (faster) and as decimals.
_LONG_SUM_PRICE_LIMIT = 1e4
_DECIMAL_SUM_PRICE_LIMIT = 1e20


def remove_chars(text: Column, noise: str = PRICE_STRIP_CHARS) -> Column:
    """Remove every character in ``noise`` from ``text``."""
    return translate(text, noise, "")


def parse_price(text: Column, noise: str = PRICE_STRIP_CHARS) -> Column:
    """Parse a price after removing ``noise``, rounding half up to pence. Return null if invalid.

    Accepts decimals with an optional sign and exponent, ``NaN`` and ``Infinity``. Text like
    ``£18.25`` needs no cleaning or rounding and takes a fast path that halves the cost.
    """
    cleaned = remove_chars(text, noise)
    price = F.round(when(cleaned.rlike(_NUMBER_PATTERN), cleaned).try_cast("double"), 2)
    if set(noise) & set("£.0123456789") != {"£"}:
        return price
    return when(
        text.rlike(_PLAIN_PRICE_PATTERN), text.substr(2, 15).try_cast("double")
    ).otherwise(price)


def is_valid_price(price: Column) -> Column:
    """Check that a price is positive, as curation requires. NaN passes, as Spark sorts it highest."""
    return coalesce(price > 0, lit(False))


def is_finite(price: Column) -> Column:
    """Check that a price is valid and not NaN or Infinity, which would corrupt aggregates."""
    return is_valid_price(price) & (price < float("inf"))


def to_pence(price: Column) -> Column:
    """Convert a price to whole pence, so that multiples and ratios of prices compare exactly."""
    return rint(price * 100)


def total_price(price: Column) -> Column:
    """Sum prices, accumulating in whole pence so the result is independent of row order."""
    return F.sum(to_pence(price)) / 100


def mean_price(price: Column) -> Column:
    """Compute the exact mean of positive prices, rounded half up to pence.

    Unlike a floating-point sum, a sum of whole pence is independent of row order. Falls back to the
    floating-point mean only for groups with a price outside the decimal range, such as NaN or
    Infinity.
    """
    small_pence = when(price < _LONG_SUM_PRICE_LIMIT, to_pence(price)).try_cast("long")
    large_price = when(
        price.between(_LONG_SUM_PRICE_LIMIT, _DECIMAL_SUM_PRICE_LIMIT), price
    ).cast("decimal(23,2)")
    total_pence = zeroifnull(F.sum(small_pence)) + zeroifnull(
        F.sum((large_price * 100).cast("decimal(23,0)"))
    )
    price_count = nullifzero(count(price))
    numerator = total_pence * 2 + price_count
    denominator = price_count * 2
    rounded_mean = ((numerator - numerator % denominator) / (denominator * 100)).cast(
        "double"
    )
    return when(F.max(price) <= _DECIMAL_SUM_PRICE_LIMIT, rounded_mean).otherwise(
        F.round(avg(price), 2)
    )


def value_score(rating: Column, price: Column) -> Column:
    """Compute stars per pound, rounded half up to three decimal places.

    Dividing whole numbers avoids floating-point error on rounding ties such as 3 / 9.60 = 0.3125.
    """
    return F.round(try_divide(rating.cast("double") * 100, to_pence(price)), 3)


def detect_currency(text: Column) -> Column:
    """Return the ISO code of the currency in a price string, or null if none is recognized."""
    return (
        when(text.contains("£") | text.contains("GBP"), "GBP")
        .when(text.contains("€"), "EUR")
        .when(text.contains("$"), "USD")
    )


def lenient_amount(text: Column) -> Column:
    """Parse the single number in ``text``, allowing a decimal comma as in ``12,50``.

    Returns null for ranges, negatives and exponents, which are too ambiguous to recover.
    """
    numerals = regexp_extract_all(text, lit(_NUMERAL_PATTERN), 0)
    numeral = when((size(numerals) == 1) & ~text.contains("-"), get(numerals, 0))
    comma_replacement = when(numeral.rlike(_DECIMAL_COMMA_PATTERN), ".").otherwise("")
    return replace(numeral, lit(","), comma_replacement).try_cast("double")
