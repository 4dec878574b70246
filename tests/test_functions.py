"""Edge-case tests for column expressions."""

from datetime import datetime
from math import inf, nan
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from shelflake.functions import books, prices, text, times, titles
from shelflake.functions.quoting import quote_name, quote_sql_string
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import at


@pytest.fixture
def check(spark):
    def assert_column_results(
        column_fn, expected: dict, input_type: str = "string"
    ) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        result_df = input_df.select(column_fn(col("value")))
        assert_same_rows(
            result_df, [(result,) for result in expected.values()], ordered=True
        )

    return assert_column_results


def test_parse_price_strips_only_pound_signs_commas_and_ascii_whitespace(check):
    valid = {"£51.77": 51.77, " £1,234.50 ": 1234.5, "£12,50": 1250.0, "£\t7\n": 7.0}
    special = {"1e2": 100.0, "-£5.00": -5.0, "NaN": nan, "Infinity": inf}
    invalid = dict.fromkeys(
        ["Â£51.77", "$9.99", "£\xa09.99", "1_000", "n/a", "£", "", None]
    )
    check(prices.parse_price, valid | special | invalid)


def test_parse_price_rejects_language_specific_numeric_literals(check):
    check(prices.parse_price, dict.fromkeys(["£6d", "12f", "0x1p3", "inf", "nan"]))


def test_mean_price_rounds_half_up_at_any_magnitude(spark):
    groups = [
        [0.01, 0.02],
        [9999.99, 10000.0],
        [2e13, 0.01],
        [9e16] * 3,
        [1.0, inf],
        [1.0, nan],
    ]
    rows = [(n, price) for n, group in enumerate(groups) for price in group]
    df = spark.createDataFrame(rows, ["n", "p"])
    expected = [0.02, 10000.0, 10000000000000.01, 9e16, inf, nan]
    means = df.groupBy("n").agg(prices.mean_price(col("p"))).collect()
    assert [repr(mean) for _, mean in sorted(means)] == list(map(repr, expected))


def test_parse_price_uses_decimal_half_up_rounding(check):
    rng = Random(1)
    raw_prices = [f"£{rng.randrange(10**7) / 1000:.3f}" for _ in range(2000)] + [
        "£1.005",
        "£19.995",
    ]
    check(prices.parse_price, {price: brute_force.price(price) for price in raw_prices})


def test_parse_price_strip_chars_are_configurable(check):
    check(
        lambda price: prices.parse_price(price, "Â£"), {"Â£9.99": 9.99, "£9.99": 9.99}
    )
    check(lambda price: prices.parse_price(price, "$"), {"$9.99": 9.99, "£9.99": None})


def test_mid_price_category_includes_both_bounds(check):
    expected = {
        19.99: "budget",
        20.0: "mid",
        40.0: "mid",
        40.01: "premium",
        nan: "premium",
    }
    check(books.price_category, expected, "double")


def test_rating_band_handles_out_of_range_and_null_ratings(check):
    expected = {
        6: "high",
        4: "high",
        3: "medium",
        2: "low",
        0: "low",
        -1: "low",
        None: "low",
    }
    check(books.rating_band, expected, "int")


def test_in_stock_requires_exact_match_after_trimming_spaces(check):
    non_matching = [
        "in stock",
        "In stock (3 available)",
        "\nIn stock",
        "Unknown",
        "",
        None,
    ]
    check(
        books.in_stock,
        {"In stock": True, "  In stock ": True} | dict.fromkeys(non_matching, False),
    )


def test_rating_words_are_case_sensitive(check):
    check(books.stars, {"One": 1, "Five": 5, "four": 0, "Six": 0, "": 0, None: 0})


def test_detail_url_appends_href_without_resolving_it(check):
    expected = {
        "../../a/b": "s/a/b",
        ".hid/x": "s/hid/x",
        "http://t": "s/http://t",
        None: "s/",
    }
    check(lambda href: books.detail_url(lit("s"), href), expected)


def test_lenient_amount_parsing(check):
    valid = {"Â£5.00": 5.0, "£12,50": 12.5, "£1,234.50": 1234.5, "1,234": 1234.0}
    check(
        prices.lenient_amount,
        valid | dict.fromkeys(["1e2", "-£5", "1.2.3", "£1 – £2", "?"]),
    )


def test_mean_price_rounds_half_penny_up(spark):
    prices_df = spark.createDataFrame([(1.0,), (1.01,)] * 500, "price double")
    assert prices_df.agg(prices.mean_price(col("price"))).first()[0] == 1.01


def test_value_score_rounds_half_up(check):
    check(
        lambda price: prices.value_score(lit(3), price),
        {9.6: 0.313, inf: 0.0},
        "double",
    )


def test_parse_instant_accepts_only_valid_utc_timestamps_in_supported_formats(check):
    valid = {
        "2025-01-06T23:59:59Z": datetime(2025, 1, 6, 23, 59, 59),
        "2025-01-06T00:00:00.000001Z": datetime(2025, 1, 6, microsecond=1),
    }
    out_of_range = [
        "2025-02-30T00:00:00Z",
        "2025-01-06T24:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    unsupported_formats = [
        "2025-01-06",
        "2025-01-06T00:00:00",
        "2025-01-06T00:00:00.5Z",
        "",
        None,
    ]
    check(
        times.parse_instant, valid | dict.fromkeys(out_of_range + unsupported_formats)
    )


def test_format_instant_omits_zero_fractional_seconds(check):
    expected = {
        at(): "2025-01-06T00:00:00Z",
        at(microseconds=-10): "2025-01-05T23:59:59.999990Z",
    }
    check(times.format_instant, expected, "timestamp")


def test_title_key_and_wording_normalize_text(check):
    check(
        text.title_key,
        {" Salt\t AND stone": "salt and stone", " UNKNOWN": None, " ": None},
    )
    check(
        text.wording,
        {" In\xa0stock (12  left)": "in stock (# left)", "": "", None: None},
    )


def test_repair_encoding_changes_only_mojibake(check):
    # The mojibake is synthetic test data.
    check(
        titles.repair_encoding,
        {"CafÃ©": "Café", "Café": "Café", "Ã© 📖": "Ã© 📖", None: None},
    )


def test_sql_quoting_preserves_special_characters(spark):
    special_chars = "a`b'c\\d.e f"
    result = spark.sql(
        f"SELECT {quote_sql_string(special_chars + '${x}')} AS {quote_name(special_chars)}"
    )
    assert result.first().asDict() == {special_chars: special_chars + "${x}"}
