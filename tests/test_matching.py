"""Tests for title similarity, connected components and book matching. All titles are synthetic."""

from itertools import combinations, pairwise
from random import Random

import pytest

from shelflake.operators.components import connected_components
from shelflake.operators.identity import match_books
from shelflake.operators.similarity import similar_titles
from shelflake.plans import matching
from tests.brute_force import group_by, title_key
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, make_book, make_df, to_iso_utc, write_tables


def assert_finds_similar_pairs(result, books: list[dict]) -> None:
    keys = sorted({title_key(row["title"]) or "" for row in books})
    trigrams = {
        key: {key[i : i + 3] for i in range(len(key) - 2)}
        for key in keys
        if len(key) >= 3
    }
    expected = {
        (a, b, similarity)
        for a, b in combinations(trigrams, 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.8
    }
    actual = collect_rows(result)
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


def test_similar_titles(spark, mixed_dir, mixed_tables):
    result_df = matching.similar_titles(spark, mixed_dir)
    assert_finds_similar_pairs(result_df, mixed_tables["raw_books"])


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    rng = Random(3)
    suffixes = [
        "".join(rng.choices("abcdefg📖", k=rng.randint(2, 12))) for _ in range(150)
    ]
    books = [
        make_book(title=f"The complete illustrated works, volume {suffix}")
        for suffix in suffixes
    ]
    raw_df = make_df(spark, "raw_books", books)

    split_result = similar_titles(raw_df, crowded_above=4).toArrow()
    assert_finds_similar_pairs(split_result, books)
    assert_same_rows(split_result, similar_titles(raw_df, crowded_above=1000))


def test_long_chains_and_large_stars_each_form_one_component(spark):
    ordered, shuffled, star = (
        [f"{prefix}{n:03}" for n in range(200)] for prefix in "abc"
    )
    Random(5).shuffle(shuffled)
    edges = [
        *pairwise(ordered),
        *pairwise(shuffled),
        *((star[-1], node) for node in star),
    ]
    components_df = connected_components(spark.createDataFrame(edges * 2, ["a", "b"]))
    expected = [(node, f"{node[0]}000", 200) for node in ordered + shuffled + star]
    assert_same_rows(components_df.select("node", "root", "size"), expected)


# Title variants for each book, mapped to their expected edition.
BOOKS = {
    "cafe": {
        "The Café at Salt & Stone": "standard",
        "THE  CAFÉ AT SALT AND STONE!": "standard",
        "The CafÃ© at Salt & Stone": "standard",
        "The Café at Slat & Stone": "standard",
        "The Café at Salt & Stone (Hardback)": "hardback",
        "The Café at Salt & Stone - Pocket Editon": "pocket edition",
    },
    "atlas": {
        "Atlas": "standard",
        "Atlas (Hardback)": "hardback",
        "ATLAS HARDBCK": "hardback",
    },
    "moby": {
        "Moby Dick": "standard",
        "Moby Dik": "standard",
        "Moby Dick [Hardback]": "hardback",
        "Moby Dick (2nd edition)": "2nd edition",
        "Moby Dick (3rd ed.)": "3rd ed",
        "Moby Dick (Deluxe Edition)": "deluxe edition",
        "Moby Dick, Pocket Edition": "pocket edition",
    },
    "pocket only": {"Tides (Pocket Edition)": "pocket edition"},
    "rain": {"Rain": "standard", "rain.": "standard"},
    "renamed": {"Winter Orchard": "standard", "Apples in the Snow": "standard"},
}
DIFFERENT_BOOKS = [
    *(f"Chronicle of the Tides{volume}" for volume in ("", ", Volume 1", ", Volume 2")),
    *(f"Programming in {language}" for language in ("C", "C++", "C#", "R")),
    *(f"The {animal} in the Garden" for animal in ("Cat", "Rat", "Mouse", "Moose")),
    *("Ruin", "📖", "Hardback", "War and Peace", "Pride and Prejudice"),
]
BOOKS |= {title: {title: "standard"} for title in DIFFERENT_BOOKS}


def make_title_history(detail_url: str, *titles: str, shop_id: int = 1) -> list[dict]:
    timestamps = [to_iso_utc(at(days=day)) for day in range(len(titles))]
    listing = {"shop_id": shop_id, "detail_url": detail_url}
    return [
        make_book(title=title, scraped_at=timestamp, **listing)
        for title, timestamp in zip(titles, timestamps)
    ]


@pytest.fixture(scope="module")
def matched(spark) -> dict[str, dict]:
    titles = [title for variants in BOOKS.values() for title in variants]
    books = [
        make_book(shop_id=n, title=title, detail_url=title)
        for n, title in enumerate(titles, 10)
    ]
    for shop_id in (1, 2):
        books += make_title_history(
            f"renamed by shop {shop_id}", *BOOKS["renamed"], shop_id=shop_id
        )
    books += make_title_history("reused", "War and Peace", "Pride and Prejudice")
    books += make_title_history("new title", "Ruin", "Rubble", "Rubble")
    books += make_title_history("never named", "Unknown", "", None)
    books += [make_book(title="The Café at Salt & Stone", detail_url="second offer")]
    rows = match_books(make_df(spark, "raw_books", books)).toArrow().to_pylist()
    assert len(rows) == len(titles) + 6
    return {row["detail_url"]: row for row in rows}


def test_title_variants_match_and_distinct_books_do_not(matched):
    titles = [title for variants in BOOKS.values() for title in variants]
    titles_by_book_id = group_by(titles, lambda title: matched[title]["book_id"])
    assert list(titles_by_book_id.values()) == [
        list(variants) for variants in BOOKS.values()
    ]
    assert matched["never named"]["book_id"] is None
    assert matched["new title"]["book_id"] == matched["Ruin"]["book_id"]


def test_matching_uses_most_frequent_title_and_preserves_editions(matched):
    assert {matched[title]["book_title"] for title in BOOKS["cafe"]} == {
        "The Café at Salt & Stone"
    }
    for variants in BOOKS.values():
        assert {title: matched[title]["edition"] for title in variants} == variants


def test_book_matching_tolerates_random_title_corruption(spark, tmp_path):
    rng = Random(11)

    def make_random_word() -> str:
        return "".join(rng.choices("abdeéghklmnoøprstu", k=rng.randint(4, 9))).title()

    def corrupt_title(title: str) -> str:
        index = rng.randrange(len(title) - 1)
        prefix, (first, second), suffix = (
            title[:index],
            title[index : index + 2],
            title[index + 2 :],
        )
        typos = [
            prefix + middle + suffix
            for middle in (second, first + first + second, second + first)
        ]
        mojibake = title.encode().decode("latin-1")
        return rng.choice([*typos, mojibake, title.upper(), f"{title} (Paperback)"])

    original_titles = [
        f"The {make_random_word()} Atlas of {make_random_word()}" for _ in range(300)
    ]
    books = [
        make_book(
            shop_id=shop_id,
            title=corrupt_title(title) if shop_id else title,
            detail_url=f"{shop_id}/{book_index}",
        )
        for book_index, title in enumerate(original_titles)
        for shop_id in range(4)
    ]
    # Add distinct books whose titles differ by one character, each sold by two shops.
    for book_index in range(300, 400):
        base_title = f"The {make_random_word()} Guide to {make_random_word()}"
        books += [
            make_book(
                shop_id=shop_id,
                title=base_title + suffix,
                detail_url=f"{shop_id}/{book_index}{suffix}",
            )
            for suffix in ("", "x", "y")
            for shop_id in range(2)
        ]
    result_df = matching.book_matching(spark, write_tables(tmp_path, raw_books=books))
    listings = sorted(collect_rows(result_df.select("detail_url", "book_id")))

    def get_pairs_by(key_fn) -> set:
        return {
            pair
            for rows in group_by(listings, key_fn).values()
            for pair in combinations(rows, 2)
        }

    actual_pairs = get_pairs_by(lambda row: row[1])
    expected_pairs = get_pairs_by(lambda row: row[0].split("/")[1])
    assert actual_pairs <= expected_pairs
    assert len(actual_pairs) >= 0.98 * len(expected_pairs)
