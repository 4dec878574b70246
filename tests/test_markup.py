"""Tests comparing the HTML scanner with a full parse tree. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.functions.markup import Field, RecordScanner
from tests import html_tree

FIELDS = [
    Field("title", "h3 > a", "title"),
    Field("link", "h3 > a"),
    Field("price", "p.price"),
    Field("nested", "div > p.price.big"),
]
FRAGMENTS = [
    *[
        "<article class=card>",
        "<ARTICLE CLASS='x card'>",
        '<article class="cards">',
        "</article>",
    ],
    *[
        "<h3>",
        "</H3>",
        "<a>",
        '<a title="a &amp; b">',
        "<a title='>' href=x/>",
        "<a title>",
    ],
    *[
        "</a>",
        "<p class=price>",
        '<p class=" big\nprice">',
        "<p class=price />",
        "<p>",
        "</p>",
    ],
    *["<div>", "</div>", "<br>", "</br>", "<img src=x />", "</span>"],
    *["text", " ", "1 < 2", "&pound;5", "&#x41;", "&amp;lt;"],
    *[
        "<!-- <article class=card> -->",
        "<script>'</p><h3>'</script>",
        "<!DOCTYPE html>",
    ],
]


def scan(html: str | None) -> list[tuple]:
    return next(RecordScanner("article.card", FIELDS).scan([html]))


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_scanner_matches_parse_tree_on_arbitrary_markup(fragments):
    html = "<div><article class=card>" + "".join(fragments)
    assert scan(html) == html_tree.find_records(html, "article.card", FIELDS)


@pytest.mark.parametrize("ending", ["<a title='cut", "<!-- cut", "<script>cut", "</p"])
def test_truncated_markup_is_not_parsed_as_text(ending):
    assert scan(f"<article class=card><p class=price>5{ending}") == [
        (None, None, "5", None)
    ]


def test_large_page_is_fully_scanned():
    html = "<div>" * 50_000 + "<article class=card><p class=price>5</article>" * 20_000
    assert scan(html) == [(None, None, "5", None)] * 20_000


@pytest.mark.parametrize("selector", ["", "#id", "div p", "a[href]", "h3 >"])
def test_constructor_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        RecordScanner(selector, FIELDS)
