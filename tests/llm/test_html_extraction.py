"""Test main content extraction and boilerplate removal on synthetic HTML pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm.html_extraction import (
    TextDensityConfig,
    extract_main_text,
    extract_page_text,
    find_dense_ranges,
)
from tests.llm.corpora import collect_checking_passthrough, with_clashing_columns

FIRST_PARAGRAPH = (
    "The first paragraph is long enough to be the body of an article. " * 3 + "End."
)
SECOND_PARAGRAPH = "The second one goes on for a while as well. " * 3 + "End."
BOILERPLATE_TEXT = "This prose belongs to the site and not to the article. " * 8
MENU = "".join(f"<div><a href='/{n}'>Section {n}</a></div>" for n in range(6))

PAGES = {
    "declared": (
        f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style>
        <script>var t="</p><p>{BOILERPLATE_TEXT}";</script></head><body class="has-sidebar nav">
        <header><p>{BOILERPLATE_TEXT}</p></header><nav>{MENU}</nav><div id=cookie-notice>{BOILERPLATE_TEXT}</div>
        <main><article><header><h1>Headline</h1></header><p>{FIRST_PARAGRAPH}<div class="ad">{BOILERPLATE_TEXT}</div>
        <!-- <p>{BOILERPLATE_TEXT}</p> --><p>Yes.<p hidden>{BOILERPLATE_TEXT}<p>{SECOND_PARAGRAPH}</p><form>{BOILERPLATE_TEXT}</form>
        <section class="user-comments"><article><p>{BOILERPLATE_TEXT}</p></article></section></article>
        <div>{BOILERPLATE_TEXT}</div></main><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>""",
        ["Headline", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
    ),
    "only the distribution tells": (
        f"""<div><div>Welcome</div></div>{MENU}<div><div><h1>Headline</h1><div>{FIRST_PARAGRAPH}</div>
        <div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div></div>{MENU}<div>All rights reserved</div>""",
        ["Headline", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH],
    ),
    "teasers": (
        f"""<article><p>Read me</p></article><article><p>{FIRST_PARAGRAPH}<svg/> More.</p></article>
        <article><h2><a href=/next>Next story</a></h2></article>""",
        [f"{FIRST_PARAGRAPH} More."],
    ),
    "a story in main beside a teaser": (
        f"<main><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><article><a>Next story</a></article></main>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "an undeclared story beside teasers": (
        f"""<article>Read me</article><div><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <article><a>{BOILERPLATE_TEXT}</a></article>""",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "links at the edges of an article": (
        f"<article><h1><a>Headline</a></h1><p>{FIRST_PARAGRAPH}</p><p><a>Source</a></p></article>",
        ["Headline", FIRST_PARAGRAPH, "Source"],
    ),
    "a form around the page": (
        f"""<body>Skip<form id=page>{MENU}<div><h1>Headline</h1><p>{FIRST_PARAGRAPH}</p>
        <form>{BOILERPLATE_TEXT}</form></div><div class=sidebar>{BOILERPLATE_TEXT}</div></form>""",
        ["Headline", FIRST_PARAGRAPH],
    ),
    "a layout named for its sidebar": (
        f"""<div class="content-sidebar-wrap"><div><h1>Headline</h1><p>{FIRST_PARAGRAPH}</p></div>
        <div class="sidebar">{BOILERPLATE_TEXT}</div></div>""",
        ["Headline", FIRST_PARAGRAPH],
    ),
    "an article that allows comments": (
        f"""<article class="post comments-open"><header><h1>Headline</h1></header><p>{FIRST_PARAGRAPH}</p>
        </article><article class="comment"><p>{BOILERPLATE_TEXT}</p></article>""",
        ["Headline", FIRST_PARAGRAPH],
    ),
    "a sidebar with a headline": (
        f"<div><p>{FIRST_PARAGRAPH}</p></div><div class=sidebar><h1>About</h1><p>{BOILERPLATE_TEXT}</p></div>",
        [FIRST_PARAGRAPH],
    ),
    "only furniture": (
        f"<div class=modal><h1>Cookies</h1><p>{BOILERPLATE_TEXT}</p></div><div class=sidebar>{BOILERPLATE_TEXT}</div>",
        [],
    ),
    "references and white space": (
        "<ARTICLE><P title='a>b'>a&amp;b &lt;p&gt;\n\t&#x1F600;&nbsp; x<b>y</b><br>z 1 < 2</P>",
        ["a&b <p> 😀 xy z 1 < 2"],
    ),
    "unclosed tags": (
        "<nav><ul><li><a href=/>Home<li><a>Away</nav><article><p><b>One<br><p>Two<ul><li>3<li>4",
        ["One", "Two", "3", "4"],
    ),
    "a short article": (
        f"<div class=ad>{BOILERPLATE_TEXT}</div><p>Hi.</p><footer>{BOILERPLATE_TEXT}",
        ["Hi."],
    ),
    "cut off": (f"<article><p>{FIRST_PARAGRAPH}</p><a href='x", [FIRST_PARAGRAPH]),
    "no markup": ("just\ntext", ["just text"]),
    "no article": (f"{MENU}<footer>{BOILERPLATE_TEXT}</footer>", []),
    "very long": ("<article>" + "<div><p>Again." * 30_000, ["Again."] * 30_000),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_main_content(name):
    html, expected_blocks = PAGES[name]
    assert extract_page_text(html) == "\n\n".join(expected_blocks)


def test_keeps_long_body_next_to_teaser_with_summary():
    body_text = " ".join([FIRST_PARAGRAPH] * 5)
    assert body_text in extract_page_text(
        f"<div><p>{body_text}</p></div><article><p>{SECOND_PARAGRAPH}</p></article>"
    )


def test_keeps_all_sections_when_one_is_much_longer():
    sections = [
        FIRST_PARAGRAPH,
        " ".join([SECOND_PARAGRAPH] * 30),
        " ".join([FIRST_PARAGRAPH] * 4),
    ]
    html = "".join(f"<section><div><p>{text}</p></div></section>" for text in sections)
    assert extract_page_text(
        f"{MENU}{html}<div>All rights reserved</div>"
    ) == "\n\n".join(sections)


def test_dense_range_spans_from_density_spike_to_next_drop():
    lengths = [9, 0, 0, 0, 5, 200, 0, 0, 7, 0, 0, 0, 30, 0, 0, 0, 90]
    assert find_dense_ranges(lengths, TextDensityConfig()) == [(4, 9), (16, 17)]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <p <div <a <nav <!-- --> <script = ' \" & x".split())
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip()


def test_extracts_text_for_every_row(spark):
    html, expected_blocks = PAGES["declared"]
    rows = [(1, html, "old"), (1, html, "old"), (None, None, "old"), (2, "", None)]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, html string, text string")
    )
    actual = [
        row["text"] for row in collect_checking_passthrough(extract_main_text(pages_df))
    ]
    assert sorted(actual) == ["", "", *["\n\n".join(expected_blocks)] * 2]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
