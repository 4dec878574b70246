"""Edge-case rows that still satisfy the input tables' constraints.

All data here, including the malformed text and markup, is synthetic test data.
"""

from random import Random

from tests.rows import (
    at,
    make_book,
    card,
    to_iso_utc,
    make_json_line,
    make_response,
    run,
    make_upload,
)

FIRST_ID = 9_000_000

PRICES = [
    *[
        "£10.00",
        "£8.00",
        "£8.01",
        "£12.50",
        "£9.60",
        "£50.00",
        "£50.01",
        "£2.00",
        "£1.99",
    ]
    * 4,
    *[
        "£19.99",
        "£19.995",
        "£20.00",
        "£40.00",
        "£40.004",
        "£40.005",
        "£1.005",
        "£100.00",
        "£5",
    ],
    *[
        " £1,234.50 ",
        "£12,50",
        "1e2",
        "+3.",
        ".5",
        "£\t7.25\n",
        "£0.005",
        "£0.004",
        "£0.00",
    ],
    *[
        "-£5.00",
        "-0.001",
        "Â£9.99",
        "$9.99",
        "€1.2.3",
        "9.99 GBP",
        "£\xa09.99",
        "£1 – £2",
    ],
    *["n/a", "£", "", None],
]
TITLES = [
    *[
        "Salt and Stone",
        "salt  and\tstone ",
        "SALT AND STONE",
        "Salt and Stones",
        "Émile",
        "ÉMILE",
    ],
    *['Say "when", \\ now', "two\nlines", "back\r\nagain", " padded ", "📖", "￮", "ab"],
    *["Unknown", " unknown", "", " ", None, "long " * 600],
]
AVAILABILITIES = [
    *["In stock"] * 8,
    *[
        "  In stock ",
        "\nIn stock",
        "in stock",
        "In\xa0stock",
        "In stock (12 available)",
    ],
    *["Out of stock", "Sold out", "Unknown", "", None],
]
URLS = [*(f"https://odd.example/{name}" for name in [*"aaaabbcdeA📖￮", ""]), "", None]
TIMES = [
    *(
        to_iso_utc(at(days=days))
        for days in (-31, -30, -8, -7, -1, 0, 0, 1, 9, 29, 30, 31, 61, 62)
    ),
    *(
        to_iso_utc(at(microseconds=micros))
        for micros in (-1, 1, 500_000, 59_999_999, 60_000_000)
    ),
    *(to_iso_utc(at(days=30, microseconds=micros)) for micros in (-1, 1)),
    *[
        "2025-02-30T10:00:00Z",
        "2025-01-06T24:00:00Z",
        "2025-01-06T23:59:60Z",
        "2025-01-06",
    ],
    *[
        "2025-01-06T00:00:00.5Z",
        "2025-01-06T00:00:00",
        "2025-01-06T00:00:00Z\n",
        "",
        None,
    ],
    "2025-01-06T00:00:00.000000Z",
]
UPLOAD_DAYS = [
    "2025-01-06",
    "2025-01-31",
    "2025-02-01",
    "2025-02-30",
    "2025-01-7",
    "2025-1-06",
]

LINES = [
    *[
        "",
        "   ",
        "\t",
        "retrying",
        '{"title":',
        "[1, 2]",
        f"[{make_json_line()}]",
        "null",
        "7",
        '"text"',
    ],
    *[
        make_json_line() + " trailing",
        make_json_line() + make_json_line(),
        f"{make_json_line()},{make_json_line()}",
        "{'title': 'x'}",
        "{}",
    ],
    *[
        f"  {make_json_line()}  ",
        make_json_line(title="a b"),
        '{"title": "caf\\u00e9",\r"price_raw": "\\u00a35"}',
    ],
    *[
        make_json_line(rating=value)
        for value in ("4", " +4 ", "Three", 4.5, 4.0, 2**31, -(2**31), True, "")
    ],
    *[make_json_line(page=value) for value in ("2", None, [1], {"n": 1})],
    *[
        make_json_line(price_raw=value)
        for value in (12.5, 14.0, 7, "NaN", "Infinity", None, False)
    ],
    *[make_json_line(title=value) for value in (None, "", 5, ["a"], {"b": 1})],
    make_json_line(
        Title="other case",
        year=1999,
        **{"a.b `c` ${x} '\\": 1, "": None, "damage": "x"},
    ),
    make_json_line(
        nested={"a": [1, {"b": None}]}, listed=[], flag=True, share=1, never=None
    ),
    make_json_line(nested="flat", share=0.5, detail_url="https://odd.example/new"),
    make_json_line(
        detail_url="https://odd.example/a",
        scraped_at=to_iso_utc(at(days=62)),
        price_raw="£0.50",
    ),
    make_json_line(
        detail_url="https://odd.example/b", scraped_at=to_iso_utc(at(days=99))
    ),
]

PAGES = [
    None,
    "",
    "<p>nothing here</p>",
    card() * 4,
    card("A &amp;amp; B &lt;i&gt;", "&pound;5&nbsp;", "five") + card("", "", ""),
    f"<!-- {card()} --><script>let c = '{card()}'</script><style>a > b {{}}</style>{card('Real')}",
    "<ARTICLE CLASS=product_pod><H3><A HREF=.hid/x/ TITLE='it>s'>x</A></H3></ARTICLE>",
    '<article class="product_pod_ad"></article><article class="Product_Pod"></article>',
    '<article class="a product_pod"><h3><em><a title="deep" href="x">y</a></em></h3></article>',
    '<article class="product_pod"><h3><a title>y</a></h3><p class="Two star-rating"></p></article>',
    '<article class="product_pod"><h3><a href="?a=1&copy=2&amp;b">y</a><a title="2nd"></a></h3>',
    '<div><article class="product_pod"><p class="price_color">£1<br>2<p class="availability">In'
    '<!-- x --> stock</b></div><p class="star-rating One"></p>',
    f'<article class="product_pod"><p class="price_color">£3</p>{card("Inner")}</article>',
    '<article class="product_pod"/><p class="price_color">£4</p>',
    card()
    + '<article class="product_pod"><p class="price_color">£6 < 7</p><h3><a title="cut',
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    choice = rng.choice
    runs = [
        run(
            FIRST_ID + i,
            shop_id=choice([1, 2, 999]),
            base_url=choice(
                ["https://odd.example", "https://odd.example", "https://ODD.example"]
            ),
            max_pages=choice([None, None, 0, 1, 3, 8]),
            delay_s=choice([None, 0.0, 0.3, 2.0]),
            dry_run=i % 5 == 0,
            started_at=at(seconds=choice([0, 0, 30, 60, 61, 4000])),
            ended_at=at(hours=choice([1, 23.99, 24])),
        )
        for i in range(40)
    ]
    run_ids = [row["run_id"] for row in runs] + [FIRST_ID - 1]

    books = [
        make_book(
            run_id=choice(run_ids[: choice([8, 30])] + run_ids[-1:]),
            shop_id=choice([1, 2, 999]),
            title=choice(TITLES),
            price_raw=choice(PRICES),
            rating=choice([None, -1, 0, 1, 2, 3, 3, 4, 5, 5, 6]),
            availability=choice(AVAILABILITIES),
            detail_url=choice(URLS),
            page=choice([None, 1, 2]),
            scraped_at=choice(TIMES),
            **dict(zip(["year", "month", "day"], choice(UPLOAD_DAYS).split("-"))),
        )
        for _ in range(900)
    ]
    books += books[:60]
    books += [
        make_book(price_raw="NaN", rating=7),
        make_book(price_raw="Infinity", rating=8, day=""),
    ]
    books += [
        make_book(shop_id=998),
        make_book(shop_id=997),
        make_book(shop_id=997, rating=2),
    ]

    responses = [
        make_response(
            run_id,
            page,
            choice([200] * 24 + [204, 302, 404, 404, 404, 500, 600, None]),
            html=choice(PAGES),
            fetched_at=at(
                minutes=choice([0, 10, 20, 45]), microseconds=choice([0, 0, 1, 300_000])
            ),
        )
        for run_id in run_ids
        for page in range(1, 8)
        if rng.random() < 0.93
    ]

    files = [
        make_upload(
            FIRST_ID + i,
            run_id=choice(run_ids),
            uploaded_at=at(
                days=choice([-400, 0, 1, 22, 60]), microseconds=choice([0, -1])
            ),
            body=choice(["\n", "\r\n"]).join(LINES[i::8]) + choice(["", "\n", "\r\n"]),
        )
        for i in range(8)
    ]
    files += [files[0] | {"file_id": FIRST_ID + 8}, make_upload(FIRST_ID + 9)]
    files += [make_upload(FIRST_ID + 10, "only noise", uploaded_at=at(days=3))]
    files += [
        make_upload(
            FIRST_ID + 12,
            "\ufeff" + make_json_line(),
            make_json_line(),
            uploaded_at=at(days=5),
        )
    ]
    files += [make_upload(FIRST_ID + 11, "{}", uploaded_at=at(days=4))]

    attempts = [
        (0, 1, None),
        (0, 2**63 - 1, None),
        (1, 1, None),
        (1, 3, at()),
        (77, 1, at()),
    ]
    bookmarks = [
        {
            "file_id": FIRST_ID + id_offset,
            "attempt_id": attempt_id,
            "read_at": at(),
            "committed_at": committed_at,
        }
        for id_offset, attempt_id, committed_at in attempts
    ]

    article = (
        "<body><li><b><a href=deep></a></b><a href=' /x '>1</a><div class='Ad'>no</div><div class="
        "'big ad'>\xa0Buy <i>now<script>x = '</div>'</script></div></span><article><h1></h1>"
        "<footer>&copy; us\n two"
    )
    html_pages = [
        None,
        "<h1>no body</h1>",
        article,
        "<BODY></BODY><body><footer>2</footer></body>",
    ]
    return {
        "shops": [],
        "crawl_runs": runs,
        "raw_books": books,
        "fetched_pages": responses + responses[::9],
        "raw_files": files,
        "job_bookmarks": bookmarks + bookmarks[:1],
        "pages": [
            {"page_id": FIRST_ID + i, "url": None, "html": html}
            for i, html in enumerate(html_pages)
        ],
    }
