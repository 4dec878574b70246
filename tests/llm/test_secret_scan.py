"""Test that strong findings match a regex scan and weak ones need a complementary finding nearby.

All credentials in this module are fake test data.
"""

import random
import re

import pytest

from shelflake.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    collect_checking_passthrough,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP23" * 2
FAKE_SECRET_KEY = "MadeUp0Key/" * 3 + "ForTest"

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

LINKED_SECRET_CASES = {
    f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": ["access", "random"],
    f"see {FAKE_SECRET_KEY}": [],
    f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": ["access"],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": ["access", "random"],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": ["access"],
    "user=ann host: db.example.com:5432": [],
    "user=ann\npwd=made!up host: db.example.com:5432": ["login", "phrase", "host"],
    f"pwd=made!up {FAKE_SECRET_KEY}": [],
    "at postgres://ann:madeup@db.example.com/x": ["url", "userinfo"],
    "https://example.com token=madeup1": ["url", "assign"],
    "https://example.com token=short": [],
}


def find_strong_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_text(seed: int, num_fragments: int) -> str:
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
        "😀",
        "é",
    ]
    fragments += ["abc", "0123456789ab", "AKIA", "MADEUP23", "secret=", "toKen="]
    return "".join(random.Random(seed).choices(fragments, k=num_fragments))


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        *LINKED_SECRET_CASES,
        *(generate_fuzz_text(seed, 150) for seed in range(100)),
        generate_fuzz_text(0, 60_000),
    ]
    texts += [
        "token: token: abcdefg",
        "a" * 24,
        "a" * 23,
        "f" * 200_000,
        FAKE_ACCESS_KEY[:-1],
    ]
    docs = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[-2]),
        (None, texts[0]),
        *EDGE_CASE_DOCS,
    ]
    rows = collect_checking_passthrough(scan_secrets(make_corpus_df(spark, docs)))
    assert len(rows) == len(docs)
    return rows


def test_strong_findings_match_regex_reference(scanned):
    for row in scanned:
        actual = [
            (f["kind"], f["start"], f["end"]) for f in row["findings"] if f["strong"]
        ]
        assert actual == find_strong_spans(row["text"])


def test_weak_findings_require_nearby_complementary_finding(scanned):
    kinds_by_text = {
        row["text"]: [finding["kind"] for finding in row["findings"]] for row in scanned
    }
    assert {
        text: kinds_by_text[text] for text in LINKED_SECRET_CASES
    } == LINKED_SECRET_CASES


def test_redaction_masks_only_secret_values(spark):
    cases = {
        f'😀 token = "{"0a" * 20}" é': '😀 token = "<redacted>" é',
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": "<redacted> <redacted>",
        "user=ann is harmless": "user=ann is harmless",
        "": "",
        None: None,
    }
    rows = collect_checking_passthrough(
        redact_secrets(make_corpus_df(spark, list(enumerate(cases))))
    )
    assert {row["doc_id"]: row["text"] for row in rows} == dict(
        enumerate(cases.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_corpus_df(spark, [])).isEmpty()
