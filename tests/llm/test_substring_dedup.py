"""Test seed-and-extend substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from shelflake.llm.substring_dedup import (
    RepeatConfig,
    find_maximal_repeats,
    remove_repeats,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    apply_random_edits,
    generate_words,
    collect_checking_passthrough,
    tokenize,
)


def brute_force_dedup(docs: list[Doc], width: int) -> dict[Doc, list[str]]:
    seen = set()
    words_by_doc = {doc: tokenize(doc[1]) for doc in docs}
    for doc in sorted({doc for doc in docs if None not in doc}):
        words, removed_positions = words_by_doc[doc], set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        words_by_doc[doc] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return words_by_doc


def make_overlapping_docs() -> list[Doc]:
    """Splice and edit earlier texts so that many windows match a source other than the first."""
    rng = random.Random(1)
    texts = [
        generate_words(0, 300),
        generate_words(1, 200, vocabulary=2),
        ["la"] * 70,
        ["a", "b", "c"] * 30,
    ]
    for seed in range(150):
        spliced_words = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            spliced_words += source[start : start + rng.randrange(1, 80)]
        texts.append(
            apply_random_edits(
                [*spliced_words, "end", "of", "text"], seed, rng.randrange(3)
            )
        )
    texts += [
        texts[0][:19],
        texts[0][:20],
        generate_words(2, 150_000) + texts[0] + generate_words(2, 45),
    ]
    ids = rng.sample(range(len(texts)), len(texts))
    docs = [
        (i, rng.choice([" ", "\n", " \t "]).join(text)) for i, text in zip(ids, texts)
    ]
    return [*docs, docs[0], docs[7], (None, docs[0][1]), *EDGE_CASE_DOCS]


@pytest.mark.parametrize(
    "rule", [RepeatConfig(), RepeatConfig(min_words=6, anchor_words=2)]
)
def test_remove_repeats_matches_brute_force(spark, rule):
    docs = make_overlapping_docs()
    deduped_words = brute_force_dedup(docs, rule.min_words)
    expected = [
        (doc[0], len(tokenize(doc[1])), len(deduped_words[doc]), *deduped_words[doc])
        for doc in docs
    ]
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_words"] - row["n_removed"],
            *tokenize(row["text"]),
        )
        for row in collect_checking_passthrough(
            remove_repeats(make_corpus_df(spark, docs), rule)
        )
    ]
    assert Counter(actual) == Counter(expected)


def test_preserves_whitespace_and_distinguishes_texts_with_same_id(spark):
    passage = " ".join(generate_words(3, 20))
    docs = [
        (1, passage),
        (2, f"one\n\ntwo {passage}\tthree\n"),
        (2, f"{passage} four"),
        (3, None),
    ]
    texts = Counter(
        row["text"]
        for row in collect_checking_passthrough(
            remove_repeats(make_corpus_df(spark, docs))
        )
    )
    assert texts == Counter([passage, "one\n\ntwo three\n", "four", None])


def test_long_repeat_is_reported_as_single_row_with_source(spark):
    passage = generate_words(4, 500)
    docs = [
        (1, " ".join(generate_words(5, 30) + passage)),
        (2, " ".join(["x", *passage, "y"])),
    ]
    repeats = (
        find_maximal_repeats(make_corpus_df(spark, docs)).drop("version").collect()
    )
    assert repeats == [(2, 1, 501, 1, 30)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus_df(spark, [])).isEmpty()
