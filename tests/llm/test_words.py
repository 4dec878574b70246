"""Test the vectorised tokenizer against a regex reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm.words import (
    Words,
    tokenize_alphanumeric,
    ngram_hashes,
    tokenize_whitespace,
    text_slices,
)
from tests.llm.corpora import tokenize

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\r\x0b\x0c\x00\x1c é😀", max_size=90), max_size=6
)


def decode_words(words: Words) -> list[list[str]]:
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_tokenizer_splits_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(tokenize_whitespace(sliced)) == [
        tokenize(text) for text in texts
    ]


def test_word_hashes_depend_on_every_byte_at_any_length():
    words = ["a" * length for length in range(1, 140)]
    words += [
        word[:pos] + "\x00" + word[pos + 1 :]
        for word in words
        for pos in range(len(word))
    ]
    hashes = tokenize_whitespace(pa.array([" ".join(words)] * 2)).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]


def test_ngrams_are_order_sensitive_and_do_not_cross_text_boundaries():
    words = tokenize_whitespace(pa.array(["a b a", "b", "a b"]))
    windows, bounds = words.windows(2)
    first, second, third = ngram_hashes(words.hashes(), 2)[windows]
    assert first == third != second
    assert bounds.tolist() == [0, 2, 2, 3]


def test_alphanumeric_tokenizer_splits_on_unicode_punctuation():
    texts = pa.array(["“Café”—no.42, हिंदी!", "漢字ab 😀", None, "…"])
    expected = [["Café", "no", "42", "हिंदी"], ["漢", "字", "ab"], [], []]
    assert decode_words(tokenize_alphanumeric(texts)) == expected


def test_oversized_text_gets_its_own_slice():
    slices = text_slices(pa.array(["aa", None, "a" * 50, "aa", "aa", "aa"]), 4)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
