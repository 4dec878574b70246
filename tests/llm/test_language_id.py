"""Test forward-backward against brute force, and language identification on synthetic languages."""

import random
from itertools import product

import numpy as np
import pytest

from shelflake.llm import language_id
from shelflake.llm.crf import forward_backward
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    collect_checking_passthrough,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi tu ne ra so".split(),
    "bb": "sch ung ei ver ne ra tz ü".split(),
    "cc": "при ве то ми ра ко".split(),
}


def generate_text(lang: str, seed: int, num_words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, seed, 60), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    rows += [
        rows[0],
        (None, "aa"),
        ("unlabelled", None),
        ("123", "dd"),
        ("", "aa"),
        ("rare", "ee"),
    ]
    labelled_df = with_clashing_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    config = language_id.TrainingConfig(runs_per_language=1500)
    return language_id.train_language_model(labelled_df, config)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in zip(bounds, bounds[1:]):
        positions = np.arange(start, end)
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, bounds, transitions)
    np.testing.assert_allclose(posterior.marginals, marginals)
    np.testing.assert_allclose(posterior.transitions, transition_counts)


def test_trained_model_favours_same_language_transitions(model):
    assert model.languages == [*SYLLABLES, "ee"]
    # Skip "ee": its only training text is a single word, so it has no transitions to learn from.
    assert (model.transitions[:3].argmax(axis=1) == np.arange(3)).all()


def test_learns_every_label_in_large_label_set(spark):
    rows = [(" ".join([chr(0x4E00 + 67 * n) * 2] * 6), f"l{n:03}") for n in range(210)]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    large_model = language_id.train_language_model(
        labelled_df, language_id.TrainingConfig(runs_per_language=10)
    )
    result_df = language_id.identify_languages(labelled_df.coalesce(1), large_model)
    assert sorted(result_df.select("text", "lang_pred").collect()) == rows


def test_sampling_splits_total_runs_evenly_across_labels(spark):
    rows = [
        (generate_text(lang, seed, 60), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    config = language_id.TrainingConfig(total_runs=30)
    segments = language_id._sample_segments(
        spark.createDataFrame(rows, LABELLED_SCHEMA), config
    )
    assert segments["lang"].to_pylist() == sorted([*SYLLABLES] * 10)


def test_identifies_unseen_text_and_marks_text_without_letters_undetermined(
    spark, model, monkeypatch
):
    monkeypatch.setattr(language_id.words, "PIECE_BYTES", 100)
    expected = {
        generate_text(lang, seed, 6).upper(): lang
        for lang in SYLLABLES
        for seed in range(50, 90)
    }
    expected[
        generate_text("aa", 99, 20_000) + " " + generate_text("bb", 99, 30_000)
    ] = "bb"
    expected |= dict.fromkeys([None, "", "12 34!", "😀 ́"], "und")
    docs = [(None, text) for text in expected] * 2
    rows = collect_checking_passthrough(
        language_id.identify_languages(make_corpus_df(spark, docs), model), "score"
    )
    assert {row["text"]: row["lang_pred"] for row in rows} == expected
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_splits_code_switched_text_into_language_spans(spark, model):
    # "nera" is a word in both "aa" and "bb", so only its context can disambiguate it.
    bb_text, aa_text = (
        f"{generate_text(lang, 7, 5)} nera {generate_text(lang, 8, 5)}"
        for lang in ("bb", "aa")
    )
    cc_text = generate_text("cc", 7, 8)
    text = f"😀 {bb_text}, {cc_text}. {aa_text}"
    docs_df = make_corpus_df(spark, [*EDGE_CASE_DOCS, (1, text)])
    rows = collect_checking_passthrough(
        language_id.detect_language_spans(docs_df, model), "spans"
    )
    spans = {row["doc_id"]: row["spans"] for row in rows}
    actual = [(text[span["start"] : span["end"]], span["lang"]) for span in spans[1]]
    assert actual == [(bb_text, "bb"), (cc_text, "cc"), (aa_text, "aa")]
    assert spans[9001] == spans[9003] == []


def test_filter_drops_other_languages_and_ambiguous_text(spark, model):
    mixed_text = " ".join(generate_text(lang, 1, 20) for lang in SYLLABLES)
    docs_df = make_corpus_df(
        spark,
        [
            (1, generate_text("aa", 1, 9)),
            (2, generate_text("bb", 1, 9)),
            (3, mixed_text),
            (4, None),
        ],
    )
    rows = collect_checking_passthrough(
        language_id.filter_by_language(docs_df, model, wanted=["aa", "cc"])
    )
    assert [row["doc_id"] for row in rows] == [1]


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language_id.train_language_model(
        spark.createDataFrame([], LABELLED_SCHEMA)
    )
    result_df = language_id.identify_languages(
        make_corpus_df(spark, EDGE_CASE_DOCS), empty_model
    )
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_checking_passthrough(result_df, "score")
    } == {("und", 0)}
    assert language_id.identify_languages(
        make_corpus_df(spark, []), empty_model
    ).isEmpty()
