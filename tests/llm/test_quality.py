"""Test boosted trees on a nonlinear boundary and quality classification on synthetic text."""

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm.boosting import BoostingParams, fit_forest
from shelflake.llm.quality import (
    compute_document_statistics,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    generate_words,
    collect_checking_passthrough,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_text(doc_id: int) -> str:
    words = generate_words(doc_id, 30 + doc_id % 200)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 40),
    ]
    return (
        low_quality_texts[doc_id % 7]
        if doc_id % 7 < len(low_quality_texts)
        else " ".join(words) + "."
    )


@pytest.fixture(scope="module")
def disc():
    samples = np.random.default_rng(0).normal(size=(3000, 3)).astype(np.float32)
    labels = (np.hypot(samples[:, 0], samples[:, 1]) < 1.2).astype(int)
    return (
        fit_forest(samples[:2000], labels[:2000], BoostingParams(depth=3)),
        samples[2000:],
        labels[2000:],
    )


def test_forest_learns_nonlinear_boundary(disc):
    forest, samples, labels = disc
    assert ((forest.predict(samples) > 0.5) == labels).mean() > 0.95


def test_vectorised_prediction_matches_per_tree_traversal(disc):
    forest, samples, _ = disc
    for sample, probability in zip(samples[:20], forest.predict(samples[:20])):
        margin = forest.bias
        for features, thresholds, leaves in zip(*forest[:3]):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_document_statistics_match_hand_computed_values():
    stats = compute_document_statistics(pa.array([None, "É b.\n\nÉ b.\n7 €", ""]))
    expected = {
        "words": 6,
        "characters": 14,
        "word_repeats": 2 / 6,
        "line_repeats": 1 / 3,
    }
    expected |= {
        "capitalised_words": 2 / 6,
        "lines_ending_in_stop": 2 / 3,
        "words_per_line": 2,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert all(values[0] == values[2] == 0 for values in stats.values())


def test_classifies_unlabelled_documents_correctly(spark):
    docs = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 7 > 2)) for doc_id in range(250)]
    labels += [labels[0], (None, 0), (300, None), (301, 7), (5000, 1)]
    edge_cases = [
        *EDGE_CASE_DOCS,
        docs[0],
        (8000, " ".join(generate_words(0, 200_000))),
    ]
    docs_df = make_corpus_df(spark, docs + edge_cases)
    forest = train_quality_model(
        docs_df, with_clashing_columns(spark.createDataFrame(labels, LABEL_SCHEMA)), 200
    )
    scored = collect_checking_passthrough(score_quality(docs_df, forest), "score")
    assert len(scored) == len(docs + edge_cases)
    assert all(0 <= row["score"] <= 1 for row in scored)
    predictions = {row["doc_id"]: row["predicted"] for row in scored}
    assert all(predictions[doc_id] == (doc_id % 7 > 2) for doc_id in range(250, 400))


def test_empty_training_set_gives_neutral_scores(spark):
    forest = train_quality_model(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in score_quality(
            make_corpus_df(spark, EDGE_CASE_DOCS), forest
        ).collect()
    } == {0.5}
    assert score_quality(make_corpus_df(spark, []), forest).isEmpty()
