"""Test that exact and edited copies of synthetic benchmark items are flagged, not clean texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    compute_score_upper_bounds,
    smith_waterman,
)
from shelflake.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_corpus_df,
    apply_random_edits,
    generate_words,
    collect_checking_passthrough,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
TEMPLATE = "which of the following is true".split()
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def reference_score(item: list, passage: list) -> int:
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for pos, passage_word in enumerate(passage):
            diagonal = prev_row[pos] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal, prev_row[pos + 1] + GAP, row[-1] + GAP))
        best_score = max(best_score, *row)
    return best_score


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    alignment = smith_waterman(np.array(item), np.array(passage))
    assert alignment.score == reference_score(item, passage)
    assert alignment.score == reference_score(
        item, passage[alignment.start : alignment.end]
    )


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), max_size=5))
def test_alignment_score_never_exceeds_upper_bound(pairs):
    pairs = [([1], [1]), *pairs, ([1, 2], [0, 1, 3, 2, 0]), ([0], [1, 2])]
    items, passages = (
        pa.array(sequences, pa.list_(pa.int64()))[1:] for sequences in zip(*pairs)
    )
    upper_bounds = compute_score_upper_bounds(items, passages)
    assert (upper_bounds >= [reference_score(*pair) for pair in pairs[1:]]).all()
    assert upper_bounds[-2:].tolist() == [2 * MATCH + GAP, 0]


def make_benchmark_item(item_id: int) -> list[str]:
    return TEMPLATE + generate_words(1000 + item_id, 20 + 3 * item_id)


def make_contaminated_doc(seed: int, passage: list[str]) -> list[str]:
    return generate_words(seed, 100) + passage + generate_words(seed + 500, 50)


@pytest.fixture(scope="module")
def texts() -> dict[int, list[str]]:
    texts = {
        n: make_contaminated_doc(
            n,
            apply_random_edits(
                make_benchmark_item(n), n, len(make_benchmark_item(n)) // 5
            ),
        )
        for n in range(15)
    }
    texts |= {n: make_contaminated_doc(n, TEMPLATE) for n in range(20, 60)}
    texts |= {
        n: make_contaminated_doc(n, apply_random_edits(make_benchmark_item(15), 0, 12))
        for n in range(100, 160)
    }
    texts |= {
        198: make_contaminated_doc(198, make_benchmark_item(19)[30:42]),
        199: make_contaminated_doc(199, make_benchmark_item(19)[30:43]),
    }
    return texts | {
        200: make_contaminated_doc(200, make_benchmark_item(16)),
        201: generate_words(7, 200_000) + make_benchmark_item(17),
    }


@pytest.fixture(scope="module")
def leaks(spark, texts) -> dict[tuple, dict]:
    items = [(n, " ".join(make_benchmark_item(n))) for n in [*range(20), 16]]
    items += [
        (None, "Die große Straße führt “hinaus”."),
        (50, None),
        (51, ""),
        (52, "two words"),
    ]
    docs = [(n, " ".join(words)) for n, words in texts.items()]
    docs += [docs[-2], (None, docs[0][1]), *EDGE_CASE_DOCS]
    docs += [(300, "JA! DIE GROSSE, STRASSE\nFÜHRT HINAUS")]
    leaks_df = find_leaks(
        make_corpus_df(spark, docs),
        with_clashing_columns(spark.createDataFrame(items, ITEM_SCHEMA)),
    )
    rows = leaks_df.toArrow().to_pylist()
    leaks_by_pair = {(row["doc_id"], row["item_id"]): row for row in rows}
    assert len(leaks_by_pair) == len(rows)
    return leaks_by_pair


def test_finds_exactly_the_injected_leaks_regardless_of_frequency(leaks):
    expected = {(n, n) for n in range(15)} | {(n, 15) for n in range(100, 160)}
    assert set(leaks) == expected | {(199, 19), (200, 16), (201, 17), (300, None)}


def test_scores_match_full_document_alignment(leaks, texts):
    for n in range(15):
        assert leaks[n, n]["score"] == reference_score(make_benchmark_item(n), texts[n])


def test_verbatim_copy_has_exact_word_offsets(leaks):
    leak = leaks[201, 17]
    assert (leak["start"], leak["end"]) == (
        200_000,
        200_000 + len(make_benchmark_item(17)),
    )
    assert leak["similarity"] == 1


def test_shared_passage_matches_every_item_containing_it(spark):
    shared_passage = generate_words(2000, 40)
    items = [
        (n, " ".join(shared_passage + generate_words(3000 + n, 10 + n)))
        for n in range(50)
    ]
    texts = {
        1: make_contaminated_doc(1, shared_passage),
        2: make_contaminated_doc(2, items[30][1].split()),
        3: generate_words(3, 200),
    }
    docs_df = make_corpus_df(
        spark, [(n, " ".join(words)) for n, words in texts.items()]
    )
    leaks_df = find_leaks(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
    assert sorted(leaks_df.select("doc_id", "item_id", "score").collect()) == [
        (doc_id, n, reference_score(text.split(), texts[doc_id]))
        for doc_id in (1, 2)
        for n, text in items
    ]


def test_finds_leak_with_single_matching_seed(spark):
    # Synthetic case: keep the first three words, then replace every third word.
    words = generate_words(4000, 30)
    edited_words = [
        f"other{pos}" if pos and pos % 3 == 0 else word
        for pos, word in enumerate(words)
    ]
    texts = {
        1: make_contaminated_doc(1, edited_words),
        2: make_contaminated_doc(2, words[:3]),
        3: generate_words(3, 2000),
    }
    docs_df = make_corpus_df(spark, [(n, " ".join(text)) for n, text in texts.items()])
    leaks_df = find_leaks(
        docs_df, spark.createDataFrame([(0, " ".join(words))], ITEM_SCHEMA)
    )
    assert leaks_df.select("doc_id", "score").collect() == [
        (1, reference_score(words, texts[1]))
    ]


def test_drops_contaminated_document_with_null_id(spark):
    contaminated_text = " ".join(make_contaminated_doc(1, make_benchmark_item(0)))
    clean_text = " ".join(generate_words(2, 100))
    benchmark_df = spark.createDataFrame(
        [(0, " ".join(make_benchmark_item(0)))], ITEM_SCHEMA
    )
    clean_df = drop_contaminated(
        make_corpus_df(spark, [(None, contaminated_text), (None, clean_text)]),
        benchmark_df,
    )
    assert [
        (row["doc_id"], row["text"]) for row in collect_checking_passthrough(clean_df)
    ] == [(None, clean_text)]


def test_empty_benchmark_keeps_all_documents(spark):
    clean_df = drop_contaminated(
        make_corpus_df(spark, EDGE_CASE_DOCS), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert len(collect_checking_passthrough(clean_df)) == len(EDGE_CASE_DOCS)
