"""Test the size-aware Jaccard join's clusters and pairs against an all-pairs comparison."""

import string
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from shelflake.llm import jaccard_join
from shelflake.llm.jaccard_join import (
    TaskLimits,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shelflake.llm.jaccard_links import count_near_duplicates, find_similar_pairs
from shelflake.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    make_corpus_df,
    apply_random_edits,
    generate_words,
    collect_checking_passthrough,
    tokenize,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = tokenize((text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_classes(docs: list[Doc], rule: SimilarityConfig) -> list[tuple]:
    shingle_sets = [
        (i, get_shingles(None if i is None else text, rule.words)) for i, text in docs
    ]
    clusters = {i: {i} for i, _ in shingle_sets}
    for (i, left), (j, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= rule.percent * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[i] | clusters[j]
            clusters.update(dict.fromkeys(merged, merged))
    return [(i, len(shingles), min(clusters[i])) for i, shingles in shingle_sets]


def brute_force_similar_pairs(
    docs: list[Doc], rule: SimilarityConfig
) -> list[tuple[Doc, Doc, float]]:
    shingle_sets = {
        doc: get_shingles(doc[1], rule.words) for doc in docs if doc[0] is not None
    }
    pairs = []
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if overlap and 100 * overlap >= rule.percent * union_size:
            pairs.append((left, right, overlap / union_size))
    return pairs


def make_docs_with_shared_id() -> list[Doc]:
    """Build two near-duplicates that share an id, each with an exact duplicate under another id."""
    text = " ".join(generate_words(4, 30))
    near_duplicate = " ".join([*generate_words(4, 29), "end"])
    return [(2001, text), (2001, near_duplicate), (2002, text), (2003, near_duplicate)]


def make_near_duplicate_clusters() -> list[Doc]:
    """Build document variants of many lengths, above and below the similarity threshold.

    Includes a chain of sliding windows whose ends are only connected transitively.
    """
    texts = []
    for size in (4, 11, 12, 13, 22, 40, 90, 400):
        base = generate_words(size, size, vocabulary=30)
        texts += [base, base[:-1], base[1:], [word.upper() for word in base]]
        texts += [
            apply_random_edits(base, seed, 1 + seed % (2 + size // 30))
            for seed in range(size // 3 % 31)
        ]
    chain_words = generate_words(1, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 120, 4)]
    texts += [
        generate_words(2, 60_000),
        apply_random_edits(generate_words(2, 60_000), 0, 300),
    ]
    texts += [["É"], ["é"], ["x", "y"], ["X", "Y"]]
    docs = [(index * 7919 % 1009, " ".join(text)) for index, text in enumerate(texts)]
    return [
        *docs,
        docs[0],
        (docs[1][0], docs[-1][1]),
        (None, docs[0][1]),
        *EDGE_CASE_DOCS,
    ]


@pytest.mark.parametrize(
    ("rule", "limits", "boundary"),
    [
        (SimilarityConfig(3, 90), TaskLimits(), 0),
        (SimilarityConfig(5, 80), TaskLimits(list_entries=3, block_sets=5), 36),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, rule, limits, boundary):
    monkeypatch.setattr(jaccard_join, "cheapest_boundary", lambda *_: boundary)
    docs = make_near_duplicate_clusters()
    rows = collect_checking_passthrough(
        cluster_near_duplicates(make_corpus_df(spark, docs), rule, limits)
    )
    actual = [(row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows]
    assert Counter(actual) == Counter(brute_force_classes(docs, rule))


def test_counts_each_pair_once_regardless_of_tiling(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "cheapest_boundary", lambda *_: 36)
    docs = make_near_duplicate_clusters() + make_docs_with_shared_id()
    rule = SimilarityConfig(5, 80)
    rows = collect_checking_passthrough(
        count_near_duplicates(
            make_corpus_df(spark, docs), rule, TaskLimits(list_entries=3, block_sets=5)
        )
    )
    expected_counts = Counter(
        doc for *pair, _ in brute_force_similar_pairs(docs, rule) for doc in pair
    )
    actual = [(row["doc_id"], row["n_links"]) for row in rows]
    assert Counter(actual) == Counter((doc[0], expected_counts[doc]) for doc in docs)


def test_pairs_and_members_expand_to_all_similar_document_pairs(spark):
    docs = make_near_duplicate_clusters() + make_docs_with_shared_id()
    rule = SimilarityConfig(3, 70)
    members_df, pairs_df = find_similar_pairs(make_corpus_df(spark, docs), rule)
    doc_ids_by_set = defaultdict(list)
    for row in members_df.collect():
        doc_ids_by_set[row.set_id, row.set_version].append(row.doc_id)
    actual = [
        (*sorted(ids), 1.0)
        for duplicate_ids in doc_ids_by_set.values()
        for ids in combinations(duplicate_ids, 2)
    ]
    for pair in pairs_df.collect():
        member_ids = (
            doc_ids_by_set[pair.a, pair.a_version],
            doc_ids_by_set[pair.b, pair.b_version],
        )
        actual += [(*sorted(ids), pair.similarity) for ids in product(*member_ids)]
    expected = [
        (*sorted([a[0], b[0]]), similarity)
        for a, b, similarity in brute_force_similar_pairs(docs, rule)
    ]
    assert Counter(actual) == Counter(expected)


def test_selects_lowest_cost_size_boundary(spark):
    def compute_boundary(num_entries: int) -> int:
        postings = [(1, 10, num_entries)] * 3 + [(2, 1000, num_entries)] * 100
        postings_df = spark.createDataFrame(
            postings, "doc_id long, size long, entries long"
        )
        return jaccard_join.cheapest_boundary(postings_df)

    assert compute_boundary(num_entries=2) == 0
    assert compute_boundary(num_entries=200) == 10


def test_keeps_one_document_per_cluster(spark):
    base = generate_words(3, 200)
    text = " ".join(base)
    near_duplicate = " ".join(apply_random_edits(base, 0, 1))
    docs = [
        (5, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (7, text),
        (8, "other"),
    ]
    docs += [(9, ""), (10, ""), (None, text)]
    retained_ids = [
        row["doc_id"]
        for row in collect_checking_passthrough(
            drop_near_duplicates(make_corpus_df(spark, docs))
        )
    ]
    assert Counter(retained_ids) == Counter([2, 8, 9, 10, None])


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).isEmpty()
    assert count_near_duplicates(make_corpus_df(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(make_corpus_df(spark, [])))
