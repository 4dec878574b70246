"""Test the named queries on the sample tables against SQL, plain Python and held-out labels."""

import re
from collections import Counter
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import pytest

from shelflake.llm import queries
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import tokenize
from tests.llm.test_secret_scan import find_strong_spans
from tests.rows import read_rows


@pytest.fixture(scope="module")
def docs(medium_dir) -> dict[int, dict]:
    return {doc["doc_id"]: doc for doc in read_rows(medium_dir, "documents")}


@pytest.fixture(scope="module")
def pages(medium_dir) -> list[dict]:
    return read_rows(medium_dir, "pages")


def held_out(rows: list) -> list:
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    return [row for row in rows if row.held_out]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.exact_top_k, queries.EXACT_TOP_K_SQL),
        (queries.jaccard_join, queries.JACCARD_JOIN_SQL),
    ],
    ids=["substring_dedup", "exact_top_k", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
    actual = query(spark, medium_dir).toArrow()
    expected = conn.sql(statement).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_benchmark_leaks_finds_documents_containing_benchmark_items(
    spark, medium_dir, docs
):
    items = {
        row["item_id"]: row["text"].casefold()
        for row in read_rows(medium_dir, "benchmark")
    }
    texts = {doc_id: doc["text"].casefold() for doc_id, doc in docs.items()}
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"), expected
    )


def test_secret_scan_matches_regex_reference_without_python_udfs(
    spark, medium_dir, docs
):
    expected = []
    for doc_id, doc in docs.items():
        spans = find_strong_spans(doc["text"])
        kind_counts = Counter(span[0] for span in spans)
        serialised_spans = ",".join("%s:%d:%d" % s for s in spans)
        digest = sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    result_df = queries.secret_scan(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_same_rows(result_df.drop("spans"), expected)


def test_warc_round_trip_preserves_every_page(spark, medium_dir, pages):
    bodies = {page["page_id"]: page["html"].encode() for page in pages}
    expected = [
        (page_id, len(body), sha256(body).hexdigest())
        for page_id, body in bodies.items()
    ]
    result_df = queries.warc_round_trip(spark, medium_dir)
    assert_same_rows(
        result_df.select("page_id", "payload_bytes", "payload_digest"), expected
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir, docs):
    rows = held_out(queries.language_id(spark, medium_dir).collect())
    assert sum(row.lang_pred == docs[row.doc_id]["lang"] for row in rows) >= 0.98 * len(
        rows
    )


def test_main_texts_extracts_article_blocks(spark, medium_dir, pages):
    expected = []
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            unescape(re.sub("<[^>]*>", "", block)).split()
            for block in article.split("<p>")
        ]
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, medium_dir), expected)


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    labels = {
        label["doc_id"]: label["quality"] for label in read_rows(medium_dir, "labels")
    }
    rows = held_out(queries.quality_scores(spark, medium_dir).collect())
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_source_mix_meets_target_word_count(spark, medium_dir, docs):
    rows = queries.source_mix(spark, medium_dir).collect()
    word_counts = {doc_id: len(tokenize(doc["text"])) for doc_id, doc in docs.items()}
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=1e-4
    )
