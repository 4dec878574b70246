"""Test that each pipeline stage takes effect on a synthetic corpus and preserves clean documents."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    collect_checking_passthrough,
    with_clashing_columns,
)
from tests.llm.test_language_id import generate_text

DOC_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_ITEM = generate_text("aa", 900, 30)


def write_tables(spark, folder, rows) -> str:
    docs_df = spark.createDataFrame(rows, DOC_SCHEMA)
    docs_df = with_clashing_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(lang, n, 120), lang, lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean_rows += [
        (40, generate_text("aa", 40, 40_000), None, None),
        (None, generate_text("bb", 41, 9), "bb", "bb"),
    ]
    dirty_rows = [
        (100, None, "aa", "aa"),
        (101, "", "aa", "aa"),
        (102, clean_rows[0][1], "aa", "aa"),
        (103, " ".join(apply_random_edits(clean_rows[1][1].split(), 0, 1)), "bb", "bb"),
        clean_rows[2],
        (104, f"{generate_text('aa', 104, 80)} {BENCHMARK_ITEM}", "aa", "aa"),
        # This is a fake password used only for testing.
        (105, f"{generate_text('aa', 105, 80)} password=madeup123", "aa", "aa"),
    ]
    data_dir = write_tables(spark, tmp_path, clean_rows + dirty_rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    results = [collect_checking_passthrough(docs_df)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        results.append(collect_checking_passthrough(docs_df, "epoch"))

    id_counts = [Counter(row["doc_id"] for row in rows) for rows in results]
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts[:4], id_counts[1:])
    ]
    assert dropped_ids == [[100, 101], [2, 102, 103], [104], []]
    redacted = {row["doc_id"]: row["text"] for row in results[4]}
    assert redacted.pop(105).endswith("password=<redacted>")
    assert redacted == {row[0]: row[1] for row in clean_rows}
    assert all(row["n_chars"] == len(row["text"]) for row in results[4])
    assert all(id_counts[5][n] == 2 for n in range(40))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
