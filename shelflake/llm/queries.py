"""Named queries that apply each corpus operator to a full table in a data directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelflake.llm import warc
from shelflake.llm.decontamination import find_leaks
from shelflake.llm.html_extraction import extract_main_text
from shelflake.llm.jaccard_join import cluster_near_duplicates
from shelflake.llm.language_id import identify_languages, train_language_model
from shelflake.llm.mixing import MixConfig, plan_mix
from shelflake.llm.quality import score_quality, train_quality_model
from shelflake.llm.quotas import cyclic_weights
from shelflake.llm.secret_scan import scan_secrets
from shelflake.llm.shingles import SimilarityConfig
from shelflake.llm.substring_dedup import RepeatConfig, remove_repeats
from shelflake.llm.threshold_search import quantize, top_k_search
from shelflake.sources.scratch import scratch_folder

STANDARD_MIX = MixConfig(weights=cyclic_weights(5, 2, 1), volume=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing exact or edited benchmark items, with the match locations."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(_read_texts(spark, data_dir), benchmark).drop("version")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans of 20+ words and hash the remaining text."""
    deduplicated = remove_repeats(
        _read_texts(spark, data_dir), RepeatConfig(min_words=20)
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


_WORDS_SQL = r"coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), [])"

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, n, words[n] AS word,
           if(n + 19 <= len(words), array_to_string(words[n:n + 19], ' '), NULL) AS passage
    FROM docs, unnest(range(1, len(words) + 1)) t(n)),
judged AS (
    SELECT *, passage IS NOT NULL
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, n) > 1 AS repeats
    FROM places),
covered AS (
    SELECT doc_id, n, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY n ROWS 19 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(n) AS n_words, count(n) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of strong findings, and spans of all findings."""

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            count_findings(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        sha2(format_spans(F.filter("findings", lambda f: f["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k_search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = scratch_folder(spark, "archive")
    warc.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        warc.extract_page_id(warc.extract_warc_field("WARC-Record-ID")).alias(
            "page_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.extract_warc_field("WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.extract_warc_field("WARC-Refers-To")).alias(
            "refers_to"
        ),
        length("record").cast("long").alias("record_bytes"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_quality(
        docs, train_quality_model(docs, labels.filter(~_is_holdout()))
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words the standard mix samples from each document."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), STANDARD_MIX).drop(
        "key"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a 90% Jaccard similarity threshold on three-word shingles."""
    clusters = cluster_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


JACCARD_JOIN_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
          FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[n:n + 2], ' ') AS shingle
    FROM docs, unnest(range(1, greatest(len(words) - 1, 2))) t(n) WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
