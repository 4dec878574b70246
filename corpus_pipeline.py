"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. See the underlying operators for how null, empty
and duplicate rows are handled. An empty corpus produces an empty result.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelflake.llm.decontamination import drop_contaminated
from shelflake.llm.jaccard_join import drop_near_duplicates
from shelflake.llm.language_id import filter_by_language, train_language_model
from shelflake.llm.mixing import mix_documents
from shelflake.llm.queries import STANDARD_MIX, read_corpus_table
from shelflake.llm.secret_scan import redact_secrets
from shelflake.llm.shingles import SimilarityConfig
from shelflake.session import build_session
from shelflake.sources.scratch import materialize_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no labelled language covers half the words."""
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fully redact credentials and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, and add ``epoch``."""
    return mix_documents(docs, STANDARD_MIX)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in its own Spark session and write the training mix as Parquet."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "--data", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument("--results", required=True, help="new folder for the mix")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data).write.parquet(args.results)


if __name__ == "__main__":
    main()
