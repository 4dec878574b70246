"""Run a corpus query on a folder of tables and store its result as Parquet."""

from argparse import ArgumentParser

from shelflake.llm import queries
from shelflake.session import build_session

QUERIES = (
    queries.benchmark_leaks,
    queries.substring_dedup,
    queries.secret_scan,
    queries.exact_top_k,
    queries.warc_round_trip,
    queries.language_id,
    queries.main_texts,
    queries.quality_scores,
    queries.source_mix,
    queries.jaccard_join,
)


def main() -> None:
    """Run the selected query in its own Spark session."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="python -m shelflake.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--results", required=True, help="new folder for the result")
    args = parser.parse_args()
    with build_session(args.name) as spark:
        queries_by_name[args.name](spark, args.data).write.parquet(args.results)


if __name__ == "__main__":
    main()
