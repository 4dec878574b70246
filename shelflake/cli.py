"""Command-line interface with subcommands for jobs, reports, SQL and named queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelflake import commands
from shelflake.operators.accounting import RAW_RETENTION_DAYS
from shelflake.operators.reports import STANDARD_REPORTS
from shelflake.plans.registry import get_queries
from shelflake.session import build_session
from shelflake.sources.catalog import DATABASE, DATED_TABLE, RAW_TABLE
from shelflake.sources.compaction import TARGET_FILE_BYTES
from shelflake.sources.curated_zone import CURATED_PREFIX
from shelflake.sources.exports import export_csv
from shelflake.sources.raw_zone import RAW_PREFIX
from shelflake.streaming.launch import JOB_NAMES, PAGE_JOBS

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Registers a subcommand given its name, its handler and the shared options it accepts.
AddCommand = Callable[..., ArgumentParser]

_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--database": {
        "default": DATABASE,
        "help": "catalog database (default: %(default)s)",
    },
    "--table": {"default": RAW_TABLE, "help": "source table (default: %(default)s)"},
    "--attach": {
        "metavar": "LAKE",
        "help": "discover this lake first; needed without a metastore",
    },
    "--also-delete": {
        "default": "",
        "help": "further characters to delete from price text",
    },
    "--results": {
        "help": "export the result as CSV below this folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show (default: %(default)s)",
    },
    "--job-name": {"default": "shelflake", "help": "name in logs and on the cluster"},
}
_OUTPUT_OPTIONS = ("--results", "--rows")
_CATALOG_OPTIONS = ("--database", "--attach")
_SOURCE_TABLE_OPTIONS = (*_CATALOG_OPTIONS, "--table")
_LAKE_LOAD_OPTIONS = ("--data", "--lake", "--also-delete", *_OUTPUT_OPTIONS)


def _add_load_commands(add_command: AddCommand) -> None:
    add_command("workflow", commands.run_workflow, *_LAKE_LOAD_OPTIONS, "--database")

    ingest = add_command("ingest", commands.ingest_pages, "--data", *_OUTPUT_OPTIONS)
    ingest.add_argument(
        "--target", help="root folder of the lake; required unless --dry-run"
    )
    ingest.add_argument(
        "--prefix", default=RAW_PREFIX, help="raw zone below the target"
    )
    ingest.add_argument(
        "--dry-run", action="store_true", help="preview the records, land none"
    )
    ingest.add_argument(
        "--strict", action="store_true", help="fail runs with a malformed card"
    )

    add_command("discover", commands.discover_lake, "--lake", "--database")

    curate = add_command(
        "curate", commands.curate_table, *_SOURCE_TABLE_OPTIONS, "--also-delete"
    )
    curate.add_argument("--target", required=True, help="root folder of the lake")
    curate.add_argument(
        "--prefix", default=CURATED_PREFIX, help="curated zone below the target"
    )
    curate.add_argument(
        "--checkpoint", help="remembers the curated files (default: in the zone)"
    )
    curate.add_argument(
        "--all", action="store_true", help="append the whole table, seen or not"
    )

    add_command("resume", commands.resume_uploads, *_LAKE_LOAD_OPTIONS)
    add_command("gate", commands.gate_runs, *_LAKE_LOAD_OPTIONS)

    stream = add_command("stream", commands.run_stream, *_OUTPUT_OPTIONS)
    stream.add_argument("name", choices=JOB_NAMES)
    stream.add_argument(
        "--source", required=True, help="folder in which the files arrive"
    )
    stream.add_argument("--target", required=True, help="folder of the job's table")
    stream.add_argument(
        "--checkpoint", required=True, help="folder of the job's progress"
    )
    stream.add_argument(
        "--data", help="folder with the crawl runs, for jobs that read pages"
    )


def _add_maintenance_commands(add_command: AddCommand) -> None:
    add_command(
        "evolve", commands.evolve_schema, "--lake", "--database", *_OUTPUT_OPTIONS
    )

    quarantine = add_command(
        "quarantine",
        commands.quarantine_bad_input,
        "--lake",
        "--also-delete",
        *_OUTPUT_OPTIONS,
    )
    quarantine.add_argument("--target", required=True, help="folder of the quarantine")

    backfill = add_command(
        "backfill", commands.backfill_days, *_SOURCE_TABLE_OPTIONS, "--also-delete"
    )
    backfill.add_argument("--target", required=True, help="folder of the dated table")
    backfill.add_argument(
        "--as-table", default=DATED_TABLE, help="its name (default: %(default)s)"
    )
    backfill.add_argument("--first", required=True, help="yyyy, yyyy-MM or yyyy-MM-dd")
    backfill.add_argument("--last", required=True, help="yyyy, yyyy-MM or yyyy-MM-dd")

    prices = add_command(
        "prices", commands.merge_prices, *_SOURCE_TABLE_OPTIONS, *_OUTPUT_OPTIONS
    )
    prices.add_argument(
        "--target", required=True, help="folder of the table of current prices"
    )

    compact = add_command(
        "compact", commands.compact_lake, "--lake", "--database", *_OUTPUT_OPTIONS
    )
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target size"
    )

    expire = add_command("expire", commands.expire_raw, "--lake", "--database")
    expire.add_argument(
        "--keep-days", type=int, default=RAW_RETENTION_DAYS, help="days to keep"
    )

    add_command("typed-raw", commands.publish_typed_raw, "--lake", "--database")
    add_command("mart", commands.publish_mart, "--data", "--lake", "--database")

    superseded = add_command("superseded", commands.list_superseded)
    superseded.add_argument("folder", help="a folder that holds _snapshots")


def _add_query_commands(add_command: AddCommand) -> None:
    report = add_command(
        "report", commands.run_report, *_CATALOG_OPTIONS, *_OUTPUT_OPTIONS
    )
    report.add_argument("name", choices=STANDARD_REPORTS)

    sql = add_command("sql", commands.run_sql, *_CATALOG_OPTIONS, *_OUTPUT_OPTIONS)
    sql.add_argument("statement")

    query = add_command("query", commands.run_query, "--data", *_OUTPUT_OPTIONS)
    query.add_argument(
        "name", choices=sorted(get_queries()), metavar="NAME", help="%(choices)s"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="shelflake", description="A Spark lake for book catalogues."
    )
    parser.set_defaults(attach=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in (*options, "--job-name"):
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    _add_load_commands(add_command)
    _add_maintenance_commands(add_command)
    _add_query_commands(add_command)
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate command-line arguments."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "ingest" and not (args.target or args.dry_run):
        parser.error("ingest needs --target, or --dry-run to land nothing")
    if args.command == "stream" and args.name in PAGE_JOBS and not args.data:
        parser.error(f"{args.name} needs --data, to find the crawl runs")
    return args


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and show or export its result if it has one."""
    if args.attach:
        commands.discover_lake(
            spark, Namespace(lake=args.attach, database=args.database)
        )
    result = args.run(spark, args)
    if result is None:
        return
    if args.results:
        print(export_csv(result, args.results))
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelflake").setLevel(logging.INFO)
    with build_session(args.job_name) as spark:
        run(spark, args)
