"""In-place compaction of small Parquet files in a partitioned table.

Compacted files are written to a staging directory. A manifest records that directory and the files
to replace, then the two sets are swapped. Any caller that finds a pending manifest completes the
swap. Large files are never read. Replaced files stay in ``_superseded`` for the owner to delete.
"""

import logging
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, substring_index

from shelflake.sources.commits import Journal, get_uncommitted_file_prefixes
from shelflake.sources.storage import Folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
SUPERSEDED_DIR = "_superseded"

# Maximum number of files per manifest. Remaining files are compacted in later passes.
_FILES_PER_PASS = 50_000
_THREADS = 16


def compact(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> bool:
    """Compact each partition's small files up to the target size. Return whether any were merged.

    Each task combines a few whole files, so no shuffle is needed.
    """
    finish_compaction(spark, table)
    journal = _get_swap_journal(spark, table)
    has_merged = False
    while True:
        files = _list_smallest_files(spark, table, target_file_bytes)
        groups = _bin_pack_files(files, target_file_bytes)
        if not groups:
            return has_merged

        compaction_id = uuid4().hex
        staging_paths = [
            f"{table}/_merged/{compaction_id}/{partition}" for partition in groups
        ]
        with ThreadPoolExecutor(_THREADS) as pool:
            replaced = sum(
                pool.map(
                    partial(_merge_file_groups, spark, table),
                    groups.values(),
                    staging_paths,
                ),
                [],
            )
        journal.write(
            journal.latest().number + 1, {"name": compaction_id, "replaced": replaced}
        )
        finish_compaction(spark, table)
        has_merged = True
        if len(files) < _FILES_PER_PASS:
            return True


def finish_compaction(spark: SparkSession, table: str) -> None:
    """Complete the file swap recorded in the latest manifest, if it is still pending."""
    journal = _get_swap_journal(spark, table)
    number, manifest = journal.latest()
    if not manifest:
        return
    table_folder = Folder(spark, table)
    staging_folder = Folder(spark, f"{table}/_merged/{manifest['name']}")
    superseded_path = f"{table_folder.path}/{SUPERSEDED_DIR}/{uuid4().hex}"

    def publish_file(file: str) -> None:
        # Object stores move by copying, so an interrupted move may have left both copies.
        with suppress(FileExistsError):
            staging_folder.move(file, f"{table_folder.path}/{file}")

    def archive_file(file: str) -> None:
        if table_folder.exists(file):
            table_folder.move(file, f"{superseded_path}/{file}")

    with ThreadPoolExecutor(_THREADS) as pool:
        list(pool.map(publish_file, staging_folder.data_files()))
        list(pool.map(archive_file, manifest["replaced"]))
    journal.write(number + 1, {})
    log.info("the files in %s are no longer used and can be removed", superseded_path)


def _merge_file_groups(
    spark: SparkSession, table: str, groups: list[list[str]], folder: str
) -> list[str]:
    """Coalesce the input files into ``len(groups)`` files and return the input file names."""
    files = [file for group in groups for file in group]
    df = spark.read.parquet(*(f"{table}/{file}" for file in files), mergeSchema=True)
    df.coalesce(len(groups)).write.parquet(folder, compression="snappy")
    return files


def _get_swap_journal(spark: SparkSession, table: str) -> Journal:
    return Journal(spark, f"{table}/_swaps")


def _list_smallest_files(
    spark: SparkSession, table: str, max_bytes: int
) -> list[tuple[str, int]]:
    """List table-relative file paths and sizes, smallest first, without opening the files."""
    files_df = (
        spark.read.format("binaryFile").load(table).filter(col("length") < max_bytes)
    )
    for prefix in get_uncommitted_file_prefixes(spark, table):
        files_df = files_df.filter(~substring_index("path", "/", -1).startswith(prefix))
    sizes_df = files_df.select(
        substring_index("_metadata.file_path", "/", -2).alias("name"), "length"
    )
    smallest_files = sizes_df.orderBy("length", "name").take(_FILES_PER_PASS)
    return [(unquote(name), size) for name, size in smallest_files]


def _bin_pack_files(
    files: list[tuple[str, int]], max_bytes: int
) -> dict[str, list[list[str]]]:
    """Pack each partition's files into bins of at most ``max_bytes``, omitting single-file bins."""
    groups = defaultdict(list)
    remaining_bytes = defaultdict(int)
    for name, size in files:
        partition = name.partition("/")[0]
        if size > remaining_bytes[partition] or partition not in groups:
            groups[partition].append([])
            remaining_bytes[partition] = max_bytes
        groups[partition][-1].append(name)
        remaining_bytes[partition] -= size
    mergeable_groups = {
        partition: [g for g in bins if len(g) > 1] for partition, bins in groups.items()
    }
    return {partition: bins for partition, bins in mergeable_groups.items() if bins}
