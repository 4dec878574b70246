"""Tests for idempotent writes, atomic table commits, compaction, exports and scratch space."""

from math import inf, nan
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import pytest

from shelflake.jobs import upkeep
from shelflake.jobs.discover import discover_curated
from shelflake.operators.curation import curate
from shelflake.session import temporary_settings
from shelflake.sources import curated_zone, scratch
from shelflake.sources.commits import Journal, append_once
from shelflake.sources.compaction import compact
from shelflake.sources.exports import export_csv, read_export
from shelflake.sources.snapshots import KeyedTable, SnapshotTable
from shelflake.sources.storage import Folder
from tests.compare import assert_same_rows, collect_sorted_values
from tests.failures import stopped_at
from tests.rows import at, make_book, data_files, make_df, to_iso_utc

ONE_FILE_PER_TASK = {"spark.sql.adaptive.enabled": "false"}


def test_journal_returns_latest_entry_and_rejects_duplicate_version(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, None)
    for version in range(1, 10):
        journal.write(version, {"n": version})
        assert journal.latest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        journal.write(9, {})


@pytest.mark.parametrize("visible", [0, 1, 2, 3])
def test_retry_completes_partially_written_load(spark, tmp_path, visible):
    df = spark.range(0, 6, 1, 3).selectExpr("id % 3 AS id")
    with stopped_at(Folder, "move", call=2), temporary_settings(
        spark, ONE_FILE_PER_TASK
    ):
        append_once(df, str(tmp_path), "load")
    for file in data_files(tmp_path)[visible:]:
        file.unlink()
    existing_files = data_files(tmp_path)
    assert len(existing_files) == visible
    assert [append_once(df, str(tmp_path), "load") for _ in range(2)] == [True, False]
    assert collect_sorted_values(spark.read.parquet(str(tmp_path)), "id") == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]
    assert set(existing_files) <= set(data_files(tmp_path))


def test_move_count_is_independent_of_file_count(spark, tmp_path):
    def count_moves(num_files: int) -> int:
        with patch.object(
            Folder, "move", autospec=True, side_effect=Folder.move
        ) as mock_move:
            append_once(
                spark.range(0, num_files, 1, num_files),
                f"{tmp_path}/{num_files}",
                "load",
            )
        assert len(data_files(f"{tmp_path}/{num_files}")) == num_files
        return mock_move.call_count

    with temporary_settings(spark, ONE_FILE_PER_TASK):
        assert count_moves(1) == count_moves(12)


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_parts=2)
    for version in range(3):
        table.upsert(
            spark.range(version, 3, 1, 1).selectExpr("id", f"{version} AS version")
        )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_only_replaced_snapshots_are_listed_as_superseded(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(spark.range(1))
    assert table.superseded_folders() == []
    table.overwrite(spark.range(2))
    with stopped_at(Journal, "write"):
        table.overwrite(spark.range(3))
    assert [
        spark.read.parquet(path).count() for path in table.superseded_folders()
    ] == [1]


def test_price_upsert_is_atomic_and_applies_only_newer_prices(spark, tmp_path):
    table = upkeep.open_price_table(spark, str(tmp_path))

    def upsert_price(price: str, day: int):
        raw_df = make_df(
            spark,
            "raw_books",
            [make_book(price_raw=price, scraped_at=to_iso_utc(at(days=day)))],
        )
        return tuple(
            upkeep.upsert_prices(table, raw_df).select("price_gbp", "action").first()
        )

    assert upsert_price("£5", day=5) == (5.0, "inserted")
    assert upsert_price("£1", day=1) == upsert_price("£4", day=5) == (5.0, "kept")
    with stopped_at(Journal, "write"):
        upsert_price("£9", day=9)
    assert collect_sorted_values(table.read(), "price_gbp") == [5.0]
    assert [upsert_price("£6", day=6), upsert_price("£6", day=6)] == [
        (6.0, "updated"),
        (6.0, "kept"),
    ]


class TestCompaction:
    @pytest.fixture
    def load(self, spark):
        return curate(
            make_df(
                spark,
                "raw_books",
                [make_book(rating=1), make_book(rating=5), make_book(rating=5)],
            )
        )

    @pytest.fixture
    def zone(self, load, tmp_path) -> str:
        for i in range(4):
            curated_zone.append_curated(load, str(tmp_path), f"load-{i}")
        return str(tmp_path)

    def test_writes_one_file_per_band_in_separate_tasks(self, spark, zone):
        expected = curated_zone.read_curated(spark, zone).toArrow()
        assert compact(spark, zone)
        assert_same_rows(curated_zone.read_curated(spark, zone), expected)
        files = data_files(zone)
        assert [file.parent.name for file in files] == [
            "rating_band=high",
            "rating_band=low",
        ]
        assert len({file.name for file in files}) == 2
        assert not compact(spark, zone)

    def test_respects_target_file_size(self, spark, zone):
        target_bytes = curated_zone.get_usage_by_band(spark, zone)["high"].bytes // 2
        report_df = upkeep.compact_curated(spark, zone, target_bytes)
        assert_same_rows(
            report_df.select("files_before", "files_after"), [(4, 2), (4, 2)]
        )

    @pytest.mark.parametrize(
        "move", [1, 2, 5, 12], ids=["receipt", "in", "out", "closing"]
    )
    def test_interruption_does_not_lose_or_duplicate_rows(self, spark, zone, move):
        with stopped_at(Folder, "move", call=move):
            compact(spark, zone)
        assert curated_zone.read_curated(spark, zone).count() == 12
        compact(spark, zone)
        assert spark.read.parquet(zone).count() == 12
        assert len(data_files(zone)) == 2

    def test_subsequent_loads_are_idempotent_and_visible_to_all_readers(
        self, spark, zone, load, database
    ):
        discover_curated(spark, zone, database)
        compact(spark, zone)
        for load_id in ("load-3", "load-4"):
            curated_zone.append_curated(load, zone, load_id)
        assert curated_zone.read_curated(spark, zone).count() == 15
        assert spark.read.parquet(zone).count() == 15
        assert spark.table(f"{database}.curated_books").count() == 15

    def test_merges_small_files_and_skips_large_file(self, spark, zone):
        small_files = data_files(zone)
        books = [make_book(title=uuid4().hex) for _ in range(5000)]
        curated_zone.append_curated(curate(make_df(spark, "raw_books", books)), zone)
        [large_file] = set(data_files(zone)) - set(small_files)
        assert compact(spark, zone, large_file.stat().st_size // 4)
        assert large_file in data_files(zone) and len(data_files(zone)) == 3

    def test_skips_files_from_uncommitted_load(self, spark, zone, load):
        with stopped_at(Folder, "move", call=2):
            curated_zone.append_curated(load, zone, "stopped")
        compact(spark, zone)
        curated_zone.append_curated(load, zone, "stopped")
        assert spark.read.parquet(zone).count() == 15


def test_csv_exports_use_separate_folders_and_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'say "b", \\',
        "two\r\nlines\n",
        "\r",
        "#c",
        "📖",
        '""',
        "\\N",
    ]
    numbers = [None, nan, inf, 0.1, 1e-30] * 2
    rows = [(text, number, at(microseconds=1)) for text, number in zip(texts, numbers)]
    df = spark.createDataFrame(
        rows, "text string, number double, time timestamp"
    ).coalesce(1)

    folders = {export_csv(df, str(tmp_path)) for _ in range(2)}
    assert len(folders) == 2
    for folder in folders:
        assert data_files(folder)[0].read_text("utf-8").startswith("text,number,time\n")
        assert_same_rows(read_export(spark, folder, df.schema), df)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        inner_folder = Folder(spark, scratch.scratch_folder(spark, "inner"))
        assert inner_folder.exists()
    assert not inner_folder.exists()
    assert outer_df.count() == 3


def test_cluster_requires_shared_scratch_folder():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))
