"""Larger tables produce more tasks, not larger tasks. All listings are synthetic test data."""

from collections import Counter
from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shelflake.operators import history, identity, listings, mart, skew
from shelflake.session import SHUFFLE_PARTITIONS, temporary_settings
from shelflake.sources import scratch
from shelflake.sources.exports import export_csv, read_export
from shelflake.streaming.listings import CurrentListings, PriceAlerts
from shelflake.streaming.replay import replay_table
from shelflake.streaming.runner import StreamConfig, stream_parquet
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.rows import BASE_URL, at, make_book, data_files, make_df, to_iso_utc


def make_observation(index: int) -> dict:
    listing_id, day = divmod(index, 4)
    return make_book(
        run_id=day // 2,
        detail_url=f"{BASE_URL}/{listing_id}.html",
        price_raw=f"£{40 - 10 * day}.00",
        availability="In stock" if day % 2 else "Sold out",
        scraped_at=to_iso_utc(at(days=day)),
    )


def run_with_peak_task_count(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Return the rows collected from ``build_df`` and the highest task count of any stage."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = collect_rows(build_df())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return rows, max(stage.numTasks for stage in stages if stage)


@pytest.fixture
def assert_spread_by_rows(spark, monkeypatch):
    """Assert that a transform's task count scales with row count without changing its output."""

    def check(transform: Callable[[DataFrame], DataFrame]) -> None:
        min_tasks = 3 * spark.sparkContext.defaultParallelism + 5
        raw_df = make_df(
            spark,
            "raw_books",
            [make_observation(index) for index in range(4 * min_tasks)],
        )
        expected_rows = collect_rows(transform(raw_df))
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
        rows, peak_tasks = run_with_peak_task_count(spark, lambda: transform(raw_df))
        assert rows and peak_tasks >= min_tasks
        assert_same_rows(rows, expected_rows)

    return check


def test_price_cuts_scales_tasks_with_row_count(assert_spread_by_rows):
    assert_spread_by_rows(history.price_cuts)


def test_price_history_scales_tasks_with_row_count(assert_spread_by_rows):
    assert_spread_by_rows(history.price_history)


@pytest.fixture
def bulky(spark, tmp_path):
    """Yield records from 16 files with an 8 MB open cost each, read in one task by default."""
    raw_df = make_df(
        spark, "raw_books", [make_observation(index) for index in range(640)]
    )
    raw_df.repartition(16, "detail_url").write.parquet(str(tmp_path / "raw"))
    settings = {
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with temporary_settings(spark, settings):
        yield spark.read.schema(raw_df.schema).parquet(str(tmp_path / "raw"))


def test_listings_stream_reads_micro_batches_in_small_tasks(
    spark, bulky, tmp_path, monkeypatch
):
    partition_counts = []
    original_current_listings = listings.current_listings

    def spy_current_listings(batch_df: DataFrame) -> DataFrame:
        partition_counts.append(batch_df.rdd.getNumPartitions())
        return original_current_listings(batch_df)

    monkeypatch.setattr(listings, "current_listings", spy_current_listings)
    result_df = replay_table(
        bulky, ["run_id"], CurrentListings(spark, str(tmp_path / "table")), 1
    )
    assert partition_counts == [4]
    assert_same_rows(
        result_df, original_current_listings(bulky).select(result_df.columns)
    )


def test_stockout_spells_scales_tasks_with_row_count(assert_spread_by_rows):
    assert_spread_by_rows(history.stockout_spells)


def test_large_single_partition_export_round_trips_through_multiple_files(
    spark, tmp_path
):
    source_df = spark.range(0, 250_001, 1, 1).selectExpr("id", "'two\\nlines' AS text")
    export_dir = export_csv(source_df, str(tmp_path))
    reloaded_df = read_export(spark, export_dir, source_df.schema)
    assert len(data_files(export_dir)) == 2
    assert reloaded_df.count() == 250_001 and source_df.exceptAll(reloaded_df).isEmpty()


def test_band_transitions_scales_tasks_with_row_count(assert_spread_by_rows):
    assert_spread_by_rows(history.band_transitions)


def test_dedupe_records_scales_tasks_with_row_count(assert_spread_by_rows):
    assert_spread_by_rows(listings.dedupe_records)


def test_dedupe_records_merges_duplicates_for_hot_and_normal_keys(
    spark, few_rows_are_heavy
):
    raw_df = make_df(
        spark,
        "raw_books",
        [make_book()] * 20
        + [make_observation(0)] * 2
        + [make_book(detail_url=None)] * 2,
    )
    assert sorted(row.copies for row in listings.dedupe_records(raw_df).collect()) == [
        1,
        1,
        2,
        20,
    ]


def test_price_alerts_avoid_shuffle_join_on_large_price_history(
    spark, tmp_path, monkeypatch
):
    def make_sighting(url: str, week: int, price: int) -> dict:
        return make_book(
            detail_url=url,
            scraped_at=to_iso_utc(at(weeks=week)),
            price_raw=f"£{price}.00",
        )

    # The late records pull in weeks 0, 2, 8 and 10. Without week 5, the price of "a" appears
    # to halve between weeks 2 and 8.
    initial_batch = [
        make_sighting("a", week, price)
        for week, price in ((0, 40), (2, 40), (5, 20), (8, 20))
    ]
    initial_batch += [make_sighting("b", 8, 40), make_sighting("b", 10, 30)]
    late_batch = [make_sighting("a", 1, 60), make_sighting("b", 9, 35)]
    expected_df = history.price_drops(
        listings.sightings(make_df(spark, "raw_books", initial_batch + late_batch))
    )
    plans = []
    original_price_drops = history.price_drops

    def spy_price_drops(sightings_df: DataFrame, *args) -> DataFrame:
        plans.append(get_physical_plan(sightings_df))
        return original_price_drops(sightings_df, *args)

    monkeypatch.setattr(history, "price_drops", spy_price_drops)
    monkeypatch.setattr(skew, "BROADCAST_IDS", 0)
    job = PriceAlerts(spark, str(tmp_path / "alerts"))
    input_dir = str(tmp_path / "inbox")
    for batch in (initial_batch, late_batch):
        raw_df = make_df(spark, "raw_books", batch)
        raw_df.write.mode("append").parquet(input_dir)
        stream_df = stream_parquet(spark, input_dir, raw_df.schema)
        job.watch(
            stream_df, StreamConfig(str(tmp_path / "progress"))
        ).awaitTermination()
    assert_same_rows(job.read(), expected_df)
    assert len(plans) == 2 and "Join" not in plans[1]


def test_best_value_per_shop_reads_in_small_tasks(spark, bulky):
    rows, peak_tasks = run_with_peak_task_count(
        spark, lambda: listings.best_value_per_shop(bulky)
    )
    assert len(rows) == 15 and peak_tasks >= 8


def test_current_listings_reads_in_small_tasks(spark, bulky):
    rows, peak_tasks = run_with_peak_task_count(
        spark, lambda: listings.current_listings(bulky)
    )
    assert len(rows) == 160 and peak_tasks >= 8


def test_price_rating_frontier_reads_in_small_tasks(spark, bulky):
    rows, peak_tasks = run_with_peak_task_count(
        spark, lambda: listings.price_rating_frontier(bulky)
    )
    assert len(rows) == 160 and peak_tasks >= 8


def test_match_books_scales_tasks_with_title_variant_count(spark, monkeypatch):
    min_tasks = 3 * spark.sparkContext.defaultParallelism + 5
    titles = [
        f"The {word} Keeper{' on' * min_tasks}"
        for word in ["Lighthouse"] * 3 + ["Lighthose"]
    ]
    rows = [
        make_book(shop_id=shop_id, title=title) for shop_id, title in enumerate(titles)
    ]
    raw_df = make_df(spark, "raw_books", rows)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    matched_rows, peak_tasks = run_with_peak_task_count(
        spark, lambda: identity.match_books(raw_df).select("book_title")
    )
    assert matched_rows == [(titles[0],)] * 4 and peak_tasks >= min_tasks


def test_daily_facts_are_built_in_small_tasks(spark, bulky):
    shops_df = make_df(spark, "shops", [])
    rows, peak_tasks = run_with_peak_task_count(
        spark, lambda: mart.build_star_schema(bulky, shops_df).daily_facts
    )
    assert len(rows) == 640 and peak_tasks >= 8


def test_fact_dimension_join_scales_tasks_with_row_count(spark, assert_spread_by_rows):
    shops_df = make_df(spark, "shops", [])
    assert_spread_by_rows(
        lambda raw_df: mart.flatten(mart.build_star_schema(raw_df, shops_df)).drop(
            "listing_key"
        )
    )


def test_key_exceeding_task_size_is_hot_despite_small_share_of_rows(spark):
    listing_col = when(col("id") % 25 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(10_000_000).select(listing_col.alias("listing"))
    is_hot_key = skew.detect_hot_keys(df, ["listing"])
    assert is_hot_key is not None
    assert collect_rows(df.filter(is_hot_key).groupBy("listing").count()) == [
        (-1, 400_000)
    ]


def test_stockout_spells_splits_hot_key_across_partitions(
    spark, monkeypatch, few_rows_are_heavy
):
    observations = [
        make_observation(day % 4) | {"scraped_at": to_iso_utc(at(days=day))}
        for day in range(400)
    ]
    raw_df = make_df(spark, "raw_books", observations)
    with temporary_settings(spark, {skew.HOT_KEY_ROWS_CONF: "1000"}):
        expected_rows = collect_rows(history.stockout_spells(raw_df))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    spells_df = history.stockout_spells(raw_df)
    rows = collect_rows(spells_df.withColumn("task", spark_partition_id()))
    assert len(rows) == 200 and max(Counter(row[-1] for row in rows).values()) <= 10
    assert_same_rows([row[:-1] for row in rows], expected_rows)


def test_band_transitions_reads_hot_key_in_small_tasks(
    spark, bulky, monkeypatch, few_rows_are_heavy
):
    partition_counts = []
    original_store = scratch.store

    def spy_store(df: DataFrame, path: str) -> DataFrame:
        partition_counts.append(bulky.select("rating").rdd.getNumPartitions())
        return original_store(df, path)

    monkeypatch.setattr(scratch, "store", spy_store)
    single_listing_df = bulky.withColumn("detail_url", lit(f"{BASE_URL}/0.html"))
    assert collect_rows(history.band_transitions(single_listing_df)) == [
        ("high", "high", 3, 1, 1.0)
    ]
    assert partition_counts == [8]


@pytest.fixture
def in_one_row_group(spark, tmp_path):
    """Return a function that writes records to one row group, so a single task reads them all."""

    def write_single_row_group(raw_df: DataFrame) -> DataFrame:
        return scratch.store(raw_df.coalesce(1), str(tmp_path / uuid4().hex))

    return write_single_row_group


def test_best_value_per_shop_scales_tasks_for_large_row_group(
    assert_spread_by_rows, in_one_row_group
):
    assert_spread_by_rows(
        lambda raw_df: listings.best_value_per_shop(in_one_row_group(raw_df))
    )


@pytest.mark.parametrize("copies", [0, 20])
def test_current_listings_scales_tasks_for_large_row_group(
    spark, assert_spread_by_rows, in_one_row_group, few_rows_are_heavy, copies
):
    skewed_df = make_df(
        spark, "raw_books", [make_book()] * copies + [make_book(detail_url=None)]
    )
    assert_spread_by_rows(
        lambda raw_df: listings.current_listings(
            in_one_row_group(raw_df.union(skewed_df))
        )
    )


def test_price_rating_frontier_scales_tasks_for_large_row_group(
    assert_spread_by_rows, in_one_row_group
):
    assert_spread_by_rows(
        lambda raw_df: listings.price_rating_frontier(in_one_row_group(raw_df))
    )


def scatter_across_partitions(raw_df: DataFrame) -> DataFrame:
    """Split records into small partitions with about one row per listing, like time-ordered files."""
    return raw_df.repartition(raw_df.sparkSession.sparkContext.defaultParallelism + 2)


@pytest.mark.parametrize("copies", [0, 20])
def test_current_listings_scales_tasks_for_unclustered_input(
    spark, assert_spread_by_rows, few_rows_are_heavy, copies
):
    skewed_df = make_df(
        spark, "raw_books", [make_book()] * copies + [make_book(detail_url=None)]
    )
    assert_spread_by_rows(
        lambda raw_df: listings.current_listings(
            scatter_across_partitions(raw_df.union(skewed_df))
        )
    )


def test_best_value_per_shop_scales_tasks_for_unclustered_input(assert_spread_by_rows):
    assert_spread_by_rows(
        lambda raw_df: listings.best_value_per_shop(scatter_across_partitions(raw_df))
    )


@pytest.mark.parametrize(("chosen", "used"), [("4", "50"), ("900", "900")])
def test_shuffle_partitions_are_never_lowered_and_are_restored_on_exit(
    spark, chosen, used
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, chosen)
    original_conf = session.conf.getAll
    with skew.ensure_shuffle_partitions(session, 50 * skew.ROWS_PER_TASK):
        assert session.conf.get(SHUFFLE_PARTITIONS) == used
    assert session.conf.getAll == original_conf


def test_price_rating_frontier_scales_tasks_for_unclustered_input(
    assert_spread_by_rows,
):
    assert_spread_by_rows(
        lambda raw_df: listings.price_rating_frontier(scatter_across_partitions(raw_df))
    )


def test_price_rating_frontier_avoids_sort_merge_join_unless_too_large_to_broadcast(
    spark, monkeypatch
):
    offers = {
        "best": (5, 30),
        "twin": (5, 30),
        "beaten": (4, 30),
        "cheap": (3, 9),
        "dear": (3, 10),
    }
    rows = [
        make_book(detail_url=url, rating=rating, price_raw=f"£{price}.00")
        for url, (rating, price) in offers.items()
    ]
    raw_df = make_df(spark, "raw_books", rows)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join_df = listings.price_rating_frontier(raw_df)
        assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
        monkeypatch.setattr(skew, "BROADCAST_IDS", 0)
        shuffle_join_df = listings.price_rating_frontier(raw_df)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert sorted(row.detail_url for row in broadcast_join_df.collect()) == [
            "best",
            "cheap",
            "twin",
        ]
        assert_same_rows(shuffle_join_df, broadcast_join_df)
