"""Streaming jobs that curate and deduplicate records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shelflake.functions.times import format_instant, utc_date
from shelflake.operators import cards
from shelflake.operators.crawls import HTTP_OK, REQUEST_KEYS, requests, with_html
from shelflake.operators.curation import DEFAULT_RULES, CurationRules, curate
from shelflake.operators.records import parse_records
from shelflake.operators.skew import prefilter_by_keys
from shelflake.schemas import CURATED_SCHEMA, RAW_FIELDS, RAW_RECORD_SCHEMA
from shelflake.session import SMALL_BATCH_SETTINGS
from shelflake.sources.curated_zone import append_curated, read_curated
from shelflake.sources.scratch import materialize, scratch_scope
from shelflake.streaming.logs import DatePartitionedLog, collect_distinct_days
from shelflake.streaming.runner import (
    StreamConfig,
    StreamingJob,
    deduplicate_stream,
    get_large_state_settings,
)

CURATED_CARD_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("position", IntegerType()),
        *CURATED_SCHEMA,
    ]
)


@dataclass
class LineCuration(StreamingJob):
    """Curates a stream of raw lines into the curated zone at ``path``, exactly once per file.

    The zone stays a plain Parquet folder, which batch loads, discovery and compaction can share.
    """

    rules: CurationRules = DEFAULT_RULES

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        curated = curate(parse_records(stream.select("line")), self.rules)
        return config.each_batch(curated, self._append)

    def read(self) -> DataFrame:
        return read_curated(self.spark, self.path)

    def _append(self, curated: DataFrame, load_id: str) -> None:
        append_curated(curated, self.path, load_id)


@dataclass
class PageCuration(StreamingJob):
    """Extracts and curates each HTTP 200 page once, without waiting for its run to finish.

    Dry runs are skipped. The output has the curated columns plus ``run_id`` and ``position``. Pages
    are deduplicated on a narrow projection, so only the HTML of new pages is sent to Python.
    Duplicates share the original's timestamp, so a batch only checks pages seen on its own dates.
    """

    runs: DataFrame
    layout: cards.CardLayout = cards.DEFAULT_LAYOUT
    rules: CurationRules = DEFAULT_RULES

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        successful_pages = stream.filter(col("status") == HTTP_OK)
        return config.each_batch(
            successful_pages, self._absorb, settings=SMALL_BATCH_SETTINGS
        )

    def read(self) -> DataFrame:
        return read_curated(self.spark, self.path, CURATED_CARD_SCHEMA)

    def _absorb(self, pages: DataFrame, load_id: str) -> None:
        processed_log = DatePartitionedLog(
            self.spark, f"{self.path}/_pages/seen", "run_id bigint, page int"
        )
        non_dry_runs = self.runs.filter(~col("dry_run")).select("run_id", "base_url")
        with scratch_scope(self.spark):
            batch_requests = requests(pages, utc_date(col("fetched_at")).alias("day"))
            batch_requests = materialize(
                batch_requests.join(non_dry_runs, "run_id"), "arrived"
            )
            new_requests = batch_requests.join(
                processed_log.read(collect_distinct_days(batch_requests)),
                REQUEST_KEYS,
                "left_anti",
            )

            scraped_at = format_instant(col("fetched_at"))
            candidate_pages = prefilter_by_keys(pages, batch_requests, "run_id")
            new_pages = with_html(new_requests, candidate_pages).withColumn(
                "scraped_at", scraped_at
            )
            raw_records = cards.with_book_fields(
                cards.extract_cards(new_pages, self.layout)
            )
            append_curated(
                curate(raw_records, self.rules, keep=["run_id", "position"]),
                self.path,
                load_id,
            )
            processed_log.append(new_requests, load_id)


class RecordDeduplication(StreamingJob):
    """Parses a stream of raw lines and appends the deduplicated records.

    The state store holds a 32-byte digest per record instead of the full record.
    """

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        digest = unhex(sha2(cards.record_json(), 256))
        records = parse_records(stream.select("line")).withColumn("digest", digest)
        deduplicated = deduplicate_stream(records, ["digest"]).select(*RAW_FIELDS)
        return config.append_to(
            deduplicated, self.path, get_large_state_settings(self.spark)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(RAW_RECORD_SCHEMA).parquet(self.path)
