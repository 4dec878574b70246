"""Entity resolution queries that match books across different titles and URLs."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import identity, similarity
from shelflake.plans.shared_sql import HAS_LISTING_URL
from shelflake.plans.workspace import raw_books


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate title pairs, such as those differing by a typo or punctuation."""
    return similarity.similar_titles(raw_books(spark, data_dir))


def listing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a canonical URL per book and shop, following URL and title changes transitively."""
    return identity.listing_lineage(raw_books(spark, data_dir))


LISTING_LINEAGE_SQL = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT shop_id, title, detail_url FROM raw_books WHERE {HAS_LISTING_URL}),
links AS (
    SELECT DISTINCT a.detail_url AS source, b.detail_url AS target
    FROM named a JOIN named b USING (shop_id, title) WHERE title NOT IN ('', 'Unknown')),
reach (detail_url, reached) AS (
    SELECT detail_url, detail_url FROM named
    UNION SELECT detail_url, target FROM reach JOIN links ON source = reached)
SELECT detail_url, min(reached) AS lineage_url, count(*) AS lineage_size FROM reach GROUP BY 1"""


def book_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings from all shops into distinct books and editions."""
    return identity.match_books(raw_books(spark, data_dir))
