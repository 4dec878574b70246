"""Count or list the matching pairs of a Jaccard similarity self-join.

Candidates come from :mod:`shelflake.llm.jaccard_join`. Clustering needs only enough pairs to
connect each component, but here every pair is required, so each pair of blocks in a candidate group
is compared in a tile. Two shingle sets may share several groups. Their pair is assigned to the
group with the smallest ``hub``, so it is found exactly once and a tile can count its matches
without emitting them.

Exact duplicates add no cost, but the work is quadratic in the size of a *near*-duplicate group.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
    zeroifnull,
)

from shelflake.llm.frames import DOCUMENT_KEY, pack_and_join, document_key, unpack_docs
from shelflake.llm.jaccard_join import Candidates, TaskLimits, find_candidates
from shelflake.llm.shingles import (
    SimilarityConfig,
    count_pairwise_overlaps,
    build_shingle_sets,
)
from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import (
    materialize,
    materialize_result,
    scratch_folder,
    scratch_scope,
    store,
)

_PAIR_SCHEMA = (
    "a long, a_version long, b long, b_version long, n_common long, similarity double"
)


class SimilarPairs(NamedTuple):
    """Self-join result, omitting pairs implied by exact duplicates. A ``version`` is a text hash.

    Attributes:
        members: Maps each ``doc_id`` and ``version`` to the ``set_id`` and ``set_version`` of its
            representative, the document with the smallest key among those with the same shingles.
        pairs: One row per matching pair of representatives: ``a``, ``a_version``, ``b`` and
            ``b_version`` (the larger key), ``n_common`` shared shingles and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def count_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Add ``n_links``, the number of other matching documents, including exact duplicates.

    Texts are never truncated. Duplicate rows count as one document, and different texts with the
    same id count separately. Rows with a null id or no words get 0. Empty input returns no rows.
    """

    def count_tile_matches(tile: pa.Table) -> pa.Table:
        match_counts = _compare_tile(tile, rule).links @ tile["copies"].to_numpy()
        return tile.select(["digest"]).append_column("partners", pa.array(match_counts))

    def compute_counts() -> DataFrame:
        candidates = find_candidates(docs, rule, limits)
        distinct_docs = materialize(_get_distinct_documents(candidates), "documents")
        copy_counts = distinct_docs.groupBy("digest").agg(count("*").alias("copies"))
        copy_counts = materialize(copy_counts, "copies")
        weights = candidates.sets.select("digest", *DOCUMENT_KEY).join(
            copy_counts, "digest"
        )
        tiles = _group_into_tiles(
            candidates.members,
            candidates.texts.join(weights, list(DOCUMENT_KEY)),
            limits,
        )
        tile_counts = tiles.applyInArrow(
            count_tile_matches, "digest array<long>, partners long"
        )
        partial_counts = tile_counts.union(
            copy_counts.select("digest", col("copies") - 1)
        )
        totals = partial_counts.groupBy("digest").agg(
            F.sum("partners").alias("n_links")
        )
        return join_summary(distinct_docs, totals, ["digest"]).drop("digest")

    counts = materialize_result(docs.sparkSession, "link-counts", compute_counts)
    return unpack_docs(
        pack_and_join(docs, counts, **document_key()), n_links=zeroifnull("n_links")
    )


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets and the document-to-set mapping.

    Texts are never truncated. Duplicate rows count as one document, and different texts with the
    same id count separately. Rows with a null id or no words are excluded. Empty input returns no
    rows.
    """

    def list_tile_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        is_match, overlaps, sizes = _compare_tile(tile, rule)
        a, b = np.nonzero(np.triu(is_match))
        n_common = overlaps[a, b].astype(np.int64)
        return pa.table(
            {
                "a": tile["doc_id"].take(a),
                "a_version": tile["version"].take(a),
                "b": tile["doc_id"].take(b),
                "b_version": tile["version"].take(b),
                "n_common": n_common,
                "similarity": n_common / (sizes[a] + sizes[b] - n_common),
            }
        )

    output_dir = scratch_folder(docs.sparkSession, "similar-pairs")
    with scratch_scope(docs.sparkSession):
        candidates = find_candidates(docs, rule, limits)
        sets = candidates.sets.select("digest", *DOCUMENT_KEY).toDF(
            "digest", "set_id", "set_version"
        )
        members = (
            _get_distinct_documents(candidates).join(sets, "digest").drop("digest")
        )
        pairs = _group_into_tiles(
            candidates.members, candidates.texts, limits
        ).applyInArrow(list_tile_pairs, _PAIR_SCHEMA)
        return SimilarPairs(
            store(members, f"{output_dir}/members"), store(pairs, f"{output_dir}/pairs")
        )


def _get_distinct_documents(candidates: Candidates) -> DataFrame:
    return candidates.described.select(*DOCUMENT_KEY, "digest").distinct()


def _group_into_tiles(
    members: DataFrame, texts: DataFrame, limits: TaskLimits
) -> GroupedData:
    """Group texts into tiles, one for each pair of blocks in a candidate group.

    Each row has its own ``block``, the block it is compared against (``facing``), and its sorted
    ``hubs`` up to and including the current one.
    """
    memberships = (
        members.groupBy("doc_id")
        .agg(F.max("size").alias("size"), sort_array(collect_set("hub")).alias("hubs"))
        .select("*", posexplode("hubs").alias("before", "hub"))
        .withColumn("hubs", F.slice("hubs", 1, col("before") + 1))
    )
    block_counts = members.groupBy("hub").agg(
        limits.blocks_for(lit(True)).alias("blocks")
    )
    block = pmod(xxhash64("doc_id"), col("blocks")).alias("block")
    other_block = explode(sequence(lit(0), col("blocks") - 1)).alias("facing")
    return (
        join_summary(memberships, block_counts, ["hub"])
        .join(texts, "doc_id")
        .select(*texts.columns, "hub", "hubs", block, other_block)
        .withColumn("tile", sort_array(array("block", "facing")))
        .groupBy("hub", "tile")
    )


class _TileComparison(NamedTuple):
    """A mask of the matches assigned to this tile, pairwise shingle overlaps, and set sizes."""

    links: np.ndarray
    common: np.ndarray
    sizes: np.ndarray


def _compare_tile(tile: pa.Table, rule: SimilarityConfig) -> _TileComparison:
    shingles, offsets = build_shingle_sets(tile["text"].combine_chunks(), rule.words)
    sizes = np.diff(offsets)
    hubs = tile["hubs"].combine_chunks()
    overlaps = count_pairwise_overlaps(shingles, sizes)
    is_match = (
        overlaps * np.int64(100 + rule.percent)
        >= np.add.outer(sizes, sizes) * rule.percent
    )
    is_match &= (
        count_pairwise_overlaps(
            hubs.flatten().to_numpy(), hubs.value_lengths().to_numpy()
        )
        == 1
    )
    is_match &= np.equal.outer(tile["facing"].to_numpy(), tile["block"].to_numpy())
    np.fill_diagonal(is_match, False)
    return _TileComparison(is_match, overlaps, sizes)
