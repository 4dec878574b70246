"""Word shingle sets for documents: prefix filtering and exact comparison in bounded-size tiles."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, least, lit, log2, struct

from shelflake.llm import arrays
from shelflake.llm.words import (
    PIECE_BYTES,
    ngram_hashes,
    split_batches,
    tokenize_whitespace,
    text_slices,
)
from shelflake.sources.scratch import materialize

# Common shingles go in a hash table with one byte per bucket and a load factor of at most 1/8.
_BUCKET_BITS = 23
_MAX_COMMON_SHINGLES = 2**_BUCKET_BITS // 8
_MAX_FREQUENCY_LEVEL = 127

_COUNT_CHUNK_BYTES = 16 * PIECE_BYTES
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle width (``words``) and minimum Jaccard similarity (``percent`` / 100) of a match.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle, and a text without words yields none. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "words must be positive, and percent above 50 and at most 100"
            )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, with per-text offsets."""
    shingles, sizes = zip(
        *(_shingle_chunk(texts[rows], width) for rows in text_slices(texts))
    )
    return np.concatenate(shingles), arrays.lengths_to_offsets(np.concatenate(sizes))


def _shingle_chunk(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_whitespace(pc.ascii_lower(texts))
    counts = words.counts()
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    windows, offsets = words._replace(
        bounds=arrays.lengths_to_offsets(counts + padding)
    ).windows(width)
    shingles, offsets, _ = arrays.unique_per_segment(
        ngram_hashes(hashes, width)[windows], offsets
    )
    return shingles, np.diff(offsets)


def compute_set_prefixes(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute the ``size``, 128-bit ``digest`` and ``prefix`` of each document's shingle set.

    The prefix holds the set's first shingles in a global order, two more than a matching set can
    be missing, so matching sets that are not identical share at least two prefix shingles. Any
    order is correct; sorting common shingles last keeps boilerplate out of the prefixes.
    """
    summarize = partial(
        _summarize_shingle_sets,
        rule=rule,
        commonness=_build_frequency_table(texts, rule.words),
    )
    schema = (
        "doc_id long, version long, size long, digest array<long>, prefix array<long>"
    )
    return materialize(texts.mapInArrow(summarize, schema), "prefixes")


def _build_frequency_table(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size lookup table from hash bucket to log-scaled shingle frequency."""
    shingle_counts = texts.select("text").mapInArrow(
        partial(_count_shared_shingles, width=width), "shingle long, times long"
    )
    level = least(floor(log2(F.sum("times")) * 4), lit(_MAX_FREQUENCY_LEVEL)).cast(
        "byte"
    )
    bucket = col("shingle").bitwiseAND(2**_BUCKET_BITS - 1).cast("int").alias("slot")
    levels = (
        shingle_counts.groupBy("shingle")
        .agg(level.alias("level"))
        .select(bucket, "level")
    )
    levels = materialize(levels, "common-shingles")

    remaining_capacity = _MAX_COMMON_SHINGLES
    min_level = _MAX_FREQUENCY_LEVEL + 1
    for level_value, num_shingles in sorted(
        levels.groupBy("level").count().collect(), reverse=True
    ):
        remaining_capacity -= num_shingles
        if remaining_capacity >= 0:
            min_level = level_value
    common = levels.filter(col("level") >= min_level).toArrow()
    table = np.zeros(2**_BUCKET_BITS, np.uint8)
    np.maximum.at(
        table, common["slot"].to_numpy(), common["level"].to_numpy().view(np.uint8)
    )
    return table


def _count_shared_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count the shingles shared by multiple texts in a chunk; the rest are never shuffled."""
    for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
        shingles = build_shingle_sets(chunk["text"], width)[0].view(np.int64)
        shingles.sort()
        shared, duplicate_counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        yield pa.record_batch({"shingle": shared, "times": duplicate_counts + 1})


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig, commonness: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingles, offsets = build_shingle_sets(chunk["text"], rule.words)
        sizes = np.diff(offsets)
        sums = [
            arrays.sum_segments(values, offsets)
            for values in (shingles, arrays.splitmix64(shingles))
        ]
        levels = commonness[shingles.view(np.int64) & (len(commonness) - 1)].astype(
            np.uint64
        )
        ordered = arrays.sort_segments(
            levels << np.uint64(56) | shingles >> np.uint64(8), offsets
        )
        lengths = np.minimum(sizes, sizes * (100 - rule.percent) // 100 + 2)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "size": sizes,
                "digest": arrays.to_hash_list_array(
                    np.column_stack(sums).ravel(), np.full(len(sizes), 2)
                ),
                "prefix": arrays.to_hash_list_array(
                    ordered[arrays.concat_ranges(offsets[:-1], lengths)], lengths
                ),
            }
        )


def find_tile_edges(
    tile_assignments: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets of all documents assigned to the same ``hub`` and ``tile``.

    Returns edges as ``hub``, ``a``, ``b``: a star graph per connected component of a tile, rather
    than all matching pairs. In the component that contains the hub, ``a`` is the hub.
    """
    tiles = (
        tile_assignments.join(texts, "doc_id")
        .repartition("hub", "tile")
        .groupBy("hub", "tile")
        .agg(collect_list(struct("doc_id", "text")).alias("docs"))
    )
    return tiles.mapInArrow(
        partial(_find_batch_edges, rule=rule), "hub long, a long, b long"
    )


def _find_batch_edges(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch["docs"].flatten()
        tile_offsets = arrays.lengths_to_offsets(
            batch["docs"].value_lengths().to_numpy()
        )
        tile_bytes = arrays.sum_segments(
            pc.binary_length(docs.field("text")).to_numpy(), tile_offsets
        )
        for rows in arrays.split_by_weight(tile_bytes, PIECE_BYTES):
            yield _find_chunk_edges(batch[rows], rule)


def _find_chunk_edges(tiles: pa.RecordBatch, rule: SimilarityConfig) -> pa.RecordBatch:
    docs = tiles["docs"].flatten()
    tile_sizes = tiles["docs"].value_lengths().to_numpy()
    ids = docs.field("doc_id").to_numpy()
    hubs = np.repeat(tiles["hub"].to_numpy(), tile_sizes)
    shingles, offsets = build_shingle_sets(docs.field("text"), rule.words)
    roots = ids.copy()
    tile_offsets = arrays.lengths_to_offsets(tile_sizes)
    for start, end in zip(tile_offsets, tile_offsets[1:]):
        sizes = np.diff(offsets[start : end + 1])
        overlaps = count_pairwise_overlaps(
            shingles[offsets[start] : offsets[end]], sizes
        )
        hub_first = np.argsort(ids[start:end] != hubs[start], kind="stable")
        roots[start:end] = ids[
            start + _find_component_roots(overlaps, sizes, hub_first, rule.percent)
        ]
    is_leaf = roots != ids
    return pa.record_batch(
        {"hub": hubs[is_leaf], "a": roots[is_leaf], "b": ids[is_leaf]}
    )


def count_pairwise_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over the shared shingles only."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_boundary = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    num_columns = columns.max(initial=-1) + 1
    step = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, num_columns, step):
        block = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sizes), min(step, num_columns - start)), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _find_component_roots(
    overlaps: np.ndarray, sizes: np.ndarray, order: np.ndarray, percent: int
) -> np.ndarray:
    """Return each set's root: the member of its connected component that is first in ``order``."""
    roots = np.full(len(sizes), -1)
    for root in order:
        if roots[root] >= 0:
            continue
        roots[root], frontier = root, [root]
        while frontier:
            node = frontier.pop()
            is_similar = (
                overlaps[node] * np.int64(100 + percent)
                >= (sizes + sizes[node]) * percent
            )
            neighbors = np.flatnonzero(is_similar & (roots < 0))
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots
