"""Exact top-k inner-product search with Fagin's threshold algorithm.

Vectors are partitioned into shards and queries into blocks, and each (block, shard) pair is
processed in one task. The task sorts the shard along every dimension, scans the sorted lists from
their ends and scores each vector the first time it is seen. A query stops once the upper bound for
unseen vectors is below its kth score. Only k rows per query and shard are shuffled to the final
ranking.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from shelflake.sources.scratch import materialize

_NO_SCORE = np.iinfo(np.int64).min + 1
_SCORING_BATCH_ROWS = 1024
_EXACT_DOUBLE_LIMIT = 2.0**52
_EXACT_LONG_LIMIT = 2.0**63 * (1 - 1e-9)


class TopKResult(NamedTuple):
    """The top-k ``rows`` and ``scores`` per query, and the number of inner products computed."""

    rows: np.ndarray
    scores: np.ndarray
    products: int


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is not finite or overflows."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < _EXACT_LONG_LIMIT, floor(scaled))

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_rows: int = 4096,
    shard_rows: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and with
    ``exclude_self`` a query never matches its own id. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are ignored, as are vectors whose squared norm overflows a long.
    Rows that share an id are deduplicated by keeping the greatest vector. If either input is empty,
    so is the result. ``block_rows`` and ``shard_rows`` control the task size.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, num_blocks = _partition_vectors(queries, "block", block_rows)
    vectors, num_shards = _partition_vectors(vectors, "shard", shard_rows)
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    replicated_vectors = vectors.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    candidates = replicated_queries.groupBy("block", "shard").cogroup(
        replicated_vectors.groupBy("block", "shard")
    )
    candidates = candidates.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_vectors(
    df: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with ``partition_col`` added, and the partition count."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.filter(col("vec_id").isNotNull() & (squared_norm < _EXACT_LONG_LIMIT))
    by_id = valid.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = materialize(
        by_id.agg(F.max("vector").cast("array<long>").alias("vector")), partition_col
    )
    num_partitions = max(1, ceil(deduplicated.count() / partition_rows))
    return (
        deduplicated.withColumn(
            partition_col, pmod(F.hash("vec_id"), lit(num_partitions))
        ),
        num_partitions,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    vectors = pa.concat_arrays(
        [table["vector"].combine_chunks() for table in (block, shard)]
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()

    excluded_rows = np.where(
        exclude_self & np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    top_k = threshold_algorithm(
        matrix[: len(block)], matrix[len(block) :], k, excluded_rows
    )
    query_indices, ranks = np.nonzero(top_k.scores > _NO_SCORE)
    matches = {
        "vec_id": ids[top_k.rows[query_indices, ranks]],
        "score": top_k.scores[query_indices, ranks],
    }
    return pa.table({"query_id": query_ids[query_indices], **matches})


def threshold_algorithm(
    queries: np.ndarray, vectors: np.ndarray, k: int, own: np.ndarray
) -> TopKResult:
    """Find the top ``k`` rows of ``vectors`` for each query, excluding the row given in ``own``.

    Ties go to earlier rows. All queries scan the sorted lists together, doubling the depth on each
    pass, so the newly seen vectors can be scored with a matrix product.
    """
    max_norms = [
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (queries, vectors)
    ]
    fits_doubles = max_norms[0] * max_norms[1] < _EXACT_DOUBLE_LIMIT
    matmul = partial(np.matmul, dtype=np.float64 if fits_doubles else np.int64)
    sorted_rows = np.argsort(vectors, axis=0)
    dimensions = np.arange(vectors.shape[1])

    rows = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), _NO_SCORE)
    active = np.arange(len(queries))
    seen = np.zeros(len(vectors), bool)
    depth = num_products = 0
    while len(active) and not seen.all():
        active_queries = queries[active]
        scan_range = slice(depth, min(2 * depth + 1, len(vectors)))
        high_rows = sorted_rows[::-1][scan_range][:, (active_queries >= 0).any(axis=0)]
        low_rows = sorted_rows[scan_range][:, (active_queries < 0).any(axis=0)]
        candidates = np.union1d(high_rows, low_rows)
        new_rows = candidates[~seen[candidates]]
        depth = scan_range.stop
        seen[new_rows] = True
        for start in range(0, len(new_rows), _SCORING_BATCH_ROWS):
            batch_rows = new_rows[start : start + _SCORING_BATCH_ROWS]
            batch_scores = matmul(active_queries, vectors[batch_rows].T).astype(
                np.int64
            )
            batch_scores[own[active, None] == batch_rows] = _NO_SCORE
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], batch_rows, batch_scores
            )
            num_products += batch_scores.size

        high = vectors[sorted_rows[-depth], dimensions]
        low = vectors[sorted_rows[depth - 1], dimensions]
        terms = (active_queries * np.where(active_queries >= 0, high, low)).astype(
            np.float64
        )
        # Doubles cannot overflow here, and the margin covers their rounding error.
        upper_bound = terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)
        active = active[scores[active, -1] <= upper_bound]
    return TopKResult(rows, scores, num_products)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge candidates into the top k. ``new_rows`` must be ascending. Mutates ``new_scores``."""
    k = rows.shape[1]
    query_indices = np.arange(len(rows))
    rows, scores = [rows], [scores]
    for _ in range(min(k, len(new_rows))):
        top_indices = new_scores.argmax(axis=1)
        rows.append(new_rows[top_indices])
        scores.append(new_scores[query_indices, top_indices])
        new_scores[query_indices, top_indices] = _NO_SCORE
    rows = np.column_stack(rows)
    scores = np.column_stack(scores)
    order = np.lexsort((rows, -scores))[:, :k]
    return np.take_along_axis(rows, order, 1), np.take_along_axis(scores, order, 1)
