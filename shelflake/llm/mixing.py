"""Mix sources to target weights, where a document may belong to several sources.

1. Documents are aggregated by *source set*, the set of sources that they belong to.
2. A min-cost flow allocates each source set's words to the source quotas, with a convex cost for
   repetition. It operates on source sets, never on documents. Sources that share no document,
   directly or transitively, cannot affect each other's flow, so each connected component is solved
   in its own group.
3. Each source set's documents are arranged in a ring in seeded random order, and each source gets
   the next range of word offsets, sized by its flow. Nothing repeats until the ring wraps around.

Offsets are computed with prefix sums over hash buckets, so that no window partition holds more than
about the square root of a source set's row count.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.flow import min_cost_flow
from shelflake.llm.frames import pack_and_join, unpack_docs
from shelflake.llm.quotas import Weights, with_weights, with_targets
from shelflake.llm.words import word_count
from shelflake.operators.components import connected_components
from shelflake.sources.scratch import materialize, materialize_result

_ALLOCATION_SCHEMA = pa.schema(
    {
        "sources": pa.list_(pa.string()),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "low": pa.int64(),
        "high": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, split by source ``weights``.

    ``weights`` maps sources to weights (0 if absent), or computes a weight from a source's rank in
    code point order, nulls last. No document is sampled more than ``max_epochs`` times, and a
    source's shortfall is redistributed to the others by weight.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0


def plan_mix(
    docs: DataFrame, config: MixConfig, sources: Column | None = None
) -> DataFrame:
    """Compute how much to sample from each row for each of its ``sources`` (default: ``source``).

    Returns ``doc_id``, ``size`` in words, ``source``, ``source_size``, the source's ``target``, and
    the allocation in two units: ``taken`` words meet the target exactly by using part of the
    document at a range boundary, and whole ``copies`` meet it to the nearest document.

    A null text has size 0, and texts are never truncated. Null is treated as a regular source, and
    is used when the source list is empty. Rows with null ids and duplicate rows count as separate
    documents, identified by ``key``. Results are deterministic regardless of partitioning, and
    empty input returns no rows. If overlapping sources cannot all meet their targets, as many words
    as possible are allocated.
    """
    doc_sizes = docs.select(
        "doc_id", "text", _source_set(sources).alias("sources"), _row_key(sources)
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("size", word_count("text")).drop("text"), "sizes"
    )
    n_buckets = floor(sqrt(count("*"))).alias("buckets")
    source_sets = materialize(
        doc_sizes.groupBy("sources").agg(F.sum("size").alias("ring"), n_buckets),
        "rings",
    )
    allocations = materialize_result(
        docs.sparkSession,
        "shares",
        lambda: _allocate_source_ranges(source_sets, config),
    )

    doc_allocations = _with_word_offsets(
        doc_sizes.join(source_sets, "sources"), config.seed
    ).join(allocations, "sources")
    size = col("size")
    ring_size = greatest("ring", lit(1))

    def count_words_before(bound_col: str) -> Column:
        remainder = col(bound_col) % ring_size
        full_epochs = ((col(bound_col) - remainder) / ring_size).cast("long")
        return full_epochs * size + least(
            greatest(remainder - col("offset"), lit(0)), size
        )

    def count_copies_before(bound_col: str) -> Column:
        return F.round(count_words_before(bound_col) / greatest(size, lit(1))).cast(
            "int"
        )

    return doc_allocations.select(
        *("doc_id", "size", "source_size", "target"),
        (count_words_before("high") - count_words_before("low")).alias("taken"),
        (count_copies_before("high") - count_copies_before("low")).alias("copies"),
        *("source", "key"),
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, sources: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, with one row per planned copy and a zero-based ``epoch``.

    Duplicate rows are deduplicated and their copy counts are summed.
    """
    plan = plan_mix(docs, config, sources).groupBy("key", "source")
    total_copies = F.sum("copies").alias("copies")
    plan = plan.agg(total_copies, count("*").alias("rows"))
    copy_counts = plan.groupBy("key").agg(total_copies, F.max("rows").alias("rows"))
    copy_counts = materialize(copy_counts.where(col("copies") > 0), "chosen")

    joined = pack_and_join(docs, copy_counts, key=_row_key(sources))
    is_duplicate = col("rows") > 1
    deduplicated = joined.where(~is_duplicate)
    if not copy_counts.where(is_duplicate).isEmpty():
        deduplicated = deduplicated.unionByName(
            joined.where(is_duplicate).dropDuplicates(["key"])
        )
    epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    return unpack_docs(
        deduplicated.select("doc", epochs), epoch=col("epoch").cast("int")
    )


def _source_set(sources: Column | None) -> Column:
    source_array = (array("source") if sources is None else sources).cast(
        "array<string>"
    )
    null_source = array(lit(None).cast("string"))
    return when(
        F.size(source_array) > 0, array_sort(array_distinct(source_array))
    ).otherwise(null_source)


def _row_key(sources: Column | None) -> Column:
    return concat_ws(":", "doc_id", xxhash64("text", _source_set(sources))).alias("key")


def _allocate_source_ranges(source_sets: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate a range of word offsets, ``low`` to ``high``, to each source in each source set."""
    edges = source_sets.select("sources", "ring", explode("sources").alias("source"))
    source_sizes = edges.groupBy("source").agg(F.sum("ring").alias("source_size"))
    word_budget = config.volume * (source_sets.agg(F.sum("ring")).first()[0] or 0)
    targets = with_targets(
        with_weights(source_sizes, config.weights), word_budget, config.max_epochs
    )
    targets = targets.select(col("source").alias("named"), "source_size", "target")

    # A hash collision between source names is harmless: their components are solved together.
    edges = edges.withColumn("node", xxhash64(col("sources")[0]))
    overlaps = edges.select(col("node").alias("a"), xxhash64("source").alias("b"))
    return (
        edges.join(targets, col("source").eqNullSafe(col("named")))
        .join(connected_components(overlaps).drop("size"), "node", "left")
        .withColumn("family", coalesce("root", "node"))
        .drop("named", "node", "root")
        .groupBy("family")
        .applyInArrow(
            lambda component: _solve_allocation_flow(component, config.max_epochs),
            from_arrow_schema(_ALLOCATION_SCHEMA),
        )
    )


def _solve_allocation_flow(component: pa.Table, max_epochs: int) -> pa.Table:
    """Solve one component's min-cost flow from source sets to sources, independent of row order."""

    def sort_key(edge: dict) -> list[tuple[bool, str]]:
        return [
            (name is None, name or "") for name in (edge["source"], *edge["sources"])
        ]

    edges = sorted(component.to_pylist(), key=sort_key)
    quotas = {edge["source"]: round(edge["target"]) for edge in edges}
    words_per_set = {tuple(edge["sources"]): edge["ring"] for edge in edges}
    source_ids = {source: index for index, source in enumerate(quotas)}
    set_ids = {source_set: index for index, source_set in enumerate(words_per_set)}
    members = [[source_ids[source] for source in source_set] for source_set in set_ids]
    flow = min_cost_flow(
        members, list(words_per_set.values()), list(quotas.values()), max_epochs
    )

    allocated = [0] * len(set_ids)
    for edge in edges:
        set_id = set_ids[tuple(edge["sources"])]
        edge["low"] = allocated[set_id]
        allocated[set_id] += flow.get((set_id, source_ids[edge["source"]]), 0)
        edge["high"] = allocated[set_id]
    return pa.Table.from_pylist(edges, _ALLOCATION_SCHEMA)


def _with_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the total word count of the preceding rows in the same source set."""
    sort_hash = shiftrightunsigned(xxhash64("key", lit(seed)), 32)
    docs = docs.withColumns(
        {"luck": sort_hash, "bucket": shiftright(sort_hash * col("buckets"), 32)}
    )

    def exclusive_prefix_sum(col_name: str, window) -> Column:
        running_total = F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total - col(col_name)

    bucket_sizes = docs.groupBy("sources", "bucket").agg(F.sum("size").alias("words"))
    bucket_offset = exclusive_prefix_sum(
        "words", Window.partitionBy("sources").orderBy("bucket")
    ).alias("base")
    local_offset = exclusive_prefix_sum(
        "size", Window.partitionBy("sources", "bucket").orderBy("luck", "key")
    )
    joined = docs.join(
        bucket_sizes.select("sources", "bucket", bucket_offset), ["sources", "bucket"]
    )
    return joined.withColumn("offset", col("base") + local_offset)
