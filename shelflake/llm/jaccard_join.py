"""Exact Jaccard self-join on word shingles, implemented as a size-aware heavy-light join.

Identical sets are deduplicated first. Distinct sets that match share two prefix shingles.
Following Deng, Tao and Li (SIGMOD 2018), candidates are generated in two ways:

- a *small* set enumerates the two-element subsets of its prefix and is grouped by each subset;
- a *large* set scans the posting lists of its prefix for sets that appear at least twice.

The size boundary is chosen to minimize the combined cost, estimated from corpus-wide counts.

Both methods emit candidate groups rather than pairs. Each group is keyed by one member, the hub,
and is verified exactly in tiles of bounded size that return only a spanning star. Any number of
near-duplicates of a hub are therefore connected in linear time. Only members left unmatched by the
hub's tiles are compared with the whole group, and that work is distributed over additional tiles.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelflake.llm.frames import (
    DOCUMENT_KEY,
    pack_and_join,
    document_key,
    select_keyed_texts,
    unpack_docs,
)
from shelflake.llm.shingles import (
    SimilarityConfig,
    find_tile_edges,
    compute_set_prefixes,
)
from shelflake.operators.components import connected_components
from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize, materialize_result

# Relative costs of shuffling a row, scanning a posting, and computing one cell of a tile's matrix.
_ROW_COST, _ENTRY_COST, _CELL_COST = 16, 1, 1 / 64


@dataclass(frozen=True)
class TaskLimits:
    """Limits on the data a task holds in memory. They affect partitioning, never the result.

    A posting list longer than ``list_entries`` becomes a candidate group and is not collected.
    A tile holds at most two blocks, each of about ``block_sets`` sets or ``block_shingles``.
    """

    list_entries: int = 256
    block_sets: int = 1024
    block_shingles: int = 2**19

    def blocks_for(self, condition: Column) -> Column:
        """Aggregate ``size`` into the number of blocks needed for sets matching ``condition``."""
        block_fraction = greatest(
            col("size") / self.block_shingles, lit(1 / self.block_sets)
        )
        # Use integer millionths of a block so the sum is deterministic across task retries.
        load = ceil(least(block_fraction, lit(1)) * 1_000_000)
        return ceil(F.sum(when(condition, load).otherwise(0)) / 1_000_000)


class Candidates(NamedTuple):
    """Materialized tables used to verify candidate matches.

    Attributes:
        described: Each row that contains words, with the ``size`` and ``digest`` of its set.
        sets: One row per distinct set, represented by the document with the smallest key.
        members: The representatives' groups, keyed by ``hub``. Any matching pair shares a group.
        texts: The texts of the representatives that belong to a group.
    """

    described: DataFrame
    sets: DataFrame
    members: DataFrame
    texts: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    Texts are never truncated. A null or blank text has 0 shingles and forms its own component.
    Rows with a null id are not compared and get 0 shingles and a null component. Rows that share an
    id are connected through any of their texts. Empty input returns no rows.
    """
    components = _assign_components(docs, rule, limits).drop("rows")
    return unpack_docs(
        pack_and_join(docs, components, **document_key()),
        n_shingles=coalesce("size", lit(0)),
        component_id=coalesce("component_id", "doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep the document with the smallest id in each component, and deduplicate its rows.

    Rows with a null id or no words never match anything, so they are all kept.
    """
    components = _assign_components(docs, rule, limits)
    is_canonical = col("component_id") == col("doc_id")
    duplicates = components.filter(~is_canonical | (col("rows") > 1))
    joined = pack_and_join(docs, duplicates, **document_key())
    deduplicated = joined.filter(col("component_id").isNull()).select("doc")
    if not duplicates.filter(is_canonical).isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(is_canonical).dropDuplicates(list(DOCUMENT_KEY)).select("doc")
        )
    return unpack_docs(deduplicated)


def find_candidates(
    docs: DataFrame, rule: SimilarityConfig, limits: TaskLimits
) -> Candidates:
    """Deduplicate identical shingle sets and group the candidate matches."""
    texts = select_keyed_texts(docs)
    doc_prefixes = compute_set_prefixes(texts, rule).filter(col("size") > 0)
    representative = F.min(struct(*DOCUMENT_KEY, "size", "prefix")).alias("set")
    sets = materialize(
        doc_prefixes.groupBy("digest").agg(representative).select("digest", "set.*"),
        "sets",
    )
    members = materialize(_build_candidate_groups(sets, rule, limits), "candidates")
    candidate_keys = sets.select(*DOCUMENT_KEY).join(members, "doc_id", "left_semi")
    candidate_texts = texts.join(candidate_keys, list(DOCUMENT_KEY), "left_semi")
    candidate_texts = materialize(
        candidate_texts.dropDuplicates(list(DOCUMENT_KEY)), "compared"
    )
    return Candidates(doc_prefixes, sets, members, candidate_texts)


def _assign_components(
    docs: DataFrame, rule: SimilarityConfig, limits: TaskLimits
) -> DataFrame:
    """Return ``size``, ``component_id`` and row count (``rows``) per document that has words."""

    def compute() -> DataFrame:
        doc_prefixes, sets, members, texts = find_candidates(docs, rule, limits)
        near_edges = _verify_candidate_edges(members, texts, rule, limits)
        doc_digests = doc_prefixes.select("digest", col("doc_id").alias("b"))
        exact_edges = doc_digests.join(
            sets.select("digest", col("doc_id").alias("a")), "digest"
        )
        roots = connected_components(
            near_edges.unionByName(exact_edges.drop("digest"))
        ).drop("size")
        row_counts = doc_prefixes.groupBy(*DOCUMENT_KEY, "size").agg(
            count("*").alias("rows")
        )
        joined = row_counts.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return joined.withColumn("component_id", coalesce("root", "doc_id")).drop(
            "root"
        )

    return materialize_result(docs.sparkSession, "classes", compute)


def _build_candidate_groups(
    sets: DataFrame, rule: SimilarityConfig, limits: TaskLimits
) -> DataFrame:
    """Build groups (``hub``, ``doc_id``, ``size``) so that any two matching sets share a group."""
    postings = materialize(_build_shared_postings(sets, rule), "postings")
    boundary = cheapest_boundary(postings, limits)
    is_short_list = col("entries") <= limits.list_entries
    can_match_large = col("size") * 100 > boundary * rule.percent

    pair_keys = _build_shingle_pair_keys(postings.filter(col("size") <= boundary))
    long_lists = postings.filter(~is_short_list & can_match_large).select(
        *pair_keys.columns
    )
    scan_groups = _scan_posting_lists(
        postings.filter(is_short_list & can_match_large), boundary, rule
    )
    groups = _group_by_key(pair_keys.union(long_lists)).unionByName(scan_groups)
    return groups.unionByName(_group_id_collisions(sets)).distinct()


def _group_id_collisions(sets: DataFrame) -> DataFrame:
    """Group distinct sets that share an id, since posting lists cannot distinguish them."""
    id_stats = sets.groupBy("doc_id").agg(
        F.max("size").alias("size"), count("*").alias("sets")
    )
    return id_stats.filter(col("sets") > 1).select(
        col("doc_id").alias("hub"), "doc_id", "size"
    )


def _build_shared_postings(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build an inverted index of prefix shingles with multiple ``entries``, one row per posting.

    Applies a positional filter: two sets overlap only from their first common shingle onward, so a
    posting is pruned if too few shingles follow it to match even the smallest set in its list. This
    rules out heavily edited copies before any comparison.
    """
    postings = sets.select(
        "doc_id", "size", posexplode("prefix").alias("position", "key")
    )
    list_stats = postings.groupBy("key").agg(
        count("*").alias("entries"), F.min("size").alias("least")
    )
    shared_postings = join_summary(
        postings, list_stats.filter(col("entries") > 1), ["key"]
    )

    def passes_positional_filter(prior_overlap: int) -> Column:
        max_overlap = col("size") - col("position") + prior_overlap
        return _meets_jaccard_threshold(max_overlap, col("size") + col("least"), rule)

    has_viable_first_match = bool_or(passes_positional_filter(0)).over(
        Window.partitionBy("doc_id")
    )
    filtered = (
        shared_postings.filter(passes_positional_filter(1))
        .withColumn("has_first", has_viable_first_match)
        .filter("has_first")
    )
    return filtered.drop("least", "has_first")


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, rule: SimilarityConfig
) -> Column:
    return overlap * (100 + rule.percent) >= size_sum * rule.percent


def cheapest_boundary(postings: DataFrame, limits: TaskLimits = TaskLimits()) -> int:
    """Return the inclusive small-set size limit that minimizes enumeration plus scan cost."""
    list_length = col("entries")
    scan_cost = when(list_length <= limits.list_entries, list_length * _ENTRY_COST)
    set_costs = postings.groupBy("doc_id", "size").agg(
        (count("*") * (count("*") - 1) / 2 * _ROW_COST).alias("if_small"),
        F.sum(scan_cost.otherwise(_ROW_COST + list_length * _CELL_COST)).alias(
            "if_large"
        ),
    )
    savings = F.sum(col("if_large") - col("if_small"))
    # Four buckets per doubling of the size, so at most 128 rows are collected.
    size_buckets = (
        set_costs.groupBy(floor(log2("size") * 4)).agg(F.max("size"), savings).collect()
    )
    boundary = 0
    best_savings = 0.0
    total_savings = 0.0
    for _, size, bucket_savings in sorted(size_buckets):
        total_savings += bucket_savings
        if total_savings > best_savings:
            boundary, best_savings = size, total_savings
    return boundary


def _build_shingle_pair_keys(postings: DataFrame) -> DataFrame:
    """Hash each pair of shared shingles in a set's prefix into a ``key``."""
    prefixes = postings.groupBy("doc_id", "size").agg(
        F.min("position").alias("position"),
        sort_array(collect_set("key")).alias("keys"),
    )
    shingles = prefixes.select("*", posexplode("keys").alias("before", "one"))
    pairs = shingles.withColumn("other", explode(F.slice("keys", 1, col("before"))))
    return pairs.select(
        xxhash64("one", "other").alias("key"), "doc_id", "size", "position"
    )


def _group_by_key(postings: DataFrame) -> DataFrame:
    """Group sets by key. The hub is the least edited set, with the fewest rarer shingles."""
    hubs = postings.groupBy("key").agg(
        F.min(struct("position", "doc_id"))["doc_id"].alias("hub"),
        count("*").alias("sets"),
    )
    grouped = join_summary(postings, hubs.filter(col("sets") > 1), ["key"])
    return grouped.select("hub", "doc_id", "size")


def _scan_posting_lists(
    postings: DataFrame, boundary: int, rule: SimilarityConfig
) -> DataFrame:
    """Group each large set with the smaller sets found in at least two of its posting lists."""
    # If this shingle is the first or second that two sets share, they overlap by at most ``rest``.
    overlap_bound = least(col("size"), col("size") - col("position") + 1).alias("rest")
    entry = struct(struct("size", "doc_id").alias("set"), overlap_bound)
    posting_lists = postings.groupBy("key").agg(
        sort_array(collect_list(entry)).alias("list")
    )
    probe = col("own")

    def can_match(other: Column) -> Column:
        max_overlap = least(probe["rest"], other["rest"])
        return _meets_jaccard_threshold(
            max_overlap, probe["set"]["size"] + other["set"]["size"], rule
        )

    candidates = F.filter(F.slice("list", 1, col("before")), can_match)["set"]
    repeated_candidates = F.filter(
        "seen", lambda candidate, i: candidate == get("seen", i + 1)
    )
    groups = (
        posting_lists.select("list", posexplode("list").alias("before", "own"))
        .filter(probe["set"]["size"] > boundary)
        .select(probe["set"].alias("large"), candidates.alias("seen"))
        .filter(F.size("seen") > 0)
        .groupBy("large")
        .agg(sort_array(flatten(collect_list("seen"))).alias("seen"))
        .select(
            array_append(array_distinct(repeated_candidates), col("large")).alias(
                "group"
            )
        )
        .filter(F.size("group") > 1)
    )
    return groups.select(col("group")[0]["doc_id"].alias("hub"), inline("group"))


def _verify_candidate_edges(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig, limits: TaskLimits
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all true matches within groups."""

    def assign_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(num_blocks_col))

    def list_block_ids(num_blocks: Column) -> Column:
        return sequence(lit(0), num_blocks - 1)

    is_hub = col("doc_id") == col("hub")
    block_counts = members.groupBy("hub").agg(
        limits.blocks_for(lit(True)).alias("blocks")
    )
    members = join_summary(members, block_counts, ["hub"])
    tiles = when(is_hub, list_block_ids(col("blocks"))).otherwise(
        array(assign_block("blocks"))
    )
    tile_assignments = members.select("hub", "doc_id", explode(tiles).alias("tile"))
    intra_block_edges = materialize(
        find_tile_edges(tile_assignments, texts, rule), "tile-links"
    )

    # Across blocks, members connected to the hub only need to be compared with unmatched members.
    hub_matches = intra_block_edges.filter(col("a") == col("hub")).select(
        "hub", col("b").alias("doc_id"), "a"
    )
    multi_block_members = members.filter(col("blocks") > 1).join(
        hub_matches, ["hub", "doc_id"], "left"
    )
    multi_block_members = materialize(
        multi_block_members.withColumn("is_loose", col("a").isNull() & ~is_hub), "split"
    )
    is_unmatched = col("is_loose")
    if multi_block_members.filter(is_unmatched).isEmpty():
        return intra_block_edges.drop("hub")

    blocks_by_status = multi_block_members.groupBy("hub").agg(
        limits.blocks_for(is_unmatched).alias("loose"),
        limits.blocks_for(~is_unmatched).alias("tied"),
    )
    block_id = when(is_unmatched, assign_block("loose")).otherwise(
        col("loose") + assign_block("tied")
    )
    blocks_to_compare = list_block_ids(
        col("loose") + when(is_unmatched, col("tied")).otherwise(0)
    )
    tile_assignments = (
        join_summary(
            multi_block_members, blocks_by_status.filter(col("loose") > 0), ["hub"]
        )
        .select(
            "hub",
            "doc_id",
            block_id.alias("block"),
            explode(blocks_to_compare).alias("facing"),
        )
        .filter(col("block") != col("facing"))
        .select("hub", "doc_id", sort_array(array("block", "facing")).alias("tile"))
    )
    return intra_block_edges.union(find_tile_edges(tile_assignments, texts, rule)).drop(
        "hub"
    )
