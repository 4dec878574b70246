"""Test source quotas, min-cost flow (against brute force) and document sampling for a mix."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelflake.llm.flow import min_cost_flow
from shelflake.llm.mixing import MixConfig, mix_documents, plan_mix
from shelflake.llm.quotas import cyclic_weights, with_targets
from tests.llm.corpora import collect_checking_passthrough, with_clashing_columns

DOC_SCHEMA = "doc_id long, text string, source string"


def total_by(rows, key_col: str, value_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[key_col]] += row[value_col]
    return totals


def capped_quotas(weights: list[int], caps: list[int], total: float) -> list[float]:
    uncapped = set(range(len(weights)))
    while True:
        total_weight = sum(weights[n] for n in uncapped)
        quotas = {n: total * weights[n] / total_weight for n in uncapped}
        over_cap = {n for n in uncapped if quotas[n] > caps[n]}
        if not over_cap:
            return [quotas.get(n, cap) for n, cap in enumerate(caps)]
        uncapped, total = uncapped - over_cap, total - sum(caps[n] for n in over_cap)


def test_quota_above_cap_is_redistributed_iteratively(spark):
    def compute_targets(weights: list[int], sizes: list[int]) -> list[float]:
        rows = list(zip(range(len(sizes)), weights, sizes))
        sources_df = spark.createDataFrame(rows, "n int, weight int, source_size long")
        return [
            row.target
            for row in sorted(with_targets(sources_df, 100, max_epochs=1).collect())
        ]

    assert compute_targets([5, 2, 1, 0], [10, 50, 99, 99]) == [10, 50, 40, 0]
    assert compute_targets([1, 1], [3, 4]) == [3, 4]


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    pattern_sources = [[0, 1], rng.sample(range(3), 2), [rng.randrange(3)]]
    quotas = [rng.randrange(5) for _ in range(3)]
    arcs = [
        (pattern, source)
        for pattern, sources in enumerate(pattern_sources)
        for source in sources
    ]

    def score_flow(flow: dict) -> tuple[int, int]:
        pattern_totals = [
            sum(n for arc, n in flow.items() if arc[0] == p) for p in range(3)
        ]
        source_totals = [
            sum(n for arc, n in flow.items() if arc[1] == s) for s in range(3)
        ]
        is_feasible = max(pattern_totals) <= 4 and all(
            n <= quota for n, quota in zip(source_totals, quotas)
        )
        return (
            (sum(pattern_totals), -sum(n**2 for n in pattern_totals))
            if is_feasible
            else (-1, 0)
        )

    best_score = max(
        score_flow(dict(zip(arcs, flows)))
        for flows in product(range(5), repeat=len(arcs))
    )
    assert (
        score_flow(min_cost_flow(pattern_sources, [2, 2, 2], quotas, max_epochs=2))
        == best_score
    )


def test_plan_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(60), rng.choice(["b", "é", None])) for n in range(600)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "a b", "b"),
        (700, None, "b"),
        (701, "a b c", "B"),
    ]
    rows += [(702, "", "empty"), (703, "w " * 30_000, "é")]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    config = MixConfig(cyclic_weights(5, 2, 1), volume=1.5)
    plan = plan_mix(docs_df, config).collect()

    source_order = ["B", "b", "empty", "é", None]
    sizes = total_by(plan, "source", "size")
    targets = capped_quotas(
        [5, 2, 1, 5, 2], [2 * sizes[s] for s in source_order], 1.5 * sizes.total()
    )
    assert len(plan) == len(rows)
    assert {row.source: row.target for row in plan} == dict(zip(source_order, targets))
    assert total_by(plan, "source", "taken") == Counter(
        dict(zip(source_order, map(round, targets)))
    )
    assert all(row.source_size == sizes[row.source] for row in plan)
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert all(abs(row.taken - row.copies * row.size) <= row.size / 2 for row in plan)
    assert Counter(plan_mix(docs_df.repartition(5), config).collect()) == Counter(plan)


def test_plan_scales_to_one_source_per_document(spark):
    sizes = [1 + n % 7 for n in range(120_000)]
    docs_df = spark.range(len(sizes)).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 7) AS text",
        "format_string('%06d', id) AS source",
    )
    plan = (
        plan_mix(docs_df, MixConfig(cyclic_weights(5, 2, 1), volume=1.5))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = capped_quotas(
        [5, 2, 1] * 40_000, [2 * size for size in sizes], 1.5 * sum(sizes)
    )
    assert plan["target"].to_pylist() == targets
    assert plan["taken"].to_pylist() == list(map(round, targets))


def test_overlapping_sources_minimise_repetition(spark):
    rows = [(n, "w " * 10, ["a", "b"] if n < 10 else ["a"]) for n in range(20)] + [
        (20, "w", [])
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, tags array<string>"
    )
    plan = plan_mix(
        docs_df, MixConfig({"a": 1, "b": 1}, volume=200 / 201), col("tags")
    ).collect()
    selected = sorted((row.doc_id, row.source, row.copies) for row in plan if row.taken)
    assert selected == [(n, "b" if n < 10 else "a", 1) for n in range(20)]


def test_mix_upsamples_and_downsamples_whole_documents(spark):
    rows = [(n, "w " * 10, "large") for n in range(8)] + [(8, "w " * 10, "small")] * 2
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    mixed = collect_checking_passthrough(
        mix_documents(docs_df, MixConfig({"large": 1, "small": 1})), "epoch"
    )
    assert sorted(row["epoch"] for row in mixed if row["source"] == "small") == [
        0,
        1,
        2,
        3,
    ]
    assert [row["epoch"] for row in mixed if row["source"] == "large"] == [0] * 6


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(spark.createDataFrame([], DOC_SCHEMA), MixConfig({})).isEmpty()
