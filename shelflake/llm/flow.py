"""Min-cost flow from membership patterns to sources, with a convex repetition cost."""

from collections import defaultdict, deque
from collections.abc import Sequence


def min_cost_flow(
    pattern_sources: Sequence[Sequence[int]],
    sizes: Sequence[int],
    quotas: Sequence[int],
    max_epochs: float,
    steps: int = 64,
) -> dict[tuple[int, int], int]:
    """Return the number of words allocated from each pattern to each of its sources.

    A pattern's capacity is ``max_epochs`` times its size, split into ``steps`` arcs of increasing
    cost to model a convex repetition cost. All other arcs have zero cost, so the successive
    shortest paths are those that start with the cheapest unsaturated arc. The flow fills as much of
    the quotas as possible, and never repeats a pattern if rerouting could use a less repeated one.
    """
    flows = [defaultdict(int) for _ in quotas]
    unmet_quotas = list(quotas)
    allocated = [0] * len(sizes)
    # Sources with no path to an unmet quota; they remain blocked as the flow increases.
    blocked: set[int] = set()
    active = range(len(sizes))
    for step in range(1, steps + 1):
        for pattern in active:
            residual = (
                int(sizes[pattern] * max_epochs * step / steps) - allocated[pattern]
            )
            while residual > 0 and (
                path := _find_augmenting_path(
                    pattern, pattern_sources, flows, unmet_quotas, blocked
                )
            ):
                reverse_arcs = [
                    (path[i + 1][0], source) for i, (_, source) in enumerate(path[:-1])
                ]
                bottleneck = min(
                    residual,
                    unmet_quotas[path[-1][1]],
                    *(flows[s][p] for p, s in reverse_arcs),
                )
                for arc_pattern, source in path:
                    flows[source][arc_pattern] += bottleneck
                for arc_pattern, source in reverse_arcs:
                    flows[source][arc_pattern] -= bottleneck
                unmet_quotas[path[-1][1]] -= bottleneck
                allocated[pattern] += bottleneck
                residual -= bottleneck
        active = [
            pattern
            for pattern in active
            if not blocked.issuperset(pattern_sources[pattern])
        ]
    return {
        (p, s): flow
        for s, inflows in enumerate(flows)
        for p, flow in inflows.items()
        if flow
    }


def _find_augmenting_path(
    start: int,
    pattern_sources: Sequence[Sequence[int]],
    flows: Sequence[dict[int, int]],
    unmet_quotas: Sequence[int],
    blocked: set[int],
) -> list[tuple[int, int]] | None:
    """Find the shortest path of (pattern, source) arcs from ``start`` to an unmet quota by BFS.

    Each pattern after the first reroutes flow away from the preceding source.
    """
    queue = deque([(start, [])])
    visited_patterns = {start}
    visited_sources = set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern_sources[pattern]:
            if source in visited_sources or source in blocked:
                continue
            visited_sources.add(source)
            extended_path = [*path, (pattern, source)]
            if unmet_quotas[source] > 0:
                return extended_path
            neighbors = [
                p
                for p, flow in flows[source].items()
                if flow and p not in visited_patterns
            ]
            visited_patterns.update(neighbors)
            queue.extend((neighbor, extended_path) for neighbor in neighbors)
    blocked.update(visited_sources)
    return None
