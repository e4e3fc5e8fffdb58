"""Allocate words from membership patterns to source quotas, using min-cost flow to minimize repetition."""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of times the cost of a pattern's words increases per epoch.
STEPS_PER_EPOCH = 16


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split ``budget`` by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            float(max_epochs * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words each pattern supplies to each of its sources in a min-cost max-flow.

    Each pattern is supplied through parallel arcs of increasing cost, a piecewise linear approximation of its
    squared epoch count. All other arcs have zero cost. Successive shortest paths therefore exhaust each cost level
    before the next, and a pattern that fails to route its words at one level can be skipped at all later levels.
    """
    remaining_quotas = Counter(quotas)
    flows = defaultdict(Counter)
    active = list(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        capacities = {
            pattern: sizes[pattern] * (step + 1) // STEPS_PER_EPOCH
            - sizes[pattern] * step // STEPS_PER_EPOCH
            for pattern in active
        }
        active = [
            pattern
            for pattern, n_words in capacities.items()
            if _push_flow(pattern, n_words, flows, remaining_quotas)
        ]
    return {
        pattern: {
            source: flows[source][pattern]
            for source in pattern
            if flows[source][pattern]
        }
        for pattern in sizes
    }


def _push_flow(
    pattern: Pattern,
    n_words: int,
    flows: Mapping[Source, Counter],
    remaining_quotas: Counter,
) -> bool:
    """Push ``n_words`` of flow along augmenting paths and return whether all of it was routed."""
    while n_words:
        path = _find_augmenting_path(pattern, flows, remaining_quotas)
        if not path:
            return False
        reverse_arcs = [
            (source, supplier) for (_, source), (supplier, _) in zip(path, path[1:])
        ]
        last_source = path[-1][1]
        bottleneck = min(
            n_words,
            remaining_quotas[last_source],
            *(flows[source][supplier] for source, supplier in reverse_arcs)
        )
        for supplier, source in path:
            flows[source][supplier] += bottleneck
        for source, supplier in reverse_arcs:
            flows[source][supplier] -= bottleneck
        remaining_quotas[last_source] -= bottleneck
        n_words -= bottleneck
    return True


def _find_augmenting_path(
    start: Pattern, flows: Mapping[Source, Counter], remaining_quotas: Counter
) -> list[tuple[Pattern, Source]]:
    """Search breadth-first for a path to a source with remaining quota, rerouting flow from saturated sources."""
    queue = deque([(start, source)] for source in start)
    visited = set(start)
    while queue:
        path = queue.popleft()
        source = path[-1][1]
        if remaining_quotas[source]:
            return path
        for supplier, n_words in flows[source].items():
            if n_words:
                queue.extend(
                    [*path, (supplier, neighbor)]
                    for neighbor in supplier
                    if neighbor not in visited
                )
                visited.update(supplier)
    return []
