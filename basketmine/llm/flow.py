"""Allocate source quotas and assign document pools to them using a small flow network.

A pool groups all documents that belong to the same set of sources. Flow goes from each pool to its sources, and each
source accepts up to its quota. The network has one node per pool and per source, regardless of the document count.
"""

from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pool = tuple[Source, ...]
Amount = int | Fraction

# Number of times the per-word cost increases during one epoch over a pool.
STEPS_PER_EPOCH = 8


def allocate_fair_quotas(
    capacities: Mapping[Pool, int], weights: Mapping[Source, Fraction], budget: Amount
) -> dict[Source, Fraction]:
    """Split ``budget`` by positive weights, redistributing any source's shortfall among the others.

    Sources that share pools also share their capacity limits. A minimum cut separates constrained sources from those
    with spare capacity, and each side is solved independently (Fujishige, 1980). The budget is capped at the
    total capacity.
    """
    quotas = {}
    pools = [pool for pool in capacities if any(source in weights for source in pool)]
    subproblems = (
        [(pools, list(weights), min(budget, sum(map(capacities.get, pools))))]
        if weights
        else []
    )
    while subproblems:
        pools, sources, budget = subproblems.pop()
        budget_per_weight = Fraction(budget) / sum(map(weights.get, sources))
        shares = {source: budget_per_weight * weights[source] for source in sources}
        network = _FlowNetwork(shares)
        for pool in pools:
            network.push(pool, capacities[pool])
        if not any(network.needs.values()):
            quotas |= shares
            continue
        is_constrained = {source: source not in network.full for source in sources}
        is_exhausted = {pool: any(map(is_constrained.get, pool)) for pool in pools}
        supply = sum(capacities[pool] for pool in pools if is_exhausted[pool])
        for side, amount in ((True, supply), (False, budget - supply)):
            side_pools = [pool for pool in pools if is_exhausted[pool] == side]
            subproblems.append(
                (
                    side_pools,
                    [source for source in sources if is_constrained[source] == side],
                    amount,
                )
            )
    return quotas


def solve_min_cost_flow(
    pool_sizes: Mapping[Pool, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pool, dict[Source, int]]:
    """Return the word count each pool supplies to each source, filling quotas as far as possible at minimum cost.

    A pool can supply its words up to ``max_repeats`` times, in steps with unit costs 1, 2, 3 and so on, so the cost of
    repetition is convex. All other edges have zero cost. The shortest augmenting path therefore starts with the
    cheapest step that still reaches an unmet quota, and successive shortest paths take the steps in order.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_repeats * STEPS_PER_EPOCH):
        for pool, size in pool_sizes.items():
            network.push(
                pool,
                size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH,
            )
    flows = {pool: {} for pool in pool_sizes}
    for source, inflows in network.inflows.items():
        for pool, amount in inflows.items():
            flows[pool][source] = amount
    return flows


class _FlowNetwork:
    """A flow network with per-source demands. ``full`` holds sources with no augmenting path to unmet demand."""

    def __init__(self, demands: Mapping[Source, Amount]):
        self.needs = dict(demands)
        self.inflows: dict[Source, dict[Pool, Amount]] = {
            source: {} for source in demands
        }
        self.full: set[Source] = set()

    def push(self, pool: Pool, amount: Amount) -> None:
        """Push up to ``amount`` from a pool, rerouting other pools' flows to their other sources as needed."""
        while amount and (path := self._path_from(pool)):
            reverse_edges = [
                (edge_pool, source)
                for (_, source), (edge_pool, _) in zip(path, path[1:])
            ]
            sink = path[-1][1]
            delta = min(
                amount,
                self.needs[sink],
                *(
                    self.inflows[source][edge_pool]
                    for edge_pool, source in reverse_edges
                ),
            )
            for edge_pool, source in path:
                self.inflows[source][edge_pool] = (
                    self.inflows[source].get(edge_pool, 0) + delta
                )
            for edge_pool, source in reverse_edges:
                self.inflows[source][edge_pool] -= delta
                if not self.inflows[source][edge_pool]:
                    del self.inflows[source][edge_pool]
            self.needs[sink] -= delta
            amount -= delta

    def _path_from(self, start: Pool) -> list[tuple[Pool, Source]]:
        """Return the forward edges of a shortest augmenting path from a pool, or an empty list if none exists."""
        visited, queue = set(), [([], [start])]
        for path, pools in queue:
            for pool in pools:
                for source in pool:
                    if (
                        source in self.needs
                        and source not in visited
                        and source not in self.full
                    ):
                        if self.needs[source]:
                            return [*path, (pool, source)]
                        visited.add(source)
                        queue.append(([*path, (pool, source)], self.inflows[source]))
        self.full |= visited
        return []
