"""Algorithms on the co-purchase graph, where nodes are items and edges are pairs bought together.

``links`` has ``item_a < item_b`` and the edge weight ``freq``. Every step is a join or a group-by with
partial aggregation, so the edges of a high-degree item are never collected in a single task.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
)

from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    fits_broadcast,
    broadcast_if_small,
    materialize,
    release,
)

_HOPS = 6
_STEPS_PER_PLAN = 5
_TIEBREAK_BITS = 30


class _CommunityGraph(NamedTuple):
    """Contracted graph with one node per community: its edges, weighted degrees, total weight and modularity."""

    edges: DataFrame
    totals: DataFrame
    weight: int
    modularity: float


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(item, family, family_size, n_links)``, where ``family`` is the smallest item in the component."""
    links = materialize(links.select("item_a", "item_b"))
    endpoints = links.select(explode(array("item_a", "item_b")).alias("item"))
    degrees = endpoints.groupBy("item").agg(F.count("*").alias("n_links"))
    members = degrees.join(find_min_reachable(links), "item", "left")
    members = materialize(members.withColumn("family", coalesce("family", "item")))
    component_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return join_lookup(members, component_sizes, "family").select(
        "item", "family", "family_size", "n_links"
    )


def find_min_reachable(links: DataFrame) -> DataFrame:
    """Return ``(item, family)`` for each item that can reach a smaller one, where ``family`` is the smallest.

    Each node is contracted into its smallest neighbour until no edges remain. The number of
    iterations is logarithmic in the number of nodes, regardless of path length.
    """
    edges = materialize(
        links.select(col("item_b").alias("node"), col("item_a").alias("other"))
    )
    labels = None
    while not edges.isEmpty():
        roots = _find_roots(edges.groupBy("node").agg(F.min("other").alias("target")))
        stale_dfs = [edges] if labels is None else [edges, labels, roots]
        labels = (
            roots
            if labels is None
            else materialize(_relabel(labels, roots, "target").unionByName(roots))
        )
        edges = materialize(
            _relabel(edges, roots, "node", "other")
            .filter(col("node") != col("other"))
            .select(
                greatest("node", "other").alias("node"),
                least("node", "other").alias("other"),
            )
            .distinct()
        )
        release(*stale_dfs)
    return (edges if labels is None else labels.select("node", "target")).toDF(
        "item", "family"
    )


def pagerank(
    links: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return weighted PageRank as ``(item, total_weight, score)``. Scores are initialized uniformly and sum to 1."""
    edges = _symmetrize_edges(materialize(links.select("item_a", "item_b", "freq")))
    nodes = materialize(
        edges.groupBy("node").agg(F.sum("weight").alias("total_weight"))
    )
    n_nodes = max(1, nodes.count())
    # The scores have one row per node in every iteration, so a single broadcast size check is enough.
    can_broadcast = fits_broadcast(nodes)
    scores = nodes.withColumn("score", lit(1 / n_nodes))
    contrib_cols = [
        col("node").alias("other"),
        (col("score") / col("total_weight")).alias("offer"),
    ]
    score = (1 - damping) / n_nodes + damping * F.sum(col("offer") * col("weight"))
    agg_exprs = [F.sum("weight").alias("total_weight"), score.alias("score")]
    for iteration in range(1, n_iterations + 1):
        contribs = scores.select(contrib_cols)
        scores = (
            edges.join(broadcast(contribs) if can_broadcast else contribs, "other")
            .groupBy("node")
            .agg(*agg_exprs)
        )
        if iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
    return scores.withColumnRenamed("node", "item")


def detect_communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Detect communities by greedy modularity maximization, returning ``(item, total_weight, community)``.

    Communities merge in parallel, each with the neighbour that gives the largest modularity gain,
    until the combined gain is at most ``tolerance``. Each community is labelled by its smallest item.
    """
    graph = _build_community_graph(
        _symmetrize_edges(materialize(links.select("item_a", "item_b", "freq")))
    )
    members = graph.totals.select(
        col("node").alias("item"), col("total").alias("total_weight"), "node"
    )
    while graph.weight:
        merges = _find_best_merges(graph)
        if (expected_gain := merges.agg(F.sum("gain")).first()[0] or 0) <= tolerance:
            break
        # Chained merges also combine unrelated communities, which lowers modularity. If that cancels most
        # of the gain, defer half of the merges. Mutual merges never chain, so the loop terminates.
        for n_halvings in count(1):
            roots = _find_roots(merges.select("node", "target"))
            contracted = _relabel(graph.edges, roots, "node", "other").groupBy(
                "node", "other"
            )
            contracted = _build_community_graph(
                materialize(contracted.agg(F.sum("weight").alias("weight")))
            )
            if (
                contracted.modularity - graph.modularity >= expected_gain / 3
                or n_halvings > _TIEBREAK_BITS
            ):
                break
            merges = merges.filter(
                col("is_mutual") | (col("draw") < 1 << _TIEBREAK_BITS - n_halvings)
            )
            expected_gain = merges.agg(F.sum("gain")).first()[0]
        graph = contracted
        members = _relabel(members, roots, "node")
    members = materialize(members)
    labels = members.groupBy("node").agg(F.min("item").alias("community"))
    return members.join(labels, "node").drop("node")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    directed_edges = [
        struct(
            col(src_col).alias("node"),
            col(dst_col).alias("other"),
            col("freq").alias("weight"),
        )
        for src_col, dst_col in (("item_a", "item_b"), ("item_b", "item_a"))
    ]
    return links.select(inline(array(directed_edges)))


def _build_community_graph(edges: DataFrame) -> _CommunityGraph:
    self_loop_weight = when(col("node") == col("other"), col("weight")).otherwise(0)
    totals = materialize(
        edges.groupBy("node").agg(
            F.sum("weight").alias("total"), F.sum(self_loop_weight).alias("inside")
        )
    )
    weight, internal_weight, sum_squares = totals.agg(
        F.sum("total"), F.sum("inside"), F.sum(F.pow("total", 2))
    ).first()
    return _CommunityGraph(
        edges,
        totals,
        weight or 0,
        internal_weight / weight - sum_squares / weight**2 if weight else 0.0,
    )


def _find_best_merges(graph: _CommunityGraph) -> DataFrame:
    """Return each community's best merge as ``(node, target, gain, draw, is_mutual)``, with cycles removed.

    Both the gain and the tie-breaking hash ``draw`` are symmetric in an edge's endpoints, so the only
    cycles are pairs that select each other. These are broken by dropping the smaller node's merge.
    """
    totals = broadcast_if_small(graph.totals).select("node", "total")
    expected_weight = col("total").cast("double") * col("other_total") / graph.weight
    candidate_merge = struct(
        (2 * (col("weight") - expected_weight) / graph.weight).alias("gain"),
        pmod(
            F.hash(least("node", "other"), greatest("node", "other")),
            1 << _TIEBREAK_BITS,
        ).alias("draw"),
        col("other").alias("target"),
    )
    best_merges = materialize(
        graph.edges.join(totals, "node")
        .join(totals.toDF("other", "other_total"), "other")
        .filter((col("node") != col("other")) & (col("weight") > expected_weight))
        .groupBy("node")
        .agg(F.max(candidate_merge).alias("best"))
        .select("node", "best.*")
    )
    return (
        best_merges.join(
            broadcast_if_small(best_merges)
            .select("node", "target")
            .toDF("target", "its_target"),
            "target",
        )
        .withColumn("is_mutual", col("its_target") == col("node"))
        .filter(~col("is_mutual") | (col("node") > col("target")))
    )


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve acyclic ``(node, target)`` pointers to their roots by pointer jumping."""
    pointers = materialize(pointers)
    while (
        not pointers.select(col("target").alias("node"))
        .distinct()
        .join(pointers, "node")
        .isEmpty()
    ):
        # Broadcast joins are cheap, so take several hops per iteration when the table fits.
        n_hops = _HOPS if fits_broadcast(pointers) else 1
        next_pointers = materialize(
            _relabel(pointers, pointers, *["target"] * n_hops).select("node", "target")
        )
        release(pointers)
        pointers = next_pointers
    return pointers


def _relabel(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their targets in the materialized ``roots``, keeping unmatched nodes."""
    for column in columns:
        df = join_lookup(
            df, roots, column, "left", names={"node": column, "target": "root"}
        )
        df = df.withColumn(column, coalesce("root", column)).drop("root")
    return df
