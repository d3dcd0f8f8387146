"""Test quotas and flows against exhaustive search, and check that sampled documents meet the quotas."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand

from basketmine.llm import mixing
from basketmine.llm.commands import main
from basketmine.llm.flow import (
    STEPS_PER_EPOCH,
    solve_min_cost_flow,
    allocate_fair_quotas,
)
from basketmine.llm.mixing import mix_sources
from basketmine.llm.queries import mixture_report
from tests.helpers import make_df, collect_as_dict, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id bigint, sources array<string>, text string"
POOLS = [pool for size in (1, 2, 3) for pool in combinations("abcd", size)]
pool_sizes = st.dictionaries(
    st.sampled_from(POOLS), st.integers(0, 4), min_size=1, max_size=3
)


def nonempty_subsets(sources):
    return [
        set(subset)
        for size in range(1, len(sources) + 1)
        for subset in combinations(sources, size)
    ]


def available_capacity(capacities, sources):
    return sum(capacity for pool, capacity in capacities.items() if sources & set(pool))


def brute_force_quotas(capacities, weights, budget):
    """Compute quotas by progressive filling: grow each by weight until its pools or the budget are exhausted."""
    quotas = {}
    while active := weights.keys() - quotas.keys():
        limits = [
            (min(budget, available_capacity(capacities, subset)), subset)
            for subset in nonempty_subsets(weights)
            if subset & active
        ]
        residuals = [
            (limit - sum(quotas.get(source, 0) for source in subset), subset & active)
            for limit, subset in limits
        ]
        level, saturated = min(
            (Fraction(residual) / sum(map(weights.get, subset)), sorted(subset))
            for residual, subset in residuals
        )
        quotas |= {source: level * weights[source] for source in saturated}
    return quotas


def redistribute_targets(sizes, weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in weights if source not in targets]
        shares = {
            s: (budget - sum(targets.values()))
            * weights[s]
            / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        if not (
            over_capacity := [
                source for source in uncapped if shares[source] > 3 * sizes[source]
            ]
        ):
            return targets | shares
        targets |= {source: 3 * sizes[source] for source in over_capacity}


def repetition_cost(size, used):
    steps = range(2 * STEPS_PER_EPOCH)
    return sum(max(0, used - size * step // STEPS_PER_EPOCH) for step in steps)


def random_sized_docs(seed, memberships, n_docs):
    rng = random.Random(seed)
    return [
        (doc_id, rng.choice(memberships), "word " * rng.randint(1, 40))
        for doc_id in range(n_docs)
    ]


def sampled_size_by_source(mixture):
    return collect_as_dict(mixture.copies().groupBy("mixed_source").agg(F.sum("size")))


@settings(deadline=None, max_examples=300)
@given(
    pool_sizes,
    st.dictionaries(st.sampled_from("abcd"), st.integers(1, 5)),
    st.integers(0, 14),
)
def test_fair_quotas_match_brute_force(capacities, weights, budget):
    assert allocate_fair_quotas(capacities, weights, budget) == brute_force_quotas(
        capacities, weights, budget
    )


@settings(deadline=None, max_examples=200)
@given(
    pool_sizes,
    st.dictionaries(st.sampled_from("abcd"), st.integers(1, 5), min_size=1),
    st.integers(0, 20),
)
def test_flow_meets_quotas_at_minimum_cost(sizes, weights, budget):
    capacities = {pool: 2 * size for pool, size in sizes.items()}
    quotas = {
        source: int(quota)
        for source, quota in allocate_fair_quotas(capacities, weights, budget).items()
    }
    flows = solve_min_cost_flow(sizes, quotas, max_repeats=2)
    assert sum(map(Counter, flows.values()), Counter()) == +Counter(quotas)
    assert all(
        pool_flows.keys() <= set(pool) and sum(pool_flows.values()) <= capacities[pool]
        for pool, pool_flows in flows.items()
    )
    allocations = (
        dict(zip(sizes, used))
        for used in product(*(range(capacity + 1) for capacity in capacities.values()))
    )
    allocations = (
        allocation
        for allocation in allocations
        if all(
            available_capacity(allocation, subset) >= sum(map(quotas.get, subset))
            for subset in nonempty_subsets(quotas)
        )
    )
    min_cost = min(
        sum(repetition_cost(sizes[pool], used) for pool, used in allocation.items())
        for allocation in allocations
    )
    assert (
        sum(
            repetition_cost(sizes[pool], sum(pool_flows.values()))
            for pool, pool_flows in flows.items()
        )
        == min_cost
    )


def test_shared_documents_are_assigned_to_avoid_repetition(spark, any_limits):
    data = [
        (i, [["web"], ["web"], ["web", "code"], ["code"]][i % 4], "word " * 10)
        for i in range(400)
    ]
    mixture = mix_sources(
        make_df(spark, data, SCHEMA), "sources", {"web": 1, "code": 1}
    )
    assert rows(mixture.docs, "doc_id", "uses") == [
        (i, ("web" if i % 4 < 2 else "code",)) for i in range(400)
    ]
    assert rows(mixture.sources) == [("code", 2_000, 2_000.0), ("web", 3_000, 2_000.0)]


def test_overlapping_sources_meet_targets_within_one_document_per_cutoff(spark):
    memberships = [
        *[["a"]] * 12,
        ["b", "a"],
        ["c", "b", "b"],
        ["a", "b", "c"],
        ["unweighted"],
    ]
    docs = make_df(spark, random_sized_docs(0, memberships, 2_000), SCHEMA)
    weights = {"a": 1, "b": "0.5", "c": 2, "absent": 1}
    mixture = mix_sources(docs, "sources", weights, share="1.5")
    targets = collect_as_dict(mixture.sources, "source", "target")
    sampled_sizes = sampled_size_by_source(mixture)
    assert sum(targets.values()) == pytest.approx(
        1.5 * mixture.docs.agg(F.sum("size")).first()[0]
    )
    assert sampled_sizes.keys() == set("abc") and all(
        abs(sampled_sizes[source] - targets[source]) < 80 for source in sampled_sizes
    )
    assert mixture.docs.filter(
        "size(uses) > 3 OR size(array_except(uses, sources)) > 0"
    ).isEmpty()

    repartitioned = mix_sources(
        docs.orderBy(rand(1)).repartition(7), "sources", weights, share="1.5"
    )
    reseeded = mix_sources(docs, "sources", weights, share="1.5", seed=1)
    assert rows(repartitioned.docs) == rows(mixture.docs) != rows(reseeded.docs)


def test_sampling_cutoff_can_fall_between_duplicate_rows(spark):
    docs = make_df(spark, [(None, ["a"], "two words")] * 300, SCHEMA).repartition(3)
    assert sampled_size_by_source(
        mix_sources(docs, "sources", {"a": 1}, share="0.25")
    ) == {"a": 150}


@pytest.mark.parametrize(
    "share, n_copies", [("0.4", 0), ("0.6", 1), ("2.9", 3), (9, 3)]
)
def test_single_document_copy_count_is_rounded_and_capped(spark, share, n_copies):
    docs = make_df(spark, [(1, ["a"], "word " * 100_000)], SCHEMA)
    assert rows(mix_sources(docs, "sources", {"a": 1}, share).copies(), "epoch") == [
        (epoch,) for epoch in range(n_copies)
    ]


def test_handles_nulls_and_conflicting_columns(spark):
    data = [(doc_id, [None], text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (8, None, "none"),
        (9, [], "none"),
    ]
    docs = with_conflicting_columns(make_df(spark, data, SCHEMA)).withColumns(
        {"pool": lit(1), "draw": lit(2)}
    )
    mixed = mix_sources(docs, "sources", {None: 1}, share=9).docs
    sizes = [0, 0, 0, 1, 5, 3]
    expected = [
        (doc_id, size, (None,) * 3 if size else ()) for doc_id, size in enumerate(sizes)
    ]
    assert rows(mixed, "doc_id", "size", "uses") == [*expected, (8, 1, ()), (9, 1, ())]
    assert mixed.columns == [*docs.columns, "uses"] and set(
        rows(mixed, "row", "pool", "draw")
    ) == {("own row", 1, 2)}


def test_handles_empty_input_and_rejects_invalid_config(spark, monkeypatch):
    empty_mixture = mix_sources(make_df(spark, [], SCHEMA), "sources", {"a": 1})
    assert rows(empty_mixture.copies()) == [] and rows(empty_mixture.sources) == [
        ("a", 0, 0.0)
    ]
    docs = make_df(spark, random_sized_docs(0, [["a"], ["b"]], 20), SCHEMA)
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, "sources", {"a": -1})
    monkeypatch.setattr(mixing, "MAX_POOLS", 1)
    with pytest.raises(ValueError, match="more than 1"):
        mix_sources(docs, "sources", {"a": 1})


def test_mixture_meets_targets_on_documents_table(spark, medium_tables):
    docs = {
        doc["doc_id"]: doc
        for doc in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    }
    sizes = {doc_id: len(doc["text"].encode().split()) for doc_id, doc in docs.items()}
    source_sizes = Counter()
    for doc_id, doc in docs.items():
        source_sizes[doc["source"]] += sizes[doc_id]
    targets = redistribute_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([1, 2, 3])))
    )
    report = rows(mixture_report(spark, medium_tables))
    sampled_sizes = defaultdict(int)
    assert [row[:2] for row in report] == sorted(sizes.items())
    for doc_id, size, source_size, target, sampled_size in report:
        source = docs[doc_id]["source"]
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_size in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += sampled_size
    assert sampled_sizes == pytest.approx(targets, rel=0.01)


def test_mix_command_writes_one_row_per_copy(spark, tmp_path):
    data = [(1, "a", "x"), (2, "b", "y z"), (3, "c", "w")]
    make_df(spark, data, "doc_id bigint, source string, text string").write.parquet(
        f"{tmp_path}/docs"
    )
    assert (
        main(
            [
                "mix",
                f"{tmp_path}/docs",
                f"{tmp_path}/mix",
                "--weight",
                "a",
                "1",
                "--weight",
                "b",
                "1",
            ]
        )
        == 0
    )
    mixed = rows(spark.read.parquet(f"{tmp_path}/mix"), "text", "epoch", "mixed_source")
    assert mixed == [("x", 0, "a"), ("x", 1, "a"), ("y z", 0, "b")]
