"""Test sessionization, pairing of consecutive visits and sequential pattern mining."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from basketmine.functions import followers
from basketmine.operators import sequences
from basketmine.operators.sequences import (
    pair_consecutive_visits,
    mine_frequent_sequences,
    build_session_baskets,
)
from tests.helpers import make_df, collect_as_dict, rows

START = datetime(2024, 1, 1, tzinfo=UTC)
EVENT_SCHEMA = "owner int, at timestamp, item string"


def brute_force_sequences(histories):
    """Count the histories (sorted lists of ``(time, item)``) that contain each two- or three-item sequence."""
    counts = Counter()
    for history in histories:
        subsequences = (
            seq for length in (2, 3) for seq in combinations(history, length)
        )
        counts.update(
            {
                tuple(item for _, item in seq)
                for seq in subsequences
                if len({ts for ts, _ in seq}) == len(seq)
            }
        )
    return counts


def mine_sequences(spark, histories, min_count):
    purchases = [
        (user_id, START + timedelta(hours=ts), item)
        for user_id, history in enumerate(histories)
        for ts, item in history
    ]
    purchases = make_df(spark, [*purchases, (None, START, "a")], EVENT_SCHEMA)
    return collect_as_dict(
        mine_frequent_sequences(purchases, "owner", "at", "item", min_count)
    )


def count_triples(histories, candidates):
    """Count candidate triples with ``TripleCounter``, as a single task would."""
    spans = []
    for history in histories:
        first_seen, last_seen = (
            {item: ts for ts, item in events} for events in (reversed(history), history)
        )
        spans.append([(item, first_seen[item], last_seen[item]) for item in first_seen])
    purchases = [
        [{"item": item, "time": ts} for ts, item in reversed(history)]
        for history in histories
    ]
    span_type = pa.struct({"item": pa.int64(), "first": pa.int64(), "last": pa.int64()})
    counter = followers.TripleCounter(
        pa.table(list(map(list, zip(*candidates))), names=list("abc"))
    )
    counts = np.zeros(len(candidates), np.int64)
    counter.add(counts, pa.array(spans, pa.list_(span_type)), pa.array(purchases))
    return dict(zip(zip(*counter.triples.to_pydict().values()), counts.tolist()))


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    offsets = {"a": 0, "b": 1800, "c": 3600, "d": 5400.000001, None: 90_000}
    events = [
        (1, START + timedelta(seconds=offset), item) for item, offset in offsets.items()
    ]
    events += [(2, START, "e"), (None, START, "f"), (1, None, "g")]
    sessions = collect_as_dict(
        build_session_baskets(
            make_df(spark, events, EVENT_SCHEMA),
            "owner",
            "at",
            "item",
            timedelta(minutes=30),
        )
    )
    assert sorted(sessions.values()) == [(), ("a", "b", "c"), ("d",), ("e",)]


def test_consecutive_visits_are_paired_within_and_across_days(spark):
    hours = [1, 2, 3, 23, 24, 100, 200, 201]
    visits = [(1, START + timedelta(hours=hour), [hour]) for hour in hours] + [
        (2, START, [])
    ]
    pairs_df = pair_consecutive_visits(
        make_df(spark, visits, "owner int, at timestamp, items array<int>"),
        "owner",
        "at",
    )
    assert rows(pairs_df, "items", "next_items") == [
        ((first,), (second,)) for first, second in pairwise(hours)
    ]


def test_sequences_require_strictly_increasing_timestamps(spark, any_limits):
    rng = random.Random(31)
    histories = [
        sorted(
            (rng.randint(0, 5), rng.choice("aaabbcde"))
            for _ in range(40 if user_id == 0 else rng.randint(0, 7))
        )
        for user_id in range(25)
    ]
    counts = brute_force_sequences(histories)
    assert mine_sequences(spark, histories, 3) == {
        sequence: freq for sequence, freq in counts.items() if freq >= 3
    }


@pytest.mark.parametrize("slice_size", [1, 20, 1 << 18])
def test_triple_counter_matches_brute_force(monkeypatch, slice_size):
    monkeypatch.setattr(followers, "_SLICE", slice_size)
    rng = random.Random(slice_size)
    histories = [
        sorted(
            (rng.randint(-3, 4), rng.randrange(7)) for _ in range(rng.randint(0, 12))
        )
        for _ in range(200)
    ]
    candidates = rng.sample(list(product(range(1, 9), repeat=3)), 150)
    counts = brute_force_sequences(histories)
    assert count_triples(histories, candidates) == {
        triple: counts[triple] for triple in candidates
    }


def test_long_history_expansion_is_bounded_by_candidate_count(monkeypatch):
    sizes, original_ranges = [], followers.ranges
    monkeypatch.setattr(
        followers,
        "ranges",
        lambda starts, lengths: sizes.append(sum(lengths))
        or original_ranges(starts, lengths),
    )
    candidates = [(item, item + 1, item + 2) for item in range(998)]
    assert count_triples(
        [[(item, item) for item in range(1000)]], candidates
    ) == dict.fromkeys(candidates, 1)
    assert sum(sizes) == 2 * len(candidates)


def test_long_history_is_pruned_without_losing_sequences(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SLICE_PURCHASES", 30)
    captured_dfs = []
    original_count = sequences._count_in_tasks
    monkeypatch.setattr(
        sequences,
        "_count_in_tasks",
        lambda *dfs: captured_dfs.append(dfs[0]) or original_count(*dfs),
    )
    history = sorted(
        [*((ts, "a") for ts in range(100)), (10, "b"), (11, "c"), (13, "d"), (99, "e")]
    )
    assert mine_sequences(spark, [history], 1) == brute_force_sequences([history])
    assert rows(captured_dfs[0].selectExpr("size(purchases)")) == [(9,)]


def test_non_joinable_pairs_yield_no_triples(spark):
    assert mine_sequences(spark, [[(0, "a"), (1, "b")]] * 2, 2) == {("a", "b"): 2}
