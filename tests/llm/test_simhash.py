"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from basketmine.llm import simhash
from basketmine.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_preserves_columns,
    documents,
    prose,
    with_conflicting_columns,
)

MASK = (1 << 64) - 1


def signed(value):
    return value - (value >> 63 << 64)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints):
    """Return the smallest index in each fingerprint's connected component."""
    groups = [{i} for i in range(len(fingerprints))]
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return list(map(min, groups))


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_finds_each_pair_within_hamming_distance_once(spark, max_distance):
    rng = random.Random(1)
    values = {0, *(1 << bit for bit in range(64))}
    for centre in (0, MASK, *(rng.getrandbits(64) for _ in range(6))):
        bits = [0, 63, *rng.sample(range(1, 63), 8)]
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(50)
        }
    values = sorted(map(signed, values))
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) & MASK).bit_count() <= max_distance
    ]
    fingerprints = make_df(spark, [(value,) for value in values], "fingerprint bigint")
    assert rows(find_near_duplicate_pairs(fingerprints, max_distance)) == expected


@pytest.mark.parametrize(
    ("max_words", "max_share"), [(1 << 20, 0.03), (20, 0.6), (1, None)]
)
def test_anchor_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, max_share
):
    pass_rates = []
    original_filter = simhash._at_occupied

    def record_pass_rate(probes, *args):
        filtered = original_filter(probes, *args)
        pass_rates.append(filtered.count() / probes.count())
        return filtered

    monkeypatch.setattr(simhash, "_at_occupied", record_pass_rate)
    monkeypatch.setattr(simhash, "MAX_FILTER_WORDS", max_words)
    rng = random.Random(2)
    originals = [rng.getrandbits(64) for _ in range(300)]
    pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(64), 2)))
        for value in originals
    ]
    fingerprints = make_df(
        spark,
        [(signed(value),) for pair in pairs for value in pair],
        "fingerprint bigint",
    )
    assert rows(find_near_duplicate_pairs(fingerprints)) == sorted(
        tuple(sorted(map(signed, pair))) for pair in pairs
    )
    assert pass_rates[0] < max_share if max_share else not pass_rates


def test_groups_near_duplicates_transitively(spark, any_limits):
    original = prose("original", 600).split()
    edited = [
        " ".join(["edit"] * n_edits + original[n_edits:])
        for n_edits in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        "Two Words",
        "two\twords",
        prose("long", 30_000),
        prose("other", 100),
    ]
    fingerprints = list(map(brute_fingerprint, texts))
    components = brute_force_components(fingerprints)
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 2
        for a, b in enumerate(components)
    ), "no chain"
    expected = list(zip(range(len(texts)), map(signed, fingerprints), components))
    assert rows(near_duplicate_groups(documents(spark, texts))) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    data = [
        (5, text_a),
        (3, text_a.upper()),
        (3, text_a.upper()),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(make_df(spark, data, SCHEMA))
    deduped = drop_near_duplicates(docs)
    assert rows(deduped, "doc_id", "text") == [
        (3, text_a.upper()),
        (3, text_b),
        (7, ""),
        (None, text_c),
    ]
    assert_preserves_columns(deduped, docs)
