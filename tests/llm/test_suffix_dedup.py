"""Tests for substring deduplication against brute-force counts of every byte window."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketmine.llm import excerpts, suffix_dedup
from basketmine.llm.deep_shallow import SHALLOW_DEPTH, sort_suffixes
from basketmine.llm.suffix_dedup import find_repeats, non_repeated_bytes, remove_repeats
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_preserves_columns,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_repeats(texts, window):
    """Yield the repeated byte ranges and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        yield [run.span() for run in re.finditer(b"x+", mask)], bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def assert_matches_brute_force(spark, data, window):
    actual = (
        find_repeats(make_df(spark, data, SCHEMA), window)
        .withColumn("kept", non_repeated_bytes("text", "repeats"))
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(data)
    expected = list(brute_force_repeats([row.text for row in actual], window))
    assert [
        (list(map(tuple, row.repeats)), bytes(row.kept)) for row in actual
    ] == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 7, SHALLOW_DEPTH - 1, 70]), st.text("a\0ÿ", max_size=6)
        ),
        max_size=40,
    )
)
def test_sort_suffixes_returns_sort_order_and_lcp_array(parts):
    suffixes = [b"p" * prefix_len + tail.encode() for prefix_len, tail in parts]
    order, lcp = sort_suffixes(suffixes)
    ordered = [suffixes[i] for i in order]
    assert ordered == sorted(suffixes) and sorted(order) == list(range(len(parts)))
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]


@pytest.mark.parametrize("window, bucket_limit", [(8, 1_000), (24, 2), (41, 1_000)])
def test_finds_overlapping_repeats_with_small_alphabet(
    spark, monkeypatch, window, bucket_limit
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_EXCERPTS", bucket_limit)
    monkeypatch.setattr(excerpts, "_BLOCK_BYTES", 150)
    rng = random.Random(window)
    alphabet = "ab" if window > 8 else "abcd"
    source = "".join(rng.choices(alphabet, k=2_000))

    def make_fragment():
        start = rng.randrange(len(source))
        substring = source[start : start + rng.randint(1, 2 * window)]
        return substring + "".join(rng.choices(alphabet, k=rng.randint(0, window)))

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 8))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_find_repeats_handles_edge_cases_long_texts_and_skew(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET_EXCERPTS", 10)
    passage = prose("passage", 80)
    exact = prose("exact", 60)[:200]
    short = prose("short", 60)[:199]
    texts = [
        f"{prose(seed, 50)} {passage} {prose(-seed - 0.5, 50)}" for seed in range(40)
    ]
    texts += [
        f"A{exact}B",
        f"C{exact}D",
        f"A{short}B",
        f"C{short}D",
        "a" * 200,
        "b" * 201,
        "cd" * 3_000,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{prose('long', 30_000)} {passage}",
        prose("cut", 60)[:150],
        prose("cut", 60)[150:],
        prose("cut", 60),
    ]
    duplicate = (100, prose("twice", 60))
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            duplicate,
            duplicate,
            (0, prose("id", 60)),
            (None, passage),
        ],
        200,
    )


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(spark):
    passage = prose("passage", 60)
    texts = [f"1{passage}é rest", f"2{passage}è more", passage, None, "", "short"]
    docs = with_conflicting_columns(documents(spark, texts))
    cleaned = remove_repeats(docs)
    assert rows(cleaned, "doc_id", "text") == [
        (0, "1 rest"),
        (1, "2 more"),
        (3, None),
        (4, ""),
        (5, "short"),
    ]
    assert_preserves_columns(cleaned, docs)
