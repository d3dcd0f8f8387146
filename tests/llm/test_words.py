"""Tests that processing texts in blocks gives the same results as processing them whole."""

import re

import numpy as np
import pyarrow as pa
import pytest

from basketmine.llm import words
from basketmine.llm.fitting import sample_per_class
from tests.helpers import make_df, rows
from tests.llm.corpus import prose

TEXTS = [
    "",
    prose(0, 300),
    "Straße, STRASSE!",
    "",
    prose(1, 40),
    prose(2, 500),
    " ",
    *["a b"] * 300,
]


def encode_texts(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.mark.parametrize("block_chars", [50, 1 << 17])
def test_equal_words_get_equal_hashes(monkeypatch, block_chars):
    monkeypatch.setattr(words, "_BLOCK_CHARS", block_chars)
    hashes = [
        text_hashes.tolist()
        for block in words.hash_words(encode_texts(TEXTS))
        for text_hashes in block
    ]
    expected = [re.findall(r"\w+", text.casefold()) for text in TEXTS]
    assert list(map(len, hashes)) == list(map(len, expected))
    pairs = set(zip(sum(expected, []), sum(hashes, [])))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_subword_counts_are_independent_of_block_size(monkeypatch):
    subwords = words.Subwords(2, 4, 12)
    baseline = np.vstack(list(subwords.count(encode_texts(TEXTS))))
    monkeypatch.setattr(words, "_BLOCK_CHARS", 50)
    assert np.array_equal(
        np.vstack(list(subwords.count(encode_texts(TEXTS)))), baseline
    )
    lengths = [
        [len(word) + 2 for word in re.findall(r"\w+", text.casefold())]
        for text in TEXTS
    ]
    assert baseline.sum(axis=1).tolist() == [
        sum(size - n + 1 for size in sizes for n in (2, 3, 4)) for sizes in lengths
    ]


def test_sample_per_class_is_bounded_and_independent_of_partitioning(spark):
    data = (
        [(number, "common") for number in range(500)] + [(1, "rare")] * 3 + [(2, None)]
    )
    df = make_df(spark, data, "number int, kind string")
    sample = rows(sample_per_class(df, "kind", "number", 20))
    assert sorted(kind for _, kind in sample) == ["common"] * 20 + ["rare"]
    assert rows(sample_per_class(df.repartition(7), "kind", "number", 20)) == sample
