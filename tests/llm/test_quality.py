"""Test text statistics against a pure Python reference and learned rules against the true labeling function."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, struct

from basketmine.llm.decision_list import learn_decision_list
from basketmine.llm.quality import (
    learn_quality_rules,
    rejection_reason,
    text_statistics,
)
from basketmine.sources.scratch import materialize
from tests.helpers import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

BASE_STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    parts, weights = ["a ", "b ", "a\n", "#é\r\n", "\n"], [9, 9, 2, 1, 1]
    random_texts = [
        "".join(rng.choices(parts, weights, k=rng.randint(0, 60))) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        prose(0, 40_000) + " " + prose(0, 20_000),
    ]
    stats_df = documents(spark, texts).select(
        "doc_id", text_statistics("text").alias("statistics")
    )
    actual = rows(
        stats_df.select("doc_id", *(f"statistics.{name}" for name in BASE_STATISTICS))
    )
    assert actual == [
        (doc_id, *brute_force_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_decision_list_recovers_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    examples = rng.random((3_000, 3)).view([(name, float) for name in "xyz"])[:, 0]
    is_bad = (examples["x"] > 0.7) & (examples["y"] <= 0.4) | (examples["z"] > 0.9)
    model = learn_decision_list(
        examples[:2_000], is_bad[:2_000] ^ (rng.random(2_000) < 0.03)
    )
    assert len(model.rules) <= 5 and str(model).endswith("otherwise keep")
    holdout_rows = [
        (*row, label) for row, label in zip(examples[2_000:].tolist(), is_bad[2_000:])
    ]
    holdout_df = make_df(
        spark, holdout_rows, "x double, y double, z double, bad boolean"
    )
    assert (
        holdout_df.filter(model.reason(struct("*")).isNotNull() != col("bad")).count()
        <= 20
    )


def test_learns_quality_rules_from_labels(spark):
    texts = [prose(i, 60).upper() if i % 3 == 0 else prose(i, 60) for i in range(90)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, "one two three four five " * 3])
    )
    stats_df = materialize(docs.withColumn("statistics", text_statistics("text")))
    label_rows = [(i, int(i % 3 > 0)) for i in range(60)] + [
        (0, 0),
        (61, None),
        (None, 0),
        (90, 1),
    ]
    labels = make_df(spark, label_rows, "doc_id bigint, quality int")
    model = learn_quality_rules(stats_df, labels)
    assert str(model) == "reject if capital_share > 0.5\notherwise keep"
    reasons = [
        reason
        for _, reason in rows(
            stats_df.select("doc_id", rejection_reason(col("statistics"), model))
        )
    ]
    assert reasons == ["capital_share > 0.5", None, None] * 30 + ["base rules"] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert not learn_quality_rules(stats_df, labels.filter("quality = 0")).rules
