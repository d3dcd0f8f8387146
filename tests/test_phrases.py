"""Test closed phrase mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from basketmine import Threshold
from basketmine.operators import phrases
from basketmine.operators.phrases import mine_closed_phrases
from basketmine.plans.text import frequent_phrases
from tests.helpers import make_df, rows, run_sql


def brute_force_phrases(texts, min_lines):
    lines = [re.findall(r"[^ \t\n\r\f]+", text) for text in texts if text is not None]
    starts, length, counts = (
        [
            (line_id, pos)
            for line_id, tokens in enumerate(lines)
            for pos in range(len(tokens))
        ],
        2,
        {},
    )
    while starts:
        occurrences = defaultdict(list)
        for line_id, pos in starts:
            if pos + length <= len(lines[line_id]):
                occurrences[tuple(lines[line_id][pos : pos + length])].append(
                    (line_id, pos)
                )
        occurrences = {
            phrase: positions
            for phrase, positions in occurrences.items()
            if len(dict(positions)) >= min_lines
        }
        counts |= {
            phrase: (len(positions), len(dict(positions)))
            for phrase, positions in occurrences.items()
        }
        starts = [start for positions in occurrences.values() for start in positions]
        length = length + 1
    non_closed = {
        part
        for phrase in counts
        for part in (phrase[1:], phrase[:-1])
        if counts.get(part) == counts[phrase]
    }
    return sorted(
        (" ".join(phrase), len(phrase), *counts[phrase])
        for phrase in counts.keys() - non_closed
    )


def mine_phrases(spark, texts, min_lines):
    lines_df = make_df(spark, [(text,) for text in texts], "text string")
    return rows(mine_closed_phrases(lines_df, "text", Threshold(min_count=min_lines)))


@pytest.mark.parametrize("volume", [2_000_000, 150])
def test_phrases_match_brute_force_with_and_without_hot_key_splitting(
    spark, monkeypatch, volume
):
    monkeypatch.setattr(phrases, "PHRASE_VOLUME", volume)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 8))) for _ in range(60)]
    texts += [f"{i} once upon\ta \n time {i % 3}" for i in range(40)]
    texts += [
        None,
        "",
        "lone",
        *["x x x x x"] * 3,
        "y y y y y y y y y",
        "é  \U0001f600",
        *["é \U0001f600"] * 2,
    ]
    expected = brute_force_phrases(texts, 3)
    assert (
        {("once upon a time", 4, 40, 40), ("x x", 2, 12, 3)}
        <= set(expected)
        == set(mine_phrases(spark, texts, 3))
    )


def test_long_quotation_yields_single_phrase(spark):
    quotation = " ".join(map(str, range(3_000)))
    assert mine_phrases(spark, [f"from{n} {quotation} to{n}" for n in range(5)], 5) == [
        (quotation, 3_000, 5, 5)
    ]


def test_empty_input_yields_no_phrases(spark):
    assert mine_phrases(spark, [], 1) == []


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_frequent_phrases_plan_matches_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    texts = [
        text for (text,) in run_sql(tables_dir, "SELECT line_text FROM text_lines")[1]
    ]
    assert Counter(rows(frequent_phrases(spark, tables_dir))) == Counter(
        brute_force_phrases(texts, 5)
    )
