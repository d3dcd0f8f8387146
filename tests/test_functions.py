"""Tests for thresholds and column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from basketmine import Threshold, format_itemset, tokenize
from basketmine.functions import exact, utc
from basketmine.functions.itemsets import as_itemset
from basketmine.functions.tails import chi_square_tail
from basketmine.functions.text import split_fields
from tests.helpers import make_df, rows


def evaluate(spark, expression, value, data_type="string"):
    return rows(make_df(spark, [(value,)], f"value {data_type}").select(expression))[0][
        0
    ]


@pytest.mark.parametrize(
    ("threshold", "n_baskets", "expected"),
    [
        (Threshold(0.07), 100, 7),
        (Threshold(0.07), 101, 8),
        (Threshold("1/3"), 9, 3),
        (Threshold(1), 5, 5),
        (Threshold(0.5), 0, 1),
        (Threshold(0.0001, floor=2), 10, 2),
        (Threshold(min_count=4), 1000, 4),
        (Threshold(0.0007), 9 * 10**18, 63 * 10**14),
    ],
)
def test_threshold_is_exact_as_scalar_and_column(spark, threshold, n_baskets, expected):
    assert threshold.count_for(n_baskets) == expected
    assert (
        evaluate(spark, threshold.count_column("value"), n_baskets, "bigint")
        == expected
    )


@pytest.mark.parametrize(
    "arguments", [(), (0.1, 2), (0,), (1.5,), (float("nan"),), (None, 0), (None, 1.5)]
)
def test_threshold_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Threshold(*arguments)


def test_comparisons_are_exact_beyond_64_bits(spark):
    large_value = 10**15
    squared = exact.product("value", "value")
    assert evaluate(
        spark,
        exact.at_least(squared, 0.1, exact.product(large_value, 10 * large_value)),
        large_value,
        "bigint",
    )
    assert not evaluate(
        spark,
        exact.at_least(squared - 1, 0.1, exact.product(large_value, 10 * large_value)),
        large_value,
        "bigint",
    )


@pytest.mark.parametrize(
    ("text", "tokens"),
    [
        (" a\tb\x0bc\xa0d\fe  A a,\r\n", ("a", "b\x0bc\xa0d", "e", "A", "a,")),
        ("", ()),
        ("  ", ()),
        (None, None),
    ],
)
def test_tokenize_splits_on_only_five_whitespace_characters(spark, text, tokens):
    assert evaluate(spark, tokenize("value"), text) == tokens


@pytest.mark.parametrize("sep", ["|", ".", "\\E", "::", "\t", "[", "→"])
def test_split_fields_treats_separator_as_literal(spark, sep):
    line = sep.join([" a b ", "", '"c"', "\xa0d", " "])
    assert evaluate(spark, split_fields("value", sep), line) == ("a b", '"c"', "\xa0d")


def test_itemsets_are_sorted_and_deduplicated(spark):
    assert evaluate(
        spark, as_itemset("value"), ["b", "a", None, "a"], "array<string>"
    ) == ("a", "b")
    assert evaluate(spark, as_itemset("value"), None, "array<string>") is None
    assert evaluate(spark, format_itemset("value"), [10, 9], "array<bigint>") == "9,10"


@pytest.mark.parametrize(
    ("instant", "parts"),
    [
        (
            datetime(2024, 3, 31, 23, 59, 59, 999999, UTC),
            (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1), 23),
        ),
        (
            datetime(1969, 12, 31, 5, tzinfo=UTC),
            (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1), 5),
        ),
    ],
)
def test_date_parts_use_utc(spark, instant, parts):
    columns = [
        extract(col("at"))
        for extract in (utc.date, utc.week_start, utc.month_start, utc.hour)
    ]
    assert rows(make_df(spark, [(instant,)], "at timestamp").select(columns)) == [parts]


def test_chi_square_tail_is_accurate_to_twelve_significant_digits(spark):
    statistics = [
        0.0,
        1e-300,
        8 * math.pi**2,
        1e300,
        *(10 ** (power / 50) for power in range(-500, 157)),
    ]
    df = make_df(spark, [(value,) for value in statistics], "value double")
    tail = chi_square_tail(col("value"))
    expected = {value: math.erfc(math.sqrt(value / 2)) for value in statistics}
    assert dict(rows(df, "value", tail.alias("tail"))) == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert evaluate(spark, tail, None, "double") is None
