"""Test approximate algorithms against exact results."""

import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from basketmine.operators import sketches
from basketmine.plans import itemsets, pairs, passes, text
from basketmine.plans.common_sql import (
    MATCHED,
    PAIRS,
    RECEIPT_BASKETS,
    TOKENS,
    WATCHED,
    frequent_itemsets_cte,
)
from tests.helpers import (
    make_basket_df,
    brute_force_pairs,
    make_df,
    collect_as_dict,
    random_baskets,
    rows,
    run_sql,
    subset_counts,
)


def test_heavy_hitters_meet_error_bounds_on_high_cardinality_input(spark):
    token_col = when(col("id") % 2 == 0, floor(200_000 / (col("id") + 1))).otherwise(
        -col("id")
    )
    lines_df = spark.range(200_000, numPartitions=6).select(
        token_col.cast("string").alias("text")
    )
    counts = Counter(token for (token,) in rows(lines_df))
    estimates = collect_as_dict(
        sketches.find_heavy_hitter_tokens(lines_df, "text", min_share=0.01, error=0.002)
    )
    assert {
        token for token, count in counts.items() if count >= 2000
    } <= estimates.keys()
    assert all(
        counts[token] >= 1600 and abs(estimate - counts[token]) <= 400
        for token, estimate in estimates.items()
    )


def test_heavy_hitters_meet_error_bounds_on_text_lines(spark, medium_tables):
    counts = Counter(
        token
        for (token,) in run_sql(
            medium_tables, f"SELECT unnest({TOKENS}) FROM text_lines"
        )[1]
    )
    estimates = collect_as_dict(text.approx_heavy_tokens(spark, medium_tables))
    total = counts.total()
    assert {
        token for token, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    assert all(counts[token] >= 0.0008 * total for token in estimates)
    assert all(
        abs(estimate - counts[token]) <= 0.0002 * total
        for token, estimate in estimates.items()
    )


def test_vocabulary_estimates_are_within_five_percent(spark, medium_tables):
    sql = f"SELECT date_trunc('month', timezone('UTC', landed_at))::DATE, unnest({TOKENS}) FROM text_lines"
    _, tokens = run_sql(medium_tables, sql)
    actual = rows(text.approx_vocabulary_size(spark, medium_tables))
    seen_tokens = set()
    assert [row[0] for row in actual] == sorted({month for month, _ in tokens})
    for month, n_tokens, n_distinct, n_distinct_cumulative in actual:
        month_tokens = [token for token_month, token in tokens if token_month == month]
        seen_tokens.update(month_tokens)
        assert n_tokens == len(month_tokens)
        assert math.isclose(n_distinct, len(set(month_tokens)), rel_tol=0.05)
        assert math.isclose(n_distinct_cumulative, len(seen_tokens), rel_tol=0.05)


def test_vocabulary_estimates_ignore_duplicates_and_row_order(spark):
    lines_df = spark.range(40_000, numPartitions=1).select(
        lit(1).alias("period"), F.hex("id").alias("text")
    )
    estimates = [
        rows(
            sketches.estimate_vocabulary_growth(
                sketches.build_vocabulary_sketches(df, "text", "period"), "period"
            )
        )[0][2:]
        for df in (lines_df, lines_df.union(lines_df).repartition(5))
    ]
    assert estimates[0] == estimates[1]


def test_pair_estimates_never_undercount_and_rarely_exceed_error_bound(
    spark, medium_tables
):
    _, exact_rows = run_sql(
        medium_tables,
        f"WITH {RECEIPT_BASKETS}, {PAIRS} SELECT a, b, freq FROM pair WHERE a < b",
    )
    _, query_pairs = run_sql(
        medium_tables,
        f"WITH {WATCHED} SELECT itemset FROM candidate WHERE len(itemset) = 2",
    )
    counts = Counter({(a, b): freq for a, b, freq in exact_rows})
    estimates = collect_as_dict(pairs.approx_pair_counts(spark, medium_tables))
    assert estimates.keys() == {pair for (pair,) in query_pairs}
    errors = [estimate - counts[pair] for pair, estimate in estimates.items()]
    error_bound = math.ceil(counts.total() / 10**5)
    assert min(errors) >= 0
    assert sum(error <= error_bound for error in errors) >= 0.99 * len(errors)


def test_pair_sketch_is_exact_at_low_cardinality_for_any_basket_size(spark, any_limits):
    baskets = random_baskets(62)
    expected = brute_force_pairs(baskets) | {("bag", "never"): 0}
    queries_df = make_df(spark, expected, "item_a string, item_b string")
    assert (
        collect_as_dict(
            sketches.estimate_pair_counts(
                sketches.build_pair_sketch(make_basket_df(spark, baskets)), queries_df
            )
        )
        == expected
    )


def test_candidate_reach_has_exact_basket_counts_and_approximate_shopper_counts(
    spark, medium_tables
):
    sql = f"""
        WITH {RECEIPT_BASKETS}, {WATCHED}, {MATCHED}
        SELECT array_to_string(itemset, ','), count(DISTINCT id), count(DISTINCT shopper_id)
        FROM matched JOIN receipts ON id = receipt_id GROUP BY itemset"""
    actual, (_, expected) = rows(
        passes.approx_candidate_reach(spark, medium_tables)
    ), run_sql(medium_tables, sql)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        math.isclose(row[2], expected_row[2], rel_tol=0.05)
        for row, expected_row in zip(actual, expected)
    )


def test_similar_products_have_exact_scores_and_high_recall(spark, medium_tables):
    sql = f"""
        WITH {RECEIPT_BASKETS}, {PAIRS}
        SELECT a, b, freq, freq / (freq_a + freq_b - freq) FROM pair
        WHERE a < b AND least(freq_a, freq_b) >= 5 AND freq >= 0.3 * (freq_a + freq_b - freq)"""
    actual, (_, expected) = rows(
        pairs.approx_similar_products(spark, medium_tables)
    ), run_sql(medium_tables, sql)
    assert set(actual) <= set(expected)
    assert len(set(actual)) >= 0.98 * len(expected)


def test_similar_item_counts_include_large_baskets(spark, any_limits):
    baskets = random_baskets(61)
    counts = subset_counts(baskets, 1)
    expected = {
        (a, b): freq
        for (a, b), freq in brute_force_pairs(baskets).items()
        if min(counts[(a,)], counts[(b,)]) >= 5
        and 10 * freq >= 3 * (counts[(a,)] + counts[(b,)] - freq)
    }
    assert (
        collect_as_dict(
            sketches.find_similar_items(make_basket_df(spark, baskets), 5, 0.3),
            "item_a",
            "item_b",
            "freq",
        )
        == expected
    )


def test_sampled_itemsets_are_exact_on_small_input(spark, odd_tables):
    sql = f"""
        WITH RECURSIVE {RECEIPT_BASKETS}, {frequent_itemsets_cte("0.01 * n")}
        SELECT array_to_string(itemset, ','), len(itemset), freq / n FROM frequent"""
    assert (
        rows(itemsets.sampled_frequent_itemsets(spark, odd_tables))
        == run_sql(odd_tables, sql)[1]
    )
