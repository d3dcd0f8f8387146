"""Each exact analysis against its SQL or a brute-force version, on ordinary and on odd tables."""

import math
import re

import pytest
from pyspark.sql import DataFrameWriter

from basketmine.plans import (
    baskets,
    baskets_sql,
    itemsets,
    itemsets_sql,
    offers,
    offers_sql,
    pairs,
    pairs_sql,
    passes,
    passes_sql,
    rules,
    rules_sql,
    text,
    text_sql,
    trends,
    trends_sql,
    upkeep,
    upkeep_sql,
)
from basketmine.plans.common_sql import PAIRS, RECEIPT_BASKETS
from tests.helpers import (
    assert_matches_sql,
    collect_as_dict,
    physical_plan,
    rows,
    run_sql,
)

EXACT_MATCH_CASES = [
    (text.token_occurrences, text_sql.TOKEN_OCCURRENCES),
    (text.document_word_count, text_sql.DOCUMENT_WORD_COUNT),
    (text.sorted_vocabulary, text_sql.SORTED_VOCABULARY),
    (text.top_tokens_per_file, text_sql.TOP_TOKENS_PER_FILE),
    (text.frequent_token_sets, text_sql.FREQUENT_TOKEN_SETS),
    (baskets.sum_quantity_by_sku, baskets_sql.QUANTITY_BY_SKU),
    (baskets.parse_delimited_baskets, baskets_sql.DELIMITED_BASKETS),
    (baskets.build_baskets, baskets_sql.RECEIPT_ITEMSETS),
    (baskets.item_support, baskets_sql.ITEM_SUPPORT),
    (baskets.validate_receipt_lines, baskets_sql.LINE_VERDICTS),
    (baskets.basket_size_profile, baskets_sql.BASKET_SIZE_PROFILE),
    (passes.chunk_thresholds, passes_sql.CHUNK_THRESHOLDS),
    (passes.local_frequent_itemsets, passes_sql.LOCAL_FREQUENT_ITEMSETS),
    (passes.false_candidate_audit, passes_sql.FALSE_CANDIDATE_AUDIT),
    (passes.find_candidates_job, passes_sql.FIRST_PASS_CANDIDATES),
    (passes.match_candidates, passes_sql.CANDIDATE_MATCHES),
    (passes.candidate_counts_by_chunk, passes_sql.CANDIDATE_COUNTS_BY_CHUNK),
    (passes.count_candidates, passes_sql.CANDIDATE_COUNTS),
    (passes.evaluate_candidates_job, passes_sql.FREQUENT_CANDIDATES),
    (passes.two_pass_mining_restart, passes_sql.FREQUENT_CART_ITEMSETS),
    (itemsets.frequent_itemsets, itemsets_sql.FREQUENT_ITEMSETS),
    (itemsets.brand_itemsets, itemsets_sql.BRAND_ITEMSETS),
    (itemsets.brand_itemsets_fp_growth, itemsets_sql.BRAND_ITEMSETS),
    (itemsets.levelwise_cart_itemsets, itemsets_sql.CART_ITEMSETS),
    (itemsets.negative_border, itemsets_sql.NEGATIVE_BORDER),
    (itemsets.closed_and_maximal_itemsets, itemsets_sql.CLOSED_ITEMSETS),
    (itemsets.top_k_itemsets, itemsets_sql.TOP_ITEMSETS),
    (itemsets.high_revenue_itemsets, itemsets_sql.HIGH_REVENUE_ITEMSETS),
    (itemsets.itemset_basket_value, itemsets_sql.ITEMSET_BASKET_VALUE),
    (itemsets.rare_tight_itemsets, itemsets_sql.TIGHT_ITEMSETS),
    (itemsets.cross_level_itemsets, itemsets_sql.CROSS_LEVEL_ITEMSETS),
    (itemsets.shopper_itemsets, itemsets_sql.SHOPPER_ITEMSETS),
    (itemsets.greedy_basket_cover, itemsets_sql.GREEDY_COVER),
    (pairs.frequent_pairs, pairs_sql.FREQUENT_PAIRS),
    (pairs.hash_pruned_cart_pairs, pairs_sql.FREQUENT_CART_PAIRS),
    (pairs.size_adjusted_pairs, pairs_sql.SIZE_ADJUSTED_PAIRS),
    (pairs.order_part_pairs, pairs_sql.ORDER_PART_PAIRS),
    (pairs.substitute_pairs, pairs_sql.SUBSTITUTE_PAIRS),
    (pairs.bought_together_top_k, pairs_sql.TOP_PARTNERS),
    (pairs.product_components, pairs_sql.PRODUCT_FAMILIES),
    (pairs.product_pagerank, pairs_sql.PRODUCT_PAGERANK),
    (rules.receipts_to_rules, rules_sql.RECEIPT_RULES),
    (rules.order_type_rules, rules_sql.ORDER_TYPE_RULES),
    (rules.rules_from_stored_itemsets, rules_sql.CART_RULES),
    (rules.threshold_sweep, rules_sql.THRESHOLD_SWEEP),
    (rules.department_rules, rules_sql.DEPARTMENT_RULES),
    (rules.quantity_rules, rules_sql.QUANTITY_RULES),
    (rules.target_product_rules, rules_sql.TARGET_PRODUCT_RULES),
    (rules.rule_interest_measures, rules_sql.RULE_INTEREST_MEASURES),
    (rules.non_redundant_rules, rules_sql.NON_REDUNDANT_RULES),
    (rules.rules_per_store, rules_sql.RULES_PER_STORE),
    (rules.trip_kind_rules, rules_sql.TRIP_KIND_RULES),
    (offers.rule_recommendations, offers_sql.RULE_RECOMMENDATIONS),
    (offers.recommendation_hit_rate, offers_sql.RECOMMENDATION_HIT_RATE),
    (offers.rule_exceptions, offers_sql.RULE_EXCEPTIONS),
    (trends.time_of_week_rules, trends_sql.TIME_OF_WEEK_RULES),
    (trends.rule_holdout_check, trends_sql.RULE_HOLDOUT),
    (trends.emerging_itemsets, trends_sql.EMERGING_ITEMSETS),
    (trends.monthly_rule_history, trends_sql.MONTHLY_RULE_HISTORY),
    (trends.sequential_patterns, trends_sql.SEQUENTIAL_PATTERNS),
    (trends.next_visit_rules, trends_sql.NEXT_VISIT_RULES),
    (trends.repurchase_intervals, trends_sql.REPURCHASE_INTERVALS),
    (rules.discount_rule_check, rules_sql.DISCOUNT_RULES),
    (trends.event_session_itemsets, trends_sql.EVENT_SESSION_ITEMSETS),
    (upkeep.word_count_merge, upkeep_sql.WORD_COUNT_WITH_MONTH_RANGE),
    (upkeep.incremental_frequent_itemsets, upkeep_sql.ITEMSET_CHANGES),
    (upkeep.merge_cart_changes, upkeep_sql.FINAL_CARTS),
    (upkeep.rule_table_refresh, upkeep_sql.RULE_CHANGES),
]

# Joins of everything with everything, row-at-a-time Python, and a window over a whole table.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


@pytest.fixture(params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("plan", "sql"),
    EXACT_MATCH_CASES,
    ids=[plan.__name__ for plan, _ in EXACT_MATCH_CASES],
)
def test_plan_matches_its_sql_by_steps_that_scale(
    spark, tables, plan, sql, monkeypatch
):
    steps = []
    create_writer = DataFrameWriter.__init__

    def note_step(writer, step):
        steps.append(step)
        create_writer(writer, step)

    monkeypatch.setattr(DataFrameWriter, "__init__", note_step)
    result = plan(spark, tables)
    assert_matches_sql(result, tables, sql)
    for step in [*steps, result]:
        assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(step))


def test_file_lines_equal_pythons_decoding(spark, tables):
    _, uploads = run_sql(
        tables, "SELECT file_id, file_bytes FROM raw_files WHERE file_bytes IS NOT NULL"
    )
    expected = [
        (file_id, number, line.decode(errors="replace"))
        for file_id, content in uploads
        for number, line in enumerate(
            content.removeprefix(b"\xef\xbb\xbf").splitlines(), 1
        )
    ]
    assert rows(text.raw_file_lines(spark, tables)) == expected


def test_every_receipt_is_in_one_of_sixteen_chunks(spark, tables):
    found = rows(passes.assign_chunks(spark, tables))
    _, sizes = run_sql(
        tables, "SELECT receipt_id, count(DISTINCT sku) FROM receipt_lines GROUP BY ALL"
    )
    assert [row[:2] for row in found] == sizes
    assert {row[2] for row in found} == set(range(16))


def test_significant_pairs_equal_the_textbook_procedure(spark, tables):
    sql = f"WITH {RECEIPT_BASKETS}, {PAIRS} SELECT * EXCLUDE grp FROM pair WHERE a < b AND freq >= 0.001 * n"
    statistics = {
        (a, b, freq): n
        * (n * freq - left * right) ** 2
        / (left * right * (n - left) * (n - right))
        for a, b, freq, left, right, n in run_sql(tables, sql)[1]
    }
    passing = [
        statistic
        for place, statistic in enumerate(sorted(statistics.values(), reverse=True), 1)
        if math.erfc(math.sqrt(statistic / 2)) <= 0.01 * place / len(statistics)
    ]
    expected = {
        (*pair, statistic >= min(passing)): statistic
        for pair, statistic in statistics.items()
    }
    found = collect_as_dict(
        pairs.significant_pairs(spark, tables),
        "sku_a",
        "sku_b",
        "freq",
        "is_significant",
        "chi_square",
    )
    assert found == pytest.approx(expected)


def test_compressing_sets_are_few_frequent_and_shorten_the_receipts(spark, tables):
    frequent = {row[:3] for row in run_sql(tables, itemsets_sql.FREQUENT_ITEMSETS)[1]}
    found = rows(itemsets.compressing_itemsets(spark, tables))
    assert 0 < len(found) <= len(frequent) / 10
    assert all(
        row[:3] in frequent and 0 < row[3] <= row[2] and row[5] < 1 for row in found
    )
