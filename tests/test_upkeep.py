"""Tests for incrementally maintained tables."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, raise_error

from basketmine import Threshold
from basketmine.jobs import incremental
from basketmine.jobs.incremental import ItemsetTable
from basketmine.jobs.upkeep import CartTable, WordCountTable, refresh_rules
from basketmine.sources.store import TableStore
from basketmine.sources.tables import read_table
from tests.helpers import (
    make_basket_df,
    brute_force_itemsets,
    make_df,
    collect_as_dict,
    random_baskets,
    rows,
)


def test_word_count_merge_is_idempotent_and_atomic(spark, tmp_path):
    def open_table():
        return WordCountTable(TableStore(spark, str(tmp_path)))

    def make_lines_df(text, month):
        return make_df(
            spark,
            [(text, datetime(2024, month, 1, tzinfo=UTC))],
            "line_text string, landed_at timestamp",
        )

    assert rows(open_table().read()) == []
    assert open_table().merge("january", make_lines_df("a b a", 1))
    with pytest.raises(Exception, match="unreadable"):
        open_table().merge(
            "march",
            make_lines_df("a", 3).withColumn(
                "line_text", raise_error("unreadable").cast("string")
            ),
        )
    assert collect_as_dict(open_table().read(), "token", "freq") == {"a": 2, "b": 1}
    assert open_table().merge("march", make_lines_df("a c", 3))
    assert not open_table().merge("march", make_lines_df("a c", 3))
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert rows(open_table().read()) == [
        ("a", 3, january, march),
        ("b", 1, january, january),
        ("c", 1, march, march),
    ]


def test_itemsets_stay_exact_across_large_small_and_empty_batches(spark, tmp_path):
    # The pair "yz" gains support over batches that are each too small to generate it as a candidate.
    batches = [
        [*random_baskets(81, 400), *["yz"] * 20],
        ["yz"] * 2,
        [],
        ["yz"] * 12,
        ["yz"] * 12,
        ["uvw"] * 300,
    ]
    all_baskets = []
    for batch_id, batch in enumerate(batches):
        table = ItemsetTable(TableStore(spark, str(tmp_path)), 0.1)
        itemsets_before = brute_force_itemsets(
            all_baskets, Threshold(0.1).count_for(len(all_baskets))
        )
        baskets_df = make_basket_df(spark, batch).withColumn(
            "basket_id", col("basket_id") + len(all_baskets)
        )
        assert table.merge(str(batch_id), baskets_df)
        assert not table.merge(str(batch_id), baskets_df)
        all_baskets += batch
        itemsets_after = brute_force_itemsets(
            all_baskets, Threshold(0.1).count_for(len(all_baskets))
        )
        assert collect_as_dict(table.read(), "itemset", "freq") == itemsets_after
        expected_statuses = dict.fromkeys(itemsets_before, "lost") | {
            s: "kept" if s in itemsets_before else "gained" for s in itemsets_after
        }
        assert (
            collect_as_dict(table.last_changes(), "itemset", "status")
            == expected_statuses
        )
    with pytest.raises(ValueError, match="support"):
        ItemsetTable(TableStore(spark, str(tmp_path)), 0.2)


def test_merge_handles_identical_large_baskets_that_are_globally_infrequent(
    spark, tmp_path
):
    table = ItemsetTable(TableStore(spark, str(tmp_path)), 0.1)
    table.merge("usual", make_basket_df(spark, ["ab"] * 1000))
    bulk_orders_df = make_basket_df(spark, [[f"item{i}" for i in range(300)]] * 20)
    table.merge(
        "trade", bulk_orders_df.withColumn("basket_id", col("basket_id") + 1000)
    )
    assert collect_as_dict(table.read(), "itemset", "freq") == brute_force_itemsets(
        ["ab"] * 1000, 102
    )


def test_merge_handles_large_baskets_just_below_min_support(spark, tmp_path):
    table = ItemsetTable(TableStore(spark, str(tmp_path)), 0.01)
    table.merge(
        "all",
        make_basket_df(spark, ["ab"] * 1000 + [[f"item{i}" for i in range(40)]] * 10),
    )
    assert collect_as_dict(table.read(), "itemset", "freq") == brute_force_itemsets(
        ["ab"] * 1000, 11
    )


def test_depth_first_fallback_and_recurring_orders_do_not_remine_history(
    spark, tmp_path, monkeypatch
):
    mined_sizes = set()
    original_chunk_candidates = incremental.chunk_candidates

    def reject_large_inputs(baskets_df, *limits):
        mined_sizes.add(n_baskets := baskets_df.count())
        return (
            original_chunk_candidates(baskets_df, *limits) if n_baskets < 1000 else None
        )

    monkeypatch.setattr(incremental, "chunk_candidates", reject_large_inputs)
    table = ItemsetTable(TableStore(spark, str(tmp_path)), 0.1)
    recurring_orders = [[f"item{i}" for i in range(40)]] * 20
    for batch_id, batch in {
        "base": ["ab"] * 5000 + ["cd"] * 480,
        "trade": recurring_orders + ["cd"] * 100,
    }.items():
        table.merge(
            batch_id,
            make_basket_df(spark, batch).withColumn(
                "basket_id", col("basket_id") + table.n_baskets
            ),
        )
    assert mined_sizes == {5480, 120}
    assert collect_as_dict(table.read(), "itemset", "freq") == brute_force_itemsets(
        ["ab"] * 5000 + ["cd"] * 580, 560
    )


def test_history_is_rescanned_only_when_new_itemset_may_be_frequent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = ItemsetTable(store, 0.1)
    batches = [
        ("base", ["ab"] * 5000 + ["y"] * 300, None),
        ("few", ["y"] * 20, 476),
        ("many", ["y"] * 300, 0),
    ]
    for batch_id, batch, expected_missed in batches:
        table.merge(
            batch_id,
            make_basket_df(spark, batch).withColumn(
                "basket_id", col("basket_id") + table.n_baskets
            ),
        )
        assert (
            collect_as_dict(store.read("tracked"), "itemset", "missed").get(("y",))
            == expected_missed
        )
    assert (("y",), 320, 620, "gained") in rows(table.last_changes())


def test_small_batches_are_accumulated_without_remining_history(
    spark, tmp_path, monkeypatch
):
    mined_sizes = []
    original_chunk_candidates = incremental.chunk_candidates

    def record_input_size(baskets_df, *limits):
        mined_sizes.append(baskets_df.count())
        return original_chunk_candidates(baskets_df, *limits)

    monkeypatch.setattr(incremental, "chunk_candidates", record_input_size)
    # The pair "yz" starts just below the tracking threshold, and its count in any one batch is too low for a candidate.
    batches = [["ab"] * 1821 + ["yz"] * 179, *[["ab"] * 36 + ["yz"] * 14] * 5]
    all_baskets = []
    for batch_id, batch in enumerate(batches):
        table = ItemsetTable(TableStore(spark, str(tmp_path)), 0.1)
        table.merge(
            str(batch_id),
            make_basket_df(spark, batch).withColumn(
                "basket_id", col("basket_id") + len(all_baskets)
            ),
        )
        all_baskets += batch
        assert collect_as_dict(table.read(), "itemset", "freq") == brute_force_itemsets(
            all_baskets, Threshold(0.1).count_for(len(all_baskets))
        )
    assert mined_sizes == [2000, 50, 100, 150, 200, 50]
    assert collect_as_dict(table.read(), "itemset", "freq")["y", "z"] == 249


def test_cart_merge_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    carts_df = read_table(spark, odd_tables, "carts")
    changes_df = read_table(spark, odd_tables, "cart_changes")
    bulk_table, incremental_table = (
        CartTable(TableStore(spark, str(tmp_path / name)))
        for name in ("once", "pieces")
    )
    bulk_table.load(carts_df)
    initial_rows = rows(bulk_table.read())
    bulk_table.merge(changes_df)
    incremental_table.load(carts_df)
    for predicate in ("change_id >= 75", "change_id < 75", "is_cancel"):
        incremental_table.merge(changes_df.filter(predicate))
    assert rows(incremental_table.read()) == rows(bulk_table.read()) != initial_rows


def test_refresh_rules_replaces_existing_rules_and_is_idempotent(spark, tmp_path):
    schema = "antecedent string, consequent string, freq bigint, confidence double"
    old_rules_df = make_df(
        spark, [("a", "b", 2, 0.5), ("a", "c", 2, 0.5), ("a", "d", 2, 0.5)], schema
    )
    new_rules_df = make_df(
        spark, [("a", "b", 2, 0.5), ("a", "c", 2, 0.6), ("a", "e", 2, 0.5)], schema
    )
    store = TableStore(spark, str(tmp_path))
    refresh_rules(store, old_rules_df)
    outcomes = collect_as_dict(
        refresh_rules(store, new_rules_df), "consequent", "outcome"
    )
    assert outcomes == {"b": "same", "c": "update", "d": "delete", "e": "insert"}
    assert rows(store.read("rules")) == rows(new_rules_df)
    dirs_before = store.folders("rules")
    assert set(rows(refresh_rules(store, new_rules_df), "outcome")) == {("same",)}
    assert store.folders("rules") == dirs_before
