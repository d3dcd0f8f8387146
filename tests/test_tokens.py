"""Tests for token counting, aggregation and ranking."""

from pyspark.sql.functions import col, desc

from basketmine import explode_tokens, sort_by_key, sum_by_key, word_count
from basketmine.operators.ranking import number_rows, top_k_per_group
from basketmine.operators.tokens import count_words_and_documents
from tests.helpers import make_df, collect_as_dict, physical_plan, rows

TEXTS = [(1, "x x y"), (2, "x x y"), (3, ""), (4, " \t"), (5, None), (6, "X\ny")]


def test_word_count_includes_every_occurrence_and_ignores_blank_text(spark):
    texts_df = make_df(spark, TEXTS, "id int, text string")
    assert collect_as_dict(word_count(texts_df, "text")) == {"x": 4, "y": 3, "X": 1}
    assert rows(count_words_and_documents(texts_df, "text")) == [
        ("X", 1, 1),
        ("x", 4, 2),
        ("y", 3, 3),
    ]
    assert rows(explode_tokens(texts_df.filter("id > 2"), "text", "place")) == [
        (6, 1, "X"),
        (6, 2, "y"),
    ]


def test_word_count_uses_one_shuffle_with_partial_aggregation_and_no_python_udfs(
    spark, small_tables
):
    plan = physical_plan(
        word_count(
            spark.read.parquet(f"{small_tables}/text_lines.parquet"), "line_text"
        )
    )
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<line_text:string>" in plan
    assert "Python" not in plan


def test_sum_by_key_avoids_int32_overflow(spark):
    values_df = make_df(
        spark, [("a", 2**31 - 1), ("a", 1), ("b", None)], "key string, value int"
    )
    assert rows(sum_by_key(values_df, "key", "value")) == [
        ("a", 2, 2**31),
        ("b", 1, None),
    ]


def test_sort_by_key_uses_byte_order(spark):
    tokens = ["10", "9", "Z", "a", "\xe9", "～", "\U0001f600"]
    unsorted_df = make_df(
        spark, [(token,) for token in reversed(tokens)], "token string"
    )
    assert [row.token for row in sort_by_key(unsorted_df, "token").collect()] == tokens


def test_rows_are_numbered_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = number_rows(
            spark.range(1000).repartition(5), [desc("id")], "place"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_as_dict(numbered_df) == {
        row_id: 1000 - row_id for row_id in range(1000)
    }


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).withColumn("group", col("id") % 2),
        ["group"],
        ["id"],
        2,
        "place",
    )
    assert rows(top_k_df) == [(0, 0, 1), (1, 1, 1), (2, 0, 2), (3, 1, 2)]
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
