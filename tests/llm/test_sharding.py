"""Tests for shard assignment against a sequential cumulative-sum reference."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from basketmine.llm.sharding import assign_shards, stored_size, write_shards
from basketmine.sources import scratch
from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    assert_preserves_columns,
    documents,
    prose,
    with_conflicting_columns,
)


def brute_force_shards(sizes, n_shards):
    """Yield the (shard, slot) assignment for each size, in input order."""
    offset = 0
    total = sum(sizes)
    shard_counts = Counter()
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total)
        yield shard, shard_counts[shard]
        shard_counts[shard] += 1
        offset += size


@pytest.mark.parametrize("n_shards", [1, 8, 300])
def test_shards_are_contiguous_and_balanced_by_size(spark, n_shards):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, rng.randint(1, 200)) for seed in range(100)),
        prose(0, 5_000),
    ]
    data = [(None, "no id"), *enumerate(texts), *[(500, prose(1, 100))] * 60]
    assignments = brute_force_shards(
        [len((text or "").encode()) + 1 for _, text in data], n_shards
    )
    expected = [(*assignment, *row) for assignment, row in zip(assignments, data)]
    docs = with_conflicting_columns(make_df(spark, rng.sample(data, len(data)), SCHEMA))
    sharded = assign_shards(docs, n_shards, stored_size("text"), ["doc_id"])
    assert rows(sharded, "shard", "slot", "doc_id", "text") == expected
    assert_preserves_columns(sharded, docs)


def test_smaller_task_size_adds_partitions_without_changing_shards(spark, monkeypatch):
    docs = documents(spark, [prose(seed, 100) for seed in range(200)])
    expected = rows(assign_shards(docs, 8, stored_size("text"), ["doc_id"]))
    monkeypatch.setattr(scratch, "_TASK_BYTES", 3_000)
    sharded = assign_shards(docs, 8, stored_size("text"), ["doc_id"])
    assert rows(sharded) == expected and "Join" not in physical_plan(sharded)
    assert max(Counter(rows(sharded, spark_partition_id())).values()) <= 20


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    docs = documents(spark, ["text"] * 12)
    write_shards(docs, f"{tmp_path}/shards", n_shards=3)
    assert rows(spark.read.parquet(f"{tmp_path}/shards/shard=1")) == [
        (4 + slot, "text", slot) for slot in range(4)
    ]


def test_input_is_evaluated_once(spark):
    n_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(doc_id):
        n_calls.add(1)
        return doc_id

    docs = documents(spark, ["text"] * 12).withColumn("doc_id", count_calls("doc_id"))
    assert (
        assign_shards(docs, 3, stored_size("text"), ["doc_id"]).count()
        == n_calls.value
        == 12
    )
