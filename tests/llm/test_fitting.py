"""Test bounded sampling and array aggregation on synthetic rows."""

import numpy as np
from pyspark.sql.functions import least, lit

from basketmine.llm.fitting import sample_per_class, sum_arrays
from tests.helpers import rows


def test_duplicate_rows_do_not_reduce_class_sample_size(spark):
    duplicates = spark.range(20_000).select(lit("copied"), least("id", lit(30)))
    df = duplicates.union(spark.range(20_000).select(lit("varied"), "id")).toDF(
        "label", "key"
    )
    sample = sample_per_class(df, "label", "key", limit=20)
    assert rows(sample.groupBy("label").count()) == [("copied", 20), ("varied", 20)]
    assert rows(sample) == rows(
        sample_per_class(df.distinct().repartition(3), "label", "key", limit=20)
    )


def test_sum_arrays_does_not_split_groups_larger_than_a_batch(spark):
    df = spark.range(30_000, numPartitions=1).selectExpr("id div 12000 AS run")
    size_counts = sum_arrays(
        df,
        lambda group: [np.bincount([len(group)], minlength=30_001)],
        30_001,
        by="run",
    )
    assert {size: size_counts[size] for size in np.flatnonzero(size_counts)} == {
        6_000: 1,
        12_000: 2,
    }
