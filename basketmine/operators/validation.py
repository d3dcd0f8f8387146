"""Validation of receipt lines before mining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from basketmine.sources.scratch import broadcast_if_small, task_count

_COPIES_PER_TASK = 10_000


def classify_lines(
    lines: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each distinct line with its number of ``copies`` and the first matching ``verdict``.

    The verdicts are ``null_sku``, ``unknown_sku`` (no exact match in the product catalogue),
    ``no_header`` (its receipt is missing) and ``ok``. Missing receipts are found with an anti join on the IDs
    alone, so the lines are shuffled only once unless there are too many orphan IDs to broadcast.
    """
    known_skus = broadcast_if_small(products).select("sku", lit(True).alias("is_known"))
    orphan_ids = (
        lines.select("receipt_id")
        .distinct()
        .join(receipts.select("receipt_id"), "receipt_id", "left_anti")
    )
    orphan_ids = broadcast_if_small(orphan_ids).withColumn("is_orphan", lit(True))
    verdict = (
        when(col("sku").isNull(), "null_sku")
        .when(col("is_known").isNull(), "unknown_sku")
        .when(col("is_orphan") | col("receipt_id").isNull(), "no_header")
        .otherwise("ok")
    )
    return (
        lines.groupBy(lines.columns)
        .agg(count("*").alias("copies"))
        .join(known_skus, "sku", "left")
        .join(orphan_ids, "receipt_id", "left")
        .select(*lines.columns, "copies", verdict.alias("verdict"))
    )


def get_accepted_lines(classified: DataFrame) -> DataFrame:
    """Return the valid lines, deduplicated."""
    return classified.filter(col("verdict") == "ok").drop("copies", "verdict")


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return invalid and duplicate rows with their verdict, which is ``repeat`` for every copy after the first.

    Heavily duplicated lines are expanded in batches across multiple tasks to avoid skew.
    """
    n_duplicates = col("copies") - 1
    batch_size = least(lit(_COPIES_PER_TASK), n_duplicates - col("done"))
    duplicates = (
        classified.filter(n_duplicates > 0)
        .withColumn(
            "done", explode(sequence(lit(0), n_duplicates - 1, lit(_COPIES_PER_TASK)))
        )
        .repartition(task_count(classified.sparkSession))
        .withColumn(
            "verdict", explode(array_repeat(lit("repeat"), batch_size.cast("int")))
        )
        .drop("done")
    )
    return (
        classified.filter(col("verdict") != "ok").unionByName(duplicates).drop("copies")
    )
