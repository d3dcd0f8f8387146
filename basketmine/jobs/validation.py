"""Validate receipt lines for mining and quarantine the invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from basketmine.operators.validation import (
    get_accepted_lines,
    classify_lines,
    get_rejected_lines,
)
from basketmine.sources.results import open_results
from basketmine.sources.scratch import bounded_tasks, materialize, release
from basketmine.sources.tables import SCHEMAS, require_schema


def validate_lines(
    lines: DataFrame,
    receipts: DataFrame,
    products: DataFrame,
    output: str,
    overwrite: bool = False,
) -> DataFrame:
    """Write each input row to either ``ok`` or ``quarantine``, and return counts per verdict.

    The summary has the columns ``verdict``, ``n_rows`` and ``n_receipts``.
    """
    require_schema(lines, SCHEMAS["receipt_lines"])
    require_schema(receipts, "receipt_id bigint")
    require_schema(products, "sku string")
    store = open_results(lines.sparkSession, output, overwrite)
    with bounded_tasks(lines.sparkSession, lines.count()):
        classified_lines = materialize(classify_lines(lines, receipts, products))
        with store.change():
            accepted_lines = store.replace("ok", get_accepted_lines(classified_lines))
            rejected_lines = store.replace(
                "quarantine", get_rejected_lines(classified_lines)
            )
        release(classified_lines)
        return materialize(
            rejected_lines.unionByName(accepted_lines.withColumn("verdict", lit("ok")))
            .groupBy("verdict")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("receipt_id").alias("n_receipts"),
            )
        )
