"""Assemble baskets from separate streams of receipt headers and line items."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from basketmine.operators.pruning import filter_by_keys
from basketmine.sources.scratch import bounded_tasks, materialize
from basketmine.streaming.base import StreamJob

_MIN_TIME = -(1 << 62)


class BasketAssemblyStream(StreamJob):
    """Build ``(basket_id, store_id, n_lines, items)`` for every receipt with an on-time header.

    Each stream is ordered by ``sent_at``, though one may lag the other. A row is late if it was sent
    more than ``max_delay`` after its receipt's checkout. Spark's built-in watermarks are unsuitable
    because only the header carries that deadline, and late rows must be retained.

    Rows are buffered in the ``open`` table until both streams have passed the receipt's deadline, when
    the receipt is finalized into ``baskets``. A line with no header after ``max_delay`` moves to
    ``unclaimed``, where it can still be matched if the header arrives. Out-of-order rows still count:
    a new line for a finalized receipt is written to ``stragglers`` and merged into its basket on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay // timedelta(microseconds=1)

    def prepare(self, receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
        sent = unix_micros("sent_at").alias("sent")
        deadline = (unix_micros("bought_at") + self._max_delay).alias("deadline")
        lines = receipt_lines.select("receipt_id", "line_no", "sku", sent)
        return lines.unionByName(
            receipts.select("receipt_id", "store_id", deadline, sent),
            allowMissingColumns=True,
        )

    def update(self, batch: DataFrame) -> None:
        batch = self._stored(batch)
        n_open = self.store.read("open").count() if self.store.has("open") else 0
        with bounded_tasks(self.store.spark, batch.count() + n_open):
            self._take_in(batch)

    def _take_in(self, batch: DataFrame) -> None:
        store = self.store
        previous_watermark, watermark = self._advance_clock(batch)
        sent = col("sent")
        due = col("due")
        rows = batch
        if not (out_of_order := batch.filter(sent < previous_watermark)).isEmpty():
            rows, new_lines = self._meet_finished(batch, out_of_order)
            if not new_lines.isEmpty():
                store.append(
                    "stragglers",
                    new_lines.select("receipt_id", "line_no", "sku"),
                    DataFrame.distinct,
                )
        if store.has("open"):
            matched_lines = filter_by_keys(
                store.read("unclaimed"), self._deadlines(rows), "receipt_id"
            )
            rows = store.read("open").unionByName(rows).unionByName(matched_lines)
        status = (
            when(sent > coalesce("deadline", due), "late")
            .when(due.isNull() & (sent < watermark - self._max_delay), "no_header")
            .when(due < watermark, "finished")
            .otherwise("open")
        )
        classified = rows.distinct().join(self._deadlines(rows), "receipt_id", "left")
        classified = materialize(
            classified.select(*batch.columns, status.alias("reason"))
        )
        reason = col("reason")
        store.append("baskets", self._assemble(classified.filter(reason == "finished")))
        store.append("late", classified.filter(reason == "late"))
        unmatched_lines = classified.filter(reason == "no_header").drop("reason")
        store.append(
            "unclaimed", unmatched_lines, lambda lines: lines.orderBy("receipt_id")
        )
        store.replace("open", classified.filter(reason == "open").drop("reason"))

    def result(self) -> DataFrame:
        n_lines = size("line_nos").cast("bigint").alias("n_lines")
        return self._baskets().select(
            col("receipt_id").alias("basket_id"), "store_id", n_lines, "items"
        )

    def set_aside(self) -> DataFrame:
        """Return ``(receipt_id, line_no, sku, store_id, sent_at, reason)`` for rows not in any basket.

        Headers have a null ``line_no``. The reason is ``late``, or ``no_header`` for a line whose receipt
        has no accepted header yet.
        """
        pending = self.store.read("open").unionByName(self.store.read("unclaimed"))
        pending = pending.withColumn("reason", lit("no_header"))
        deadlines = self._baskets().select("receipt_id", col("deadline").alias("due"))
        reason = when(col("due").isNull(), col("reason")).when(
            col("sent") > col("due"), "late"
        )
        return (
            self.store.read("late")
            .unionByName(pending)
            .join(deadlines, "receipt_id", "left")
            .withColumns({"sent_at": timestamp_micros("sent"), "reason": reason})
            .select("receipt_id", "line_no", "sku", "store_id", "sent_at", "reason")
            .dropna(subset="reason")
            .distinct()
        )

    def _baskets(self) -> DataFrame:
        finalized = self.store.read("baskets")
        if self.store.has("stragglers"):
            finalized = self._with_lines(finalized, self.store.read("stragglers"))
        return finalized.unionByName(self._assemble(self.store.read("open")))

    def _meet_finished(
        self, batch: DataFrame, out_of_order: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch minus on-time rows of finalized receipts, and the new lines among the removed rows."""
        finalized = filter_by_keys(
            self.store.read("baskets"), out_of_order, "receipt_id"
        )
        finalized = materialize(
            finalized.select("receipt_id", "line_nos", col("deadline").alias("due"))
        )
        joined = batch.join(finalized, "receipt_id", "left")
        is_on_time = coalesce(col("sent") <= col("due"), lit(False))
        is_new_line = ~array_contains("line_nos", col("line_no"))
        return joined.filter(~is_on_time).select(batch.columns), materialize(
            joined.filter(is_on_time & is_new_line)
        )

    @staticmethod
    def _with_lines(baskets: DataFrame, lines: DataFrame) -> DataFrame:
        additions = lines.groupBy("receipt_id").agg(
            collect_set("line_no").alias("more_line_nos"),
            collect_set("sku").alias("more_items"),
        )
        new_values = {
            name: coalesce(f"more_{name}", array()) for name in ("line_nos", "items")
        }
        merged_cols = {
            name: sort_array(array_union(name, values))
            for name, values in new_values.items()
        }
        return (
            baskets.join(additions, "receipt_id", "left")
            .withColumns(merged_cols)
            .select(baskets.columns)
        )

    def _advance_clock(self, batch: DataFrame) -> tuple[int, int]:
        """Advance the watermark, before which both streams are complete, and return its old and new values."""
        is_header = col("line_no").isNull()
        batch_max = batch.agg(
            *(F.max(when(side, col("sent"))) for side in (is_header, ~is_header))
        ).first()
        previous_max = self.store.properties.get("latest_sent", [_MIN_TIME, _MIN_TIME])
        current_max = [
            old if new is None else max(old, new)
            for old, new in zip(previous_max, batch_max)
        ]
        self.store.properties["latest_sent"] = current_max
        return min(previous_max), min(current_max)

    @staticmethod
    def _deadlines(rows: DataFrame) -> DataFrame:
        on_time_headers = rows.filter(col("sent") <= col("deadline"))
        return on_time_headers.select(
            "receipt_id", col("deadline").alias("due")
        ).distinct()

    @staticmethod
    def _assemble(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("receipt_id")
            .agg(
                F.max("store_id").alias("store_id"),
                collect_set("line_no").alias("line_nos"),
                sort_array(collect_set("sku")).alias("items"),
                F.max("deadline").alias("deadline"),
            )
            .dropna(subset="deadline")
        )
