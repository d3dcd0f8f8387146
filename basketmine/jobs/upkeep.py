"""Incremental updates to stored word counts, carts and rules.

Updates are atomic and idempotent: each runs in one ``TableStore`` transaction, so an interrupted
update leaves the table unchanged, and replaying the same input has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from basketmine.functions import utc
from basketmine.operators.baskets import lists_to_baskets
from basketmine.operators.changes import (
    amend_baskets,
    compare_rules,
    get_latest_amendments,
    to_amendments,
)
from basketmine.operators.tokens import explode_tokens
from basketmine.sources.scratch import materialize
from basketmine.sources.store import TableStore


class WordCountTable:
    """Cumulative token counts across all ingested text deliveries."""

    def __init__(self, store: TableStore):
        self._store = store

    def merge(self, delivery: str, lines: DataFrame) -> bool:
        """Add the ``(line_text, landed_at)`` rows of a named delivery, skipping it if already ingested.

        Only that delivery is read. Returns whether the table changed.
        """
        if delivery in self._store.properties.get("deliveries", []):
            return False
        month = utc.month_start("landed_at")
        lines_with_month = lines.select(
            "line_text", month.alias("first_month"), month.alias("last_month")
        )
        counts = self._combine(
            explode_tokens(lines_with_month, "line_text").withColumn("freq", lit(1))
        )
        with self._store.change() as store:
            store.append("counts", counts, self._combine)
            store.properties.setdefault("deliveries", []).append(delivery)
        return True

    def read(self) -> DataFrame:
        """Return the aggregated counts as ``(token, freq, first_month, last_month)``."""
        if not self._store.has("counts"):
            return self._store.spark.createDataFrame(
                [], "token string, freq bigint, first_month date, last_month date"
            )
        return self._combine(self._store.read("counts"))

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("token").agg(
            F.sum("freq").alias("freq"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )


class CartTable:
    """A merge-on-read table of carts, stored as baskets, with their amendments and cancellations.

    Amendments go in a separate, much smaller table, so merging changes never rewrites the base carts.
    """

    def __init__(self, store: TableStore):
        self._store = store

    def load(self, carts: DataFrame) -> None:
        """Store the initial snapshot of the carts."""
        with self._store.change() as store:
            store.replace("carts", lists_to_baskets(carts, "cart_id", "skus"))

    def merge(self, cart_changes: DataFrame) -> None:
        """Apply cart upserts and cancellations, keeping the latest change per cart regardless of arrival order."""
        amendments = to_amendments(cart_changes)
        if self._store.has("amendments"):
            amendments = amendments.unionByName(self._store.read("amendments"))
        with self._store.change() as store:
            store.replace("amendments", get_latest_amendments(amendments))

    def read(self) -> DataFrame:
        """Return the current state of the carts as ``(basket_id, items, change_id)``."""
        carts = self._store.read("carts")
        if not self._store.has("amendments"):
            return carts.withColumn("change_id", lit(None).cast("bigint"))
        return amend_baskets(carts, self._store.read("amendments"))


def refresh_rules(store: TableStore, rules: DataFrame) -> DataFrame:
    """Sync the stored ``rules`` with the given ones, and return the ``compare_rules`` diff."""
    rules = materialize(rules.select("antecedent", "consequent", "freq", "confidence"))
    is_initial_load = not store.has("rules")
    diff = materialize(
        compare_rules(rules.limit(0) if is_initial_load else store.read("rules"), rules)
    )
    if is_initial_load or not diff.filter(col("outcome") != "same").isEmpty():
        with store.change():
            store.replace("rules", rules)
    return diff
