"""Streaming jobs that maintain association rules and use them to recommend items for carts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from basketmine.functions.exact import Ratio, validate_ratio
from basketmine.jobs.incremental import ItemsetTable
from basketmine.operators.recommend import select_best_rule
from basketmine.operators.rules import derive_rules
from basketmine.streaming.base import CartStreamJob

log = logging.getLogger(__name__)

# Rules are written only while the antecedent/consequent split count is within this limit plus a per-cart allowance.
MAX_SPLITS = 10_000_000
_SPLITS_PER_CART = 100


class RuleStream(CartStreamJob):
    """Publish the exact association rules for all carts so far to the ``rules`` table after each batch.

    With very few carts, a single large cart can generate billions of rules. In that case the table is dropped, the
    ``rules_pending`` store property is set, and ``result`` derives the rules on demand. Publishing resumes
    once more carts have raised the threshold. ``floor`` and ``max_len`` are passed to ``ItemsetTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_support: Ratio,
        min_confidence: Ratio,
        floor: int = 1,
        max_len: int | None = None,
    ):
        super().__init__(spark, folder)
        validate_ratio("min_confidence", min_confidence)
        self._itemsets = ItemsetTable(
            self.store, min_support, floor, max_len, condense=True
        )
        self._min_confidence = min_confidence

    def update(self, batch: DataFrame) -> None:
        self._itemsets.add(self._stored(batch))
        n_splits = self._itemsets.n_splits()
        n_carts = self._itemsets.n_baskets
        self.store.properties["rules_pending"] = (
            n_splits > MAX_SPLITS + _SPLITS_PER_CART * n_carts
        )
        self.store.drop("rules")
        if self.store.properties["rules_pending"]:
            log.warning(
                "The %d carts so far allow %.3g rules, which are not written out yet",
                n_carts,
                n_splits,
            )
        else:
            self.store.replace("rules", self.result())

    def result(self) -> DataFrame:
        if self.store.has("rules"):
            return self.store.read("rules")
        return derive_rules(self._itemsets.read(), self._min_confidence)


class OfferStream(CartStreamJob):
    """Emit each cart's best rule as ``(basket_id, antecedent, item, confidence)``, with nulls if none matches."""

    def publish(self, rules: DataFrame) -> None:
        """Store the rules to apply to subsequent carts. Each rule must have a single-item consequent."""
        with self.store.change():
            self.store.replace("rules", rules)

    def prepare(self, carts: DataFrame) -> DataFrame:
        if not self.store.has("rules"):
            raise RuntimeError("publish rules before starting the stream")
        return super().prepare(carts.withColumn("skus", coalesce("skus", array())))

    def update(self, batch: DataFrame) -> None:
        baskets = self._stored(batch)
        offers = select_best_rule(baskets, self.store.read("rules"))
        self.store.append(
            "offers", baskets.select("basket_id").join(offers, "basket_id", "left")
        )

    def result(self) -> DataFrame:
        return self.store.read("offers")
