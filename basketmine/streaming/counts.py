"""Running counts of tokens and candidate itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from basketmine.functions import utc
from basketmine.operators.containment import match_candidates
from basketmine.operators.tokens import explode_tokens
from basketmine.sources.scratch import materialize
from basketmine.streaming.base import CartStreamJob, StreamJob


class WordCountStream(StreamJob):
    """Maintain ``(token, freq, last_landed_at)`` from a stream of ``line_text`` and ``landed_at``."""

    def update(self, batch: DataFrame) -> None:
        tokens = explode_tokens(
            batch.select("line_text", col("landed_at").alias("last_landed_at")),
            "line_text",
        )
        self.store.append(
            "counts", self._combine(tokens.withColumn("freq", lit(1))), self._combine
        )

    def result(self) -> DataFrame:
        return self._combine(self.store.read("counts"))

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("token").agg(
            F.sum("freq").alias("freq"), F.max("last_landed_at").alias("last_landed_at")
        )


class CandidateCountStream(CartStreamJob):
    """Maintain ``(order_day, itemset, freq)`` for fixed candidates. Late carts count toward their UTC order date."""

    def __init__(self, spark: SparkSession, folder: str, candidates: DataFrame):
        super().__init__(spark, folder)
        self._candidates = materialize(candidates)

    def update(self, batch: DataFrame) -> None:
        baskets = self._stored(
            batch.select(
                "basket_id", "items", utc.date("ordered_at").alias("order_day")
            )
        )
        matches = match_candidates(baskets, self._candidates)
        self.store.append(
            "counts", self._combine(matches.withColumn("freq", lit(1))), self._combine
        )

    def result(self) -> DataFrame:
        return self._combine(self.store.read("counts"))

    @staticmethod
    def _combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("order_day", "itemset").agg(F.sum("freq").alias("freq"))
