"""Base classes for streaming jobs: checkpointing, table storage and exactly-once micro-batch updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from basketmine.functions.itemsets import as_itemset
from basketmine.sources.scratch import materialize, scratch_scope
from basketmine.sources.store import TableStore

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder`` and resumes from them on restart.

    The batch ID is committed in the same transaction as the batch's writes. This makes updates
    idempotent: a batch replayed after a failure is detected, so nothing is lost or double-counted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, f"{folder}/tables")
        self._checkpoint = f"{folder}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the ``foreachBatch`` sink."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the tables. Called inside an open transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all input so far. Requires at least one processed batch."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

        ``state_partitions`` is fixed at the first start. Each state partition costs one write per batch,
        so about one per core is a better choice than the session's shuffle partition count.
        """
        writer = self.prepare(*streams).writeStream.foreachBatch(self._apply_once)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        conf = self.store.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, state_partitions or original_partitions)
        try:
            return writer.option("checkpointLocation", self._checkpoint).start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(*streams, state_partitions=state_partitions).awaitTermination()

    def _stored(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch in the job's session, since the streaming session cannot use AQE to handle skew."""
        return materialize(batch, self.store.spark)

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.properties.get("batch_id", -1):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.store.spark), self.store.change():
            self.update(batch)
            self.store.properties["batch_id"] = batch_id


class CartStreamJob(StreamJob):
    """A streaming job that deduplicates carts and converts them to baskets with ``ordered_at`` and ``sent_at``.

    A cart may arrive or be resent arbitrarily late, so all IDs stay in Spark's state store.
    """

    def prepare(self, carts: DataFrame) -> DataFrame:
        carts = carts.filter(col("skus").isNotNull()).select(
            "cart_id", "skus", "ordered_at", "sent_at"
        )
        carts = carts.dropDuplicates(["cart_id"]).withColumn("skus", as_itemset("skus"))
        return carts.toDF("basket_id", "items", "ordered_at", "sent_at")
