"""Exact item vocabulary for models that store parameters per item."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from basketmine.sources.scratch import materialize

# These models are broadcast to every executor. Their size scales with the catalogue, not the number of baskets.
MAX_MODEL_PARAMETERS = 1 << 26


def collect_distinct_items(baskets: DataFrame, params_per_item: int) -> pa.Array:
    """Collect the sorted distinct items. Raise, rather than drop or merge any, if the model is too big to broadcast."""
    items = materialize(baskets.select(explode("items").alias("item")).distinct())
    if (n_items := items.count()) * params_per_item > MAX_MODEL_PARAMETERS:
        raise ValueError(
            f"{n_items} items are too many for this model; roll them up to categories first"
        )
    return items.toArrow()["item"].combine_chunks().sort()
