"""Assortment optimization: select a limited set of items that completely fills as many baskets as possible."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_min,
    col,
    collect_list,
    desc,
    get,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from basketmine.operators.baskets import count_items, keep_items, materialize_baskets
from basketmine.sources.scratch import materialize, release
from basketmine.sources.tables import from_rows

log = logging.getLogger(__name__)

# Maximum number of swap candidates collected to the driver per pass, each with a count per selected item.
_CANDIDATES_PER_PASS = 200


def choose_assortment(
    baskets: DataFrame, n_items: int, min_gain: int = 2, min_gain_share: float = 0.001
) -> DataFrame:
    """Select ``n_items`` items, or all if there are fewer, and return ``(item, freq, n_filled, total_filled)``.

    A non-empty basket is filled if all its items are selected. The local search starts from the best
    sellers and applies multiple swaps per pass. It stops when no single swap gains more than both
    ``min_gain`` baskets and ``min_gain_share`` of the currently filled baskets.
    """
    baskets = materialize_baskets(baskets)
    item_counts = materialize(count_items(baskets))
    item_type = baskets.schema["items"].dataType.elementType.simpleString()
    selected_items = [
        row.item for row in item_counts.orderBy(desc("freq"), "item").take(n_items)
    ]
    while True:
        assortment = materialize(
            from_rows(
                baskets.sparkSession,
                [(item,) for item in selected_items],
                item=item_type,
            )
        )
        projected = keep_items(
            baskets.select("items", col("items").alias("wanted")), assortment
        )
        eligible_baskets = projected.filter(
            (size("wanted") > 0) & (size("wanted") - size("items") <= 1)
        )
        # Append a null sentinel to every basket to count baskets and items in the same pass.
        eligible_baskets = eligible_baskets.select(
            get(array_except("wanted", "items"), 0), array_append("items", None)
        )
        counts_by_missing = materialize(
            count_items(eligible_baskets.toDF("missing", "items"), ["missing"])
        )
        filled_counts = counts_by_missing.filter(col("missing").isNull()).select(
            "item", col("freq").alias("n_filled")
        )
        n_filled = Counter(dict(filled_counts.collect()))
        removal_losses = {item: n_filled[item] for item in selected_items}
        candidates = _find_swap_candidates(
            counts_by_missing.dropna(subset="missing"), removal_losses, item_type
        )
        log.info("The assortment fills %d baskets", n_filled[None])
        if not candidates or candidates[0].net_gain <= max(
            min_gain, min_gain_share * n_filled[None]
        ):
            assortment_stats = (
                item_counts.join(assortment, "item")
                .join(filled_counts, "item", "left")
                .fillna({"n_filled": 0})
            )
            return assortment_stats.withColumn(
                "total_filled", lit(n_filled[None]).cast("bigint")
            )
        selected_items = _apply_swaps(removal_losses, candidates)
        release(assortment, counts_by_missing)


def _find_swap_candidates(
    counts_by_missing: DataFrame, removal_losses: dict, item_type: str
) -> list[Row]:
    """Return the top unselected items by net gain of their best swap, with the selected items their baskets require."""
    is_total = col("item").isNull()
    freq = col("freq")
    required_counts = map_from_entries(
        collect_list(when(~is_total, struct("item", freq)))
    )
    removals = from_rows(
        counts_by_missing.sparkSession,
        list(removal_losses.items()),
        item=item_type,
        loss="bigint",
    )
    swap_costs = transform(
        "leavers", lambda removal: removal.loss + zeroifnull(col("needs")[removal.item])
    )
    return (
        counts_by_missing.groupBy("missing")
        .agg(F.max(freq).alias("gain"), required_counts.alias("needs"))
        .withColumn(
            "leavers", removals.agg(collect_list(struct("item", "loss"))).scalar()
        )
        .select(
            "missing",
            "gain",
            "needs",
            (col("gain") - array_min(swap_costs)).alias("net_gain"),
        )
        .orderBy(desc("net_gain"), "missing")
        .take(_CANDIDATES_PER_PASS)
    )


def _apply_swaps(removal_losses: dict, candidates: list[Row]) -> list:
    """Apply each swap that guarantees a net gain given the earlier swaps, and return the new selection."""
    retained_losses, added_items = dict(removal_losses), []
    for candidate in candidates:
        required_counts = Counter(candidate.needs)
        gain = candidate.gain - sum(
            count
            for item, count in required_counts.items()
            if item not in retained_losses
        )
        swap_costs = {
            item: loss + required_counts[item] for item, loss in retained_losses.items()
        }
        if swap_costs and gain > swap_costs.pop(min(swap_costs, key=swap_costs.get)):
            retained_losses = swap_costs
            added_items.append(candidate.missing)
    return [*retained_losses, *added_items]
