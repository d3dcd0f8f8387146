"""Finding frequent itemsets, exactly or from a sample."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from basketmine.functions.itemsets import format_itemset
from basketmine.operators.baskets import (
    count_items,
    get_basket_stats,
    split_by_length,
    materialize_baskets,
)
from basketmine.operators.counting import filter_support
from basketmine.operators.depth_first import expand_families, mine_frequent_families
from basketmine.operators.levelwise import levelwise_itemsets
from basketmine.operators.ranking import number_rows
from basketmine.operators.two_pass import (
    FirstPassResult,
    min_chunk_count,
    run_first_pass,
    run_second_pass,
)
from basketmine.sources.scratch import materialize
from basketmine.threshold import Threshold

METHODS = ("auto", "son", "depthfirst", "levelwise", "fpgrowth")


def frequent_itemsets(
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
    method: str = "auto",
    n_chunks: int | None = None,
) -> DataFrame:
    """``(itemset, freq, n_baskets, support)`` for every frequent set of up to ``max_len`` items.

    All methods give the same rows. ``son`` takes two passes, over ``n_chunks`` chunks if given;
    ``depthfirst`` projects the baskets on prefixes until those fit in tasks; ``levelwise`` takes a pass
    per set size; ``fpgrowth`` is MLlib's, whose trees must fit in memory.

    ``auto`` takes two passes. Items that would flood a chunk with sets are left out there, and just the
    sets that hold them are mined depth first. So are all sets, if the threshold is too low to share out.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    if max_len is not None and max_len < 1:
        raise ValueError(f"max_len must be at least 1, got {max_len}")
    baskets = materialize_baskets(baskets)
    if method == "fpgrowth":
        return _mine_fp_growth(baskets, threshold, max_len)
    if method == "son" and n_chunks is None and min_chunk_count(baskets) > 1:
        n_chunks = min_chunk_count(baskets)
    if method == "levelwise":
        return levelwise_itemsets(baskets, threshold, max_len)
    if method == "depthfirst":
        return _mine_depth_first(baskets, threshold, max_len)
    found = run_first_pass(baskets, threshold, max_len, n_chunks)
    if method == "son" and (found is None or found.deferred is not None):
        raise ValueError(
            "the chunks would propose more sets than a task can hold; mine depth first or level by level"
        )
    if found is None:
        return _mine_without_chunks(baskets, threshold, max_len)
    return run_second_pass(
        baskets, _add_deferred_itemsets(baskets, found, threshold, max_len), threshold
    )


def find_candidates(
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int | None = None,
    n_chunks: int | None = None,
) -> DataFrame:
    """First pass, for any input: candidates that include every frequent set.

    They come from chunks where that works. Otherwise they are the frequent sets themselves.
    """
    baskets = materialize_baskets(baskets)
    if (found := run_first_pass(baskets, threshold, max_len, n_chunks)) is None:
        return _mine_without_chunks(baskets, threshold, max_len).select("itemset")
    return _add_deferred_itemsets(baskets, found, threshold, max_len).select("itemset")


def find_frequent_items(baskets: DataFrame, threshold: Threshold) -> DataFrame:
    """``(item, freq, n_baskets, support)`` for every frequent single item."""
    baskets = materialize_baskets(baskets)
    return filter_support(
        count_items(baskets), get_basket_stats(baskets).n_baskets, threshold
    )


def find_top_itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """``(itemset, freq, set_rank)``: the ``k`` commonest sets of two or more items.

    Ties go to the smaller set, then to the first when written out. The ``k``-th best pair sets a
    threshold for longer sets, which rises as the size limit doubles. A longer set has to beat that
    count, so many equal baskets cannot flood the search with tied subsets.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    baskets = materialize_baskets(baskets)
    size = F.size("itemset")
    order = [desc("freq"), size, format_itemset("itemset")]

    def mine(min_count: int, longer_than: int) -> DataFrame:
        found = frequent_itemsets(
            baskets, Threshold(min_count=min_count), 2 * longer_than
        )
        return found.filter(size > longer_than).select("itemset", "freq")

    def keep_best(found: DataFrame) -> tuple[DataFrame, int, int, int]:
        best = materialize(found.orderBy(*order).limit(k))
        return best, *best.agg(count("*"), F.min("freq"), F.max(size)).first()

    common_items = count_items(baskets).orderBy(desc("freq")).limit(k)
    min_count = common_items.agg(F.min("freq")).first()[0] or 1
    best, n_best, lowest, longest = keep_best(mine(min_count, 1))
    while n_best < k and min_count > 1:
        min_count = max(1, min_count // 4)
        best, n_best, lowest, longest = keep_best(mine(min_count, 1))

    # Subsets rank before their supersets, so the search ends when no set is as long as the limit.
    max_len = 2
    while longest == max_len:
        longer = mine(lowest + 1 if n_best == k else 1, max_len)
        best, n_best, lowest, longest = keep_best(best.unionByName(longer))
        max_len *= 2
    return number_rows(best, order, "set_rank")


def sample_baskets(
    rows: DataFrame, basket_col: str, n_wanted: int, seed: int = 0
) -> DataFrame:
    """All rows of about ``n_wanted`` baskets, or of every basket if there are no more than that.

    The choice is a hash of the basket id and the seed, so it ignores row order and can be made on
    (basket, item) rows before they are grouped.
    """
    n_baskets = rows.agg(count_distinct(basket_col)).first()[0]
    if n_baskets <= n_wanted:
        return rows
    return rows.filter(pmod(xxhash64(lit(seed), basket_col), lit(n_baskets)) < n_wanted)


def _mine_depth_first(
    baskets: DataFrame,
    threshold: Threshold,
    max_len: int | None,
    containing: DataFrame | None = None,
) -> DataFrame:
    n_baskets = get_basket_stats(baskets).n_baskets
    families = mine_frequent_families(
        baskets, threshold.count_for(n_baskets), max_len, containing=containing
    )
    return filter_support(expand_families(families, max_len), n_baskets, threshold)


def _mine_without_chunks(
    baskets: DataFrame, threshold: Threshold, max_len: int | None
) -> DataFrame:
    # The projections of a basket are quadratic in its length, whereas pairs can set very long ones aside.
    _, long = split_by_length(baskets)
    return (_mine_depth_first if long is None else levelwise_itemsets)(
        baskets, threshold, max_len
    )


def _add_deferred_itemsets(
    baskets: DataFrame,
    found: FirstPassResult,
    threshold: Threshold,
    max_len: int | None,
) -> DataFrame:
    """The bounds of a first pass, with exact ones for the frequent sets that hold an item which it deferred."""
    if found.deferred is None:
        return found.bounds
    exact = _mine_depth_first(baskets, threshold, max_len, found.deferred)
    exact = materialize(exact.select("itemset", "freq", col("freq").alias("max_freq")))
    return found.bounds.join(exact, "itemset", "left_anti").union(exact)


def _mine_fp_growth(
    baskets: DataFrame, threshold: Threshold, max_len: int | None
) -> DataFrame:
    n_baskets = get_basket_stats(baskets).n_baskets
    # MLlib takes the ceiling of a floating-point product; half a basket less lands on the count.
    min_support = min(1.0, (threshold.count_for(n_baskets) - 0.5) / max(1, n_baskets))
    found = FPGrowth(itemsCol="items", minSupport=min_support).fit(baskets).freqItemsets
    if max_len is not None:
        found = found.filter(F.size("items") <= max_len)
    return filter_support(
        found.select(sort_array("items").alias("itemset"), "freq"), n_baskets, threshold
    )
