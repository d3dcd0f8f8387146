"""Column expressions for itemsets, represented as sorted arrays without nulls or duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_get,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)


def as_itemset(items: Column | str) -> Column:
    """Drop nulls, deduplicate and sort an array so that equal sets compare equal. A null array stays null."""
    return sort_array(array_except(items, array(lit(None))))


def format_itemset(itemset: Column | str, sep: str = ",") -> Column:
    """Join the sorted items into a string. For display only, since an item may contain ``sep``."""
    return array_join(sort_array(itemset).cast("array<string>"), sep)


def contains_all(items: Column | str, itemset: Column | str) -> Column:
    """Check whether ``items`` contains every item in ``itemset``."""
    return F.size(array_intersect(items, itemset)) == F.size(itemset)


def leave_one_out_subsets(itemset: Column | str) -> Column:
    """Return all subsets formed by removing exactly one item."""
    return transform(itemset, lambda item: array_remove(itemset, item))


def proper_subset_masks(itemset: Column | str) -> Column:
    """Return a bitmask for each non-empty proper subset, or null for a singleton, which has none."""
    size = F.size(itemset)
    return when(size > 1, sequence(lit(1), F.pow(2, size).cast("bigint") - 2))


def subset_by_mask(itemset: Column | str, mask: Column | str) -> Column:
    """Select the items whose corresponding bit is set in ``mask``."""
    return F.filter(itemset, lambda _, position: bit_get(mask, position) == 1)
