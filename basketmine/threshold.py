"""Minimum support threshold for frequent itemsets."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from basketmine.functions.exact import Ratio, as_fraction, ceil_div, product


@dataclass(frozen=True)
class Threshold:
    """A support threshold, given as exactly one of ``min_support`` (relative) or ``min_count`` (absolute).

    ``min_support`` is treated as an exact decimal, so 0.07 of 100 baskets is 7, even though
    ``0.07 * 100`` exceeds 7 in floating point. ``floor`` is a lower bound on the resulting count.
    """

    min_support: Ratio | None = None
    min_count: int | None = None
    floor: int = 1

    def __post_init__(self) -> None:
        if (self.min_support is None) == (self.min_count is None):
            raise ValueError("give exactly one of min_support and min_count")
        if self.min_support is not None and not 0 < as_fraction(self.min_support) <= 1:
            raise ValueError(f"min_support must be in (0, 1], got {self.min_support}")
        if self.min_count is not None and (self.min_count < 1 or self.min_count % 1):
            raise ValueError(
                f"min_count must be a whole number from 1, got {self.min_count}"
            )
        if self.floor < 1:
            raise ValueError(f"floor must be at least 1, got {self.floor}")

    def count_for(self, n_baskets: int) -> int:
        """Return the minimum count for an itemset to be frequent in ``n_baskets`` baskets."""
        if self.min_count is not None:
            return max(self.floor, int(self.min_count))
        return max(self.floor, math.ceil(as_fraction(self.min_support) * n_baskets))

    def count_column(self, n_baskets: Column | str) -> Column:
        """Return ``count_for`` as a column expression, for groups with different basket counts."""
        if self.min_count is not None:
            return lit(self.count_for(0)).cast("bigint")
        support = as_fraction(self.min_support)
        min_count = ceil_div(product(n_baskets, support.numerator), support.denominator)
        return greatest(min_count, lit(self.floor))
