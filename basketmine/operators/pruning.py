"""Lookup of a small set of keys in a large stored table without a full scan."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from basketmine.sources.scratch import broadcast_if_small

_MAX_RANGES = 32


def filter_by_keys(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Return the rows of ``df`` whose integer ``key_col`` value appears in ``keys``.

    The keys are summarized as a few range predicates that are pushed down to the Parquet scan. If the table is
    clustered by that column, only the files and pages that overlap those ranges are read.
    """
    keys = broadcast_if_small(keys.select(key_col).dropna().distinct())
    min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return df.limit(0)
    range_id = call_function(
        "div", col(key_col), lit((max_key - min_key) // _MAX_RANGES + 1)
    )
    ranges = keys.groupBy(range_id).agg(F.min(key_col), F.max(key_col)).collect()
    in_any_range = reduce(
        or_, (col(key_col).between(start, end) for _, start, end in ranges)
    )
    return df.filter(in_any_range).join(keys, key_col, "left_semi")
