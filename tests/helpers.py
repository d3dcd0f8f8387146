"""Test data builders, brute-force reference implementations and DuckDB comparison helpers."""

import math
import random
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EIGHT_BASKETS = ["abc", "ab", "ac", "bc", "abcd", "abc", "de", ""]

# The last two items would sort in the opposite order in UTF-16.
ITEMS = [
    "bag",
    "a",
    "B",
    "10",
    "9",
    "x y",
    'q"',
    "é",
    "c",
    "d",
    "e",
    "f",
    "～",
    "\U0001f600",
]


def make_arrow_table(data, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )


def make_df(spark, data, schema):
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def make_basket_df(spark, baskets, item_type="string"):
    data = [(basket_id, sorted(set(items))) for basket_id, items in enumerate(baskets)]
    return make_df(spark, data, f"basket_id bigint, items array<{item_type}>")


def make_candidate_df(spark, itemsets):
    return make_df(
        spark, [(sorted(itemset),) for itemset in itemsets], "itemset array<string>"
    )


def random_baskets(seed, n_baskets=80):
    """Generate skewed baskets with an injected itemset, empty and duplicate baskets, and one containing every item."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(ITEMS) + 1)]
    baskets = [
        set(rng.choices(ITEMS, weights, k=rng.randint(0, 6)))
        for _ in range(n_baskets - 1)
    ]
    for basket in rng.sample(baskets, n_baskets // 8):
        basket.update("cdef")
    return [*baskets, set(ITEMS)]


def subset_counts(baskets, max_len=None):
    """Count the non-empty subsets of every basket, optionally limited to ``max_len`` items."""
    return Counter(
        subset
        for basket in baskets
        for size in range(1, (max_len or len(basket)) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )


def brute_force_itemsets(baskets, min_count, max_len=None):
    return {
        itemset: freq
        for itemset, freq in subset_counts(baskets, max_len).items()
        if freq >= min_count
    }


def brute_force_pairs(baskets, min_count=1):
    return {
        itemset: freq
        for itemset, freq in brute_force_itemsets(baskets, min_count, 2).items()
        if len(itemset) == 2
    }


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with arrays as tuples and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_dict(df, *columns):
    """Collect the last column into a dict keyed by the other columns, which must form a unique key."""
    records = rows(df, *columns)
    by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in records}
    assert len(by_key) == len(records), "a key occurs twice"
    return by_key


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        relation = connection.sql(sql)
        return relation.columns, _sort_rows(relation.fetchall())


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = rows(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(data):
    def sort_key(row):
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted((tuple(map(_normalize_value, row)) for row in data), key=sort_key)


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the ids of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def measured_stages(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc, stages = spark.sparkContext, []
    with counted_jobs(spark) as job_ids:
        yield stages
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so they may be missing.
    stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages += [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
    ]
