"""Sample documents to match target source weights, including documents that belong to multiple sources.

Documents are grouped into pools by their set of sources. A min-cost flow determines how many words each pool
allocates to each source (see ``flow``). Each pool's documents are then ordered by a seeded sort key (``draw``) and
repeated across epochs, and each source is assigned the next contiguous range. Only sizes and sort keys are sorted
to find the range boundaries; each document compares its own key with the boundaries, which avoids shuffling it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from basketmine.functions.exact import Ratio, as_fraction
from basketmine.llm.columns import or_empty
from basketmine.llm.flow import Pool, solve_min_cost_flow, allocate_fair_quotas
from basketmine.operators.ranking import top_k_per_group
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import materialize
from basketmine.sources.tables import from_rows

MAX_POOLS = 100_000

# Number of documents after a pool's last boundary that are considered for filling its remaining quota.
_N_FILL_CANDIDATES = 256


class Mixture(NamedTuple):
    """The result of ``mix_sources``.

    ``docs`` contains every input row with its ``size`` and ``uses``, which lists the source of each sampled
    copy. ``sources`` has ``(source, source_size, target)``; a document counts towards the size of all its sources.
    """

    docs: DataFrame
    sources: DataFrame

    def copies(self) -> DataFrame:
        """Return one row per sampled copy of a document, with its zero-based ``epoch`` and its ``mixed_source``."""
        added_columns = ["epoch", "mixed_source"]
        return (
            self.docs.drop(*added_columns)
            .select("*", posexplode("uses").alias(*added_columns))
            .drop("uses")
        )


def n_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def mix_sources(
    docs: DataFrame,
    sources: Column | str,
    weights: Mapping[str | None, Ratio],
    share: Ratio = 1,
    max_repeats: int = 3,
    size: Column | None = None,
    seed: int = 0,
    key: Sequence[str] = ("doc_id", "text"),
) -> Mixture:
    """Sample whole documents, each at most ``max_repeats`` times, to approximate the source weights.

    ``sources`` is an array of names, and ``size`` defaults to the word count of ``text``. The targets sum to
    ``share`` of the total size. A source's shortfall is redistributed to the others by weight. A pool deviates from
    its quota by at most half a document, typically a few words; a boundary between two of its sources is off by
    less than one document. Sampling is determined by ``seed`` and ``key`` and is independent of row order.

    Null is a valid source name, but a null or empty array means no source. Sources without a weight and documents
    of null or zero size are not sampled. Duplicate rows are separate documents, empty input gives empty results,
    and existing ``size`` or ``uses`` columns are replaced. More than ``MAX_POOLS`` pools raises ``ValueError``.
    """
    weights = {source: as_fraction(weight) for source, weight in weights.items()}
    if min([as_fraction(share), *weights.values()]) < 0 or max_repeats < 1:
        raise ValueError(
            "weights and share must not be negative, and max_repeats must be at least 1"
        )
    pool = sort_array(array_distinct(coalesce(sources, array()).cast("array<string>")))
    size = greatest((n_words("text") if size is None else size).cast("bigint"), lit(0))
    # Duplicate rows share a hash. Row IDs let a boundary separate them, and are materialized to be stable on retry.
    sort_key = struct(
        xxhash64(lit(seed), *key).alias("hash"),
        monotonically_increasing_id().alias("number"),
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        pool.alias("pool"),
        size.alias("size"),
        sort_key.alias("draw"),
    )
    keyed_docs = materialize(keyed_docs)

    sizes = _pool_sizes(keyed_docs)
    capacities = {pool: max_repeats * size for pool, size in sizes.items()}
    positive_weights = {
        source: weights[source]
        for source in sorted(weights, key=repr)
        if weights[source]
    }
    targets = allocate_fair_quotas(
        capacities, positive_weights, as_fraction(share) * sum(sizes.values())
    )
    flows = solve_min_cost_flow(
        sizes,
        {source: math.floor(targets[source]) for source in positive_weights},
        max_repeats,
    )

    docs_with_plan = join_lookup(
        keyed_docs, _build_sampling_plan(keyed_docs, sizes, flows), "pool", "left"
    )
    row = (
        col("row")
        .withField("size", col("size"))
        .withField("uses", _assign_copies_to_sources())
    )
    source_sizes = dict.fromkeys(weights, 0)
    for pool, pool_size in sizes.items():
        source_sizes |= {
            source: source_sizes.get(source, 0) + pool_size for source in pool
        }
    summary = [
        (source, total, float(targets.get(source, 0)))
        for source, total in source_sizes.items()
    ]
    return Mixture(
        docs_with_plan.select(row.alias("row")).select("row.*"),
        from_rows(
            docs.sparkSession,
            summary,
            source="string",
            source_size="bigint",
            target="double",
        ),
    )


def _pool_sizes(keyed_docs: DataFrame) -> dict[Pool, int]:
    pools = (
        keyed_docs.groupBy("pool")
        .agg(F.sum("size").alias("size"))
        .orderBy("pool")
        .take(MAX_POOLS + 1)
    )
    if len(pools) > MAX_POOLS:
        raise ValueError(
            f"the documents belong to more than {MAX_POOLS} different sets of sources"
        )
    return {tuple(row.pool): row["size"] for row in pools}


def _build_sampling_plan(
    keyed_docs: DataFrame,
    sizes: Mapping[Pool, int],
    flows: Mapping[Pool, Mapping[str | None, int]],
) -> DataFrame:
    """Return ``(pool, cuts, fillers)``: each source's end epoch and sort key, and the keys of gap-filling documents."""
    spark, quotas, start = keyed_docs.sparkSession, [], 0
    for pool in filter(flows.get, sizes):
        epochs, offsets = zip(
            *(divmod(end, sizes[pool]) for end in accumulate(flows[pool].values()))
        )
        quotas.append(
            (
                pool,
                len(quotas),
                list(flows[pool]),
                epochs,
                [start + offset for offset in offsets],
            )
        )
        start += sizes[pool]
    string_array = "array<string>"
    bigint_array = "array<bigint>"
    quotas = materialize(
        from_rows(
            spark,
            quotas,
            pool=string_array,
            place="int",
            sources=string_array,
            epochs=bigint_array,
            marks=bigint_array,
        )
    )

    doc_ranges = join_lookup(
        keyed_docs.select("pool", "size", "draw").filter("size > 0"), quotas, "pool"
    )
    doc_ranges = join_lookup(
        _with_cumulative_size(
            doc_ranges.select("place", "draw", "size"), ["place", "draw"]
        ),
        quotas,
        "place",
    )
    start, end = col("end") - col("size"), col("end")
    source_index = col("turn")
    boundary = struct(
        source_index,
        col("sources")[source_index].alias("source"),
        col("epochs")[source_index].alias("epoch"),
        "draw",
    )
    boundaries = doc_ranges.select(
        "*", posexplode("marks").alias("turn", "mark")
    ).filter(col("mark").between(start, end - 1))
    boundaries = boundaries.groupBy("pool").agg(
        sort_array(collect_list(boundary)).alias("cuts")
    )

    gap = element_at("marks", -1) - start
    candidates = doc_ranges.filter(gap < col("size")).select(
        "pool", "draw", "size", gap.alias("gap")
    )
    candidates = top_k_per_group(
        candidates, ["pool"], ["draw"], _N_FILL_CANDIDATES, "turn"
    ).groupBy("pool")
    candidates = candidates.agg(
        F.max("gap").alias("gap"), collect_list(struct("draw", "size")).alias("docs")
    )
    return boundaries.join(
        candidates.select(
            "pool", _fill_quota_gap(col("gap"), sort_array("docs")).alias("fillers")
        ),
        "pool",
    )


def _with_cumulative_size(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``end``, the inclusive cumulative sum of ``size``. Collects one total per partition to the driver."""

    def partition_cumsum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            yield batch.append_column("end", pa.array(total + np.cumsum(sizes)))
            total += sizes.sum()

    sorted_df = df.orderBy(*order_by).withColumn("part", spark_partition_id())
    local_sums = materialize(
        sorted_df.mapInArrow(
            partition_cumsum, sorted_df.withColumn("end", col("size")).schema
        )
    )
    totals = dict(local_sums.groupBy("part").agg(F.max("end")).collect())
    partition_offsets = np.cumsum(
        [
            0,
            *(
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
        ]
    )
    return local_sums.withColumn(
        "end", col("end") + get(lit(partition_offsets), "part")
    ).drop("part")


def _fill_quota_gap(gap: Column, docs: Column) -> Column:
    """Return the sort keys of the documents that greedily fill ``gap``, plus one more if it reduces the error."""

    def add_doc(acc: Column, doc: Column) -> Column:
        return struct(
            (acc.gap - doc["size"]).alias("gap"),
            array_append(acc.draws, doc.draw).alias("draws"),
        )

    def round_to_nearest(acc: Column) -> Column:
        unselected = F.filter(docs, lambda doc: ~array_contains(acc.draws, doc.draw))
        smallest = array_min(
            transform(
                unselected,
                lambda doc: struct(doc["size"].alias("size"), doc.alias("doc")),
            )
        )
        return (
            when(smallest["size"] < 2 * acc.gap, add_doc(acc, smallest.doc))
            .otherwise(acc)
            .draws
        )

    initial = struct(gap.alias("gap"), F.slice(docs.draw, 1, 0).alias("draws"))
    return aggregate(
        docs,
        initial,
        lambda acc, doc: when(doc["size"] <= acc.gap, add_doc(acc, doc)).otherwise(acc),
        round_to_nearest,
    )


def _assign_copies_to_sources() -> Column:
    """Return the source of each document copy. Copies between two boundaries go to the source ending at the second."""
    boundaries = col("cuts")
    sort_key = col("draw")

    def count_copies_before(boundary: Column) -> Column:
        is_filler = (boundary.turn == F.size(boundaries) - 1) & array_contains(
            "fillers", sort_key
        )
        return coalesce(
            boundary.epoch + ((sort_key < boundary.draw) | is_filler).cast("int"),
            lit(0),
        ).cast("int")

    def repeat_source(boundary: Column) -> Column:
        return array_repeat(
            boundary.source,
            count_copies_before(boundary)
            - count_copies_before(get(boundaries, boundary.turn - 1)),
        )

    return coalesce(
        when(col("size") > 0, flatten(transform(boundaries, repeat_source))), array()
    )
