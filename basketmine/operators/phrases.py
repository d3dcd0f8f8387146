"""Closed phrase mining: frequent phrases of any length, excluding fragments that only occur inside a longer phrase.

Texts are split into runs of frequent bigrams (the ``step`` column). Each suffix of a run is shuffled to a task
by its prefix (Berberich and Bedathur, 2013), and the task extends each of its prefixes as far as possible.
A prefix with too many occurrences for one task is first split by the next bigram. A prefix that is always preceded
by the same token is pruned along with all its extensions, so a long quotation is processed only once.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketmine.functions import bitmaps
from basketmine.functions.text import tokenize
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import (
    materialize,
    materialize_with_metrics,
    spread,
    task_count,
)
from basketmine.threshold import Threshold

# Maximum volume of a prefix mined in one task: its occurrences plus the bigrams that follow them.
PHRASE_VOLUME = 2_000_000

# Sentinel for a run boundary. Occurrences cannot share a frequent extension across it.
_BOUNDARY_ID = -1


def mine_closed_phrases(
    lines: DataFrame, text_col: str, threshold: Threshold
) -> DataFrame:
    """Return ``(phrase, n_tokens, freq, n_lines)`` for frequent phrases with no equally frequent extension.

    A phrase is two or more consecutive tokens of a row, joined by spaces. ``freq`` counts all occurrences, including
    overlapping ones. The threshold applies to ``n_lines``, the number of rows containing the phrase, relative to
    the number of non-null rows.
    """
    texts = (
        lines.dropna(subset=text_col).groupBy(text_col).agg(count("*").alias("weight"))
    )
    texts = texts.select(
        tokenize(text_col).alias("tokens"),
        "weight",
        monotonically_increasing_id().alias("line"),
    )
    texts, (n_lines,) = materialize_with_metrics(texts, F.sum("weight"))
    min_lines = threshold.count_for(n_lines or 0)

    bigram_array = transform(
        "tokens", lambda token, pos: concat(token, lit(" "), get("tokens", pos + 1))
    )
    texts = spread(texts).select(
        "line", "weight", array_compact(bigram_array).alias("steps")
    )
    bigrams = (
        texts.select(explode(array_distinct("steps")).alias("step"), "weight")
        .groupBy("step")
        .sum("weight")
    )
    bigrams = bigrams.filter(col("sum(weight)") >= min_lines).select(
        "step", monotonically_increasing_id().alias("id")
    )
    bigrams = materialize(bigrams)

    occurrences = _places(texts, bigrams)
    results = []
    n_large = 1
    while n_large:
        prefix_stats = occurrences.groupBy("prefix").agg(
            F.sum("weight").alias("freq"),
            F.sum(size("rest") + 1).alias("volume"),
            (
                (F.min("before") == _BOUNDARY_ID) | (F.min("before") < F.max("before"))
            ).alias("starts_freely"),
        )
        is_large = col("volume") > PHRASE_VOLUME
        prefix_stats = prefix_stats.filter(
            col("starts_freely") & (col("freq") >= min_lines)
        )
        prefix_stats, (n_large, volume) = materialize_with_metrics(
            prefix_stats, count_if(is_large), F.sum("volume")
        )
        occurrences = join_lookup(occurrences, prefix_stats, "prefix")
        results.append(
            materialize(
                _mine_prefixes_locally(
                    occurrences.filter(~is_large), min_lines, volume or 0
                )
            )
        )
        if n_large:
            extended_phrases, occurrences = _extend_prefixes(
                materialize(occurrences.filter(is_large)), min_lines
            )
            results.append(extended_phrases)
    return _decode_phrases(reduce(DataFrame.union, results), bigrams)


def _places(texts: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Return ``(prefix, before, rest, line, weight)`` for each occurrence of a frequent bigram.

    ``before`` is the id of the preceding bigram, and ``rest`` holds the ids of the remaining bigrams in the run.
    """
    matched = join_lookup(
        texts.select("line", "weight", posexplode("steps").alias("place", "step")),
        bigrams,
        "step",
    )
    run_id = col("place") - row_number().over(
        Window.partitionBy("line").orderBy("place")
    )
    runs = matched.withColumn("run", run_id).groupBy("line", "weight", "run")
    runs = materialize(
        runs.agg(sort_array(collect_list(struct("place", "id"))).id.alias("ids"))
    )
    pos = col("place")
    prev_id = coalesce(get("ids", pos - 1), lit(_BOUNDARY_ID))
    suffix = F.slice("ids", pos + 2, size("ids"))
    exploded = spread(runs).select("*", posexplode("ids").alias("place", "id"))
    return exploded.select(
        array("id").alias("prefix"),
        prev_id.alias("before"),
        suffix.alias("rest"),
        "line",
        "weight",
    )


def _mine_prefixes_locally(
    occurrences: DataFrame, min_lines: int, volume: int
) -> DataFrame:
    """Return ``(ids, freq, n_lines)`` for the closed phrases that start with each ``prefix``."""
    boundary_id = _BOUNDARY_ID

    def mine_shard(shard: pa.Table) -> pa.Table:
        prev_ids = shard["before"].to_numpy()
        weights = shard["weight"].to_numpy()
        line_ids = np.unique(shard["line"], return_inverse=True)[1]
        parent_indices, values = bitmaps.flatten(shard["rest"])
        values = np.append(values, boundary_id)
        offsets = np.searchsorted(parent_indices, np.arange(len(shard) + 1))
        keys = shard["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        active, results = np.arange(len(shard)), []
        while len(active):
            depth = len(results)
            _, first_idx, groups = np.unique(
                keys, return_index=True, return_inverse=True
            )
            next_ids = values[
                np.where(
                    offsets[active] + depth < offsets[active + 1],
                    offsets[active] + depth,
                    -1,
                )
            ]
            unique_line_idx = np.unique(
                groups * len(shard) + line_ids[active], return_index=True
            )[1]
            n_lines = np.bincount(
                groups[unique_line_idx], weights[active[unique_line_idx]]
            )
            is_left_maximal, is_right_maximal = (
                np.bincount(
                    groups,
                    (adjacent_ids == boundary_id)
                    | (adjacent_ids != adjacent_ids[first_idx][groups]),
                )
                > 0
                for adjacent_ids in (prev_ids[active], next_ids)
            )
            is_candidate = is_left_maximal & (n_lines >= min_lines)
            stats = [
                active[first_idx],
                np.full(len(first_idx), depth),
                np.bincount(groups, weights[active]),
                n_lines,
            ]
            results.append(
                np.array(stats, np.int64)[:, is_candidate & is_right_maximal]
            )
            can_extend = is_candidate[groups] & (next_ids != boundary_id)
            active, keys = (
                active[can_extend],
                groups[can_extend] * len(shard)
                + np.unique(next_ids[can_extend], return_inverse=True)[1],
            )
        rows, depths, freqs, n_lines = np.hstack(results)
        phrase_indices, value_indices = bitmaps.ranges(offsets[rows], depths)
        suffixes = bitmaps.unflatten(phrase_indices, values[value_indices], len(rows))
        return pa.table(
            {
                "prefix": shard["prefix"].take(rows),
                "rest": suffixes,
                "freq": freqs,
                "n_lines": n_lines,
            }
        )

    n_shards = max(task_count(occurrences.sparkSession), 2 * volume // PHRASE_VOLUME)
    shard = pmod(xxhash64("prefix"), lit(n_shards)).cast("int").alias("shard")
    key = col("prefix").cast("string").alias("key")
    shards = occurrences.select(
        "prefix", "before", "rest", "line", "weight", key, shard
    ).repartitionById(n_shards, "shard")
    schema = "prefix array<bigint>, rest array<bigint>, freq bigint, n_lines bigint"
    phrases = shards.groupBy("shard").applyInArrow(mine_shard, schema)
    return phrases.select(concat("prefix", "rest").alias("ids"), "freq", "n_lines")


def _extend_prefixes(
    occurrences: DataFrame, min_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Extend each frequent ``prefix`` by the bigrams that follow it in every occurrence.

    Returns the extended phrases, and their occurrences rekeyed by the extended phrase plus the next bigram.
    """
    per_line = occurrences.groupBy("prefix", "freq", "line", "weight").agg(
        F.min("rest"), F.max("rest")
    )
    # The longest common prefix of a set of arrays equals that of its lexicographic minimum and maximum.
    min_suffix = F.min("`min(rest)`")
    max_suffix = F.max("`max(rest)`")
    matches = array_append(
        zip_with(min_suffix, max_suffix, lambda left, right: left.eqNullSafe(right)),
        False,
    )
    common_prefix = F.slice(min_suffix, 1, array_position(matches, False) - 1)
    phrases = per_line.groupBy("prefix", "freq").agg(
        F.sum("weight").alias("n_lines"), common_prefix.alias("shared")
    )
    phrases = materialize(phrases.filter(col("n_lines") >= min_lines))
    n_consumed = size("shared") + 1
    extendable = join_lookup(occurrences.drop("freq"), phrases, "prefix").filter(
        size("rest") >= n_consumed
    )
    prefix = concat("prefix", F.slice("rest", 1, n_consumed))
    suffix = F.slice("rest", n_consumed + 1, size("rest"))
    return (
        phrases.select(concat("prefix", "shared").alias("ids"), "freq", "n_lines"),
        extendable.select(
            prefix.alias("prefix"), "before", suffix.alias("rest"), "line", "weight"
        ),
    )


def _decode_phrases(phrases: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Decode arrays of bigram ids into phrase text."""

    def get_new_tokens(bigram: Column, pos: Column) -> Column:
        return when(pos == 0, bigram).otherwise(substring_index(bigram, " ", -1))

    keyed = phrases.withColumn("key", sha2(col("ids").cast("string"), 256))
    exploded = join_lookup(
        keyed.select("key", "freq", "n_lines", posexplode("ids").alias("place", "id")),
        bigrams,
        "id",
    )
    ordered = sort_array(collect_list(struct("place", "step"))).step
    decoded = exploded.groupBy("key", "freq", "n_lines").agg(
        array_join(transform(ordered, get_new_tokens), " ").alias("phrase"),
        (size(ordered) + 1).alias("n_tokens"),
    )
    return decoded.select("phrase", "n_tokens", "freq", "n_lines")
