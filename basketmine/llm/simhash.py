"""Near-duplicate detection with SimHash, using an anchor-point similarity join on the fingerprints.

The anchors form a Hamming code of covering radius 1 (Afrati et al., 2012): the 64-bit words whose
set bit positions XOR to zero. On the build side of the join (``residents``), each fingerprint is keyed
by its nearest anchor, ``home``. On the probe side (``visitors``), it is replicated to every anchor within
the covering radius plus the distance threshold, which includes the home anchors of all its neighbours.
Fingerprints are deduplicated first, so skew is bounded however similar the documents are: an anchor has
at most 64 build rows and, at a threshold of 2, 43,745 probe rows. Most anchors have no build rows, and
a Bloom filter of the non-empty anchors drops nearly all unmatched probe rows before the shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from basketmine.llm.columns import utf8
from basketmine.llm.words import split_words
from basketmine.operators.graph import find_min_reachable
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import materialize, release_shuffles, task_count

# Above this Hamming distance, each fingerprint would probe over 60,000 anchors.
MAX_DISTANCE = 3
# Maximum size of the broadcast Bloom filter, in 64-bit words.
MAX_FILTER_WORDS = 1 << 20

_BITS = 64
_SEED = 42
_COVERING_RADIUS = 1
_CANDIDATES_PER_TASK = 100_000
_FILTER_HASHES = 3
# These loads give Bloom filter false positive rates of about 1% and 70%, respectively.
_ANCHORS_PER_WORD = 4
_MAX_ANCHORS_PER_WORD = 48


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is a single shingle. Null text or text with no words hashes to 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(utf8(text))


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` bits once, with ``item_a < item_b``.

    A pair only needs to match once, so it is joined on the greater of its two home anchors.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, got {max_distance}"
        )
    fingerprint, probe, anchor, home_anchor = map(
        col, ("fingerprint", "visitor", "anchor", "home")
    )
    flip_mask = when(col("syndrome") > 0, expr("shiftleft(1L, syndrome)")).otherwise(0)
    anchored_df = fingerprints_df.select(
        fingerprint, _syndrome(fingerprint).alias("syndrome")
    ).withColumn("home", fingerprint.bitwiseXOR(flip_mask))
    n_fingerprints = fingerprints_df.count()
    # Scale tasks by row count: the input is small in bytes, but each fingerprint fans out to hundreds of rows.
    n_tasks = max(
        task_count(fingerprints_df.sparkSession), n_fingerprints // _CANDIDATES_PER_TASK
    )
    probe_df = (
        anchored_df.repartition(n_tasks, fingerprint)
        .join(
            broadcast(
                _build_syndrome_table(
                    fingerprints_df.sparkSession, _COVERING_RADIUS + max_distance
                )
            ),
            "syndrome",
        )
        .withColumn("anchor", fingerprint.bitwiseXOR(col("step")))
        .filter(anchor >= home_anchor)
        .select(anchor, fingerprint.alias("visitor"))
    )
    if n_fingerprints <= MAX_FILTER_WORDS * _MAX_ANCHORS_PER_WORD:
        probe_df = _at_occupied(
            probe_df,
            anchored_df,
            min(MAX_FILTER_WORDS, n_fingerprints // _ANCHORS_PER_WORD + 1),
        )
    is_within_distance = bit_count(probe.bitwiseXOR(fingerprint)).between(
        1, max_distance
    )
    has_same_home = (bit_count(probe.bitwiseXOR(anchor)) <= 1) & (
        probe.bitwiseXOR(anchor) != 1
    )
    join_condition = (
        (anchor == home_anchor)
        & is_within_distance
        & (~has_same_home | (probe < fingerprint))
    )
    pairs_df = probe_df.join(
        anchored_df.select(home_anchor, fingerprint).hint("shuffle_hash"),
        join_condition,
    )
    return pairs_df.select(
        least(probe, fingerprint).alias("item_a"),
        greatest(probe, fingerprint).alias("item_b"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its minimum id.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Texts with no words
    form one group. Null ids are grouped but ignored when choosing the label. Empty input produces empty output.
    """
    signed = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    duplicates_df = _min_per_component(signed, "doc_id", max_distance).filter(
        ~col("is_alone")
    )
    labelled_df = join_lookup(signed, duplicates_df, "fingerprint", "left")
    return labelled_df.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the minimum id in each ``near_duplicate_groups`` group, preserving all columns.

    Null ids sort last. Ties on id are broken by a hash of the text, and identical rows are deduplicated.
    """
    is_null = isnull("doc_id").alias("is_null")
    digest = xxhash64("text").alias("digest")
    dedup_key = struct(is_null, "doc_id", digest).alias("least")
    signed = materialize(
        docs.select(dedup_key, simhash("text", shingle_words).alias("fingerprint"))
    )
    retained_keys_df = (
        _min_per_component(signed, "least", max_distance).select("least").distinct()
    )
    deduplicated_df = docs.select(dedup_key, struct("*").alias("row")).dropDuplicates(
        ["least"]
    )
    return deduplicated_df.join(retained_keys_df, "least", "left_semi").select("row.*")


def _min_per_component(signed: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Return ``(fingerprint, least, is_alone)``: the component's minimum ``column``, and whether it has one row."""
    grouped_df = signed.groupBy("fingerprint").agg(
        F.min(column).alias("least"), (count("*") == 1).alias("is_alone")
    )
    distinct_df = materialize(grouped_df)
    components_df = find_min_reachable(
        find_near_duplicate_pairs(distinct_df, max_distance)
    ).toDF("fingerprint", "family")
    release_shuffles(signed.sparkSession)
    with_roots_df = components_df.union(
        components_df.select("family", "family").distinct()
    )
    members_df = materialize(
        distinct_df.join(with_roots_df, "fingerprint").withColumn(
            "is_alone", lit(False)
        )
    )
    labels_df = members_df.groupBy("family").agg(F.min("least").alias("least"))
    labelled_df = join_lookup(members_df.drop("least"), labels_df, "family").drop(
        "family"
    )
    return distinct_df.join(members_df, "fingerprint", "left_anti").unionByName(
        labelled_df
    )


def _at_occupied(visitors: DataFrame, residents: DataFrame, n_words: int) -> DataFrame:
    """Filter ``visitors`` to rows whose ``anchor`` matches a ``home`` in ``residents``, allowing false positives.

    Uses a blocked Bloom filter (Putze et al., 2007): an anchor's bits share one word, so each probe is one lookup.
    """

    def hash_to_word_and_mask(anchor_col: str) -> tuple[Column, Column]:
        digest = xxhash64(anchor_col)
        one = lit(1).cast("bigint")
        positions = (
            shiftright(digest, 8 * i).bitwiseAND(_BITS - 1)
            for i in range(_FILTER_HASHES)
        )
        bits = (
            call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return shiftrightunsigned(digest, 8 * _FILTER_HASHES) % n_words, reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_index, mask = hash_to_word_and_mask("home")
    bloom_filter_df = residents.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("occupied")
    )
    word_index, mask = hash_to_word_and_mask("anchor")
    might_contain = (word_index == col("word")) & (
        mask.bitwiseAND(bitwise_not("occupied")) == 0
    )
    return visitors.join(broadcast(bloom_filter_df), might_contain).select(
        visitors.columns
    )


def _syndrome(value: Column) -> Column:
    """Return the XOR of the set bit positions: 0 for an anchor, otherwise the bit to flip to reach one."""
    parity_masks = [
        sum(1 << bit for bit in range(_BITS) if bit >> i & 1)
        for i in range(_BITS.bit_length() - 1)
    ]
    parity_masks = np.array(parity_masks, np.uint64).view(np.int64).tolist()
    return sum(
        bit_count(value.bitwiseAND(mask)) % 2 * (1 << i)
        for i, mask in enumerate(parity_masks)
    )


def _build_syndrome_table(spark: SparkSession, radius: int) -> DataFrame:
    """Build a ``(syndrome, step)`` lookup of the XOR masks of up to ``radius`` bits that map a word to an anchor."""
    bit_flips = [
        bits
        for n_bits in range(radius + 1)
        for bits in combinations(range(_BITS), n_bits)
    ]
    syndromes = np.array([reduce(xor, bits, 0) for bits in bit_flips], np.int32)
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    return spark.createDataFrame(pa.table({"syndrome": syndromes, "step": masks}))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text in chunks of bounded size."""
    words, n_words = [], 0
    for chunk in split_words(text.lower()):
        words, n_words = words[
            max(0, len(words) - shingle_words + 1) :
        ] + chunk, n_words + len(chunk)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])
