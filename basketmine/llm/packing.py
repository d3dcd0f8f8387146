"""Pack documents into token sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The plan is built from a histogram of piece lengths, so its cost is independent of the corpus size.
Pieces are then ranked by length, and each rank maps to a slot in the plan. Ranks come from per-partition
histograms, so the token IDs are materialized once, in the smallest type that fits, and shuffled at most once.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from basketmine.llm.columns import utf8
from basketmine.llm.tokenizer import Encoder
from basketmine.sources.scratch import broadcast_if_small, materialize
from basketmine.sources.tables import from_rows

# The dtype of the token IDs in an assembled sequence.
ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
_PIECES_PER_BATCH = 1_024
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_POSITION_BITS = 33


class PackingPattern(NamedTuple):
    """``n_sequences`` sequences of ``n_tokens`` tokens, each made of the same ``(length, n_pieces)`` runs."""

    n_tokens: int
    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split into ``(doc_id, start, length, doc_tokens, token_ids)`` pieces.

    A document is split only if it exceeds ``max_tokens``, into full pieces and a remainder. ``token_ids``
    contains little-endian unsigned integers, 16-bit if all IDs fit and 32-bit otherwise. Null or empty
    text yields only ``end_id``. Each row is a separate document, regardless of its ID. Other columns are ignored,
    and empty input yields no pieces.
    """
    encoder = Encoder(tokenizer_path)
    id_type = encoder.id_type if end_id <= np.iinfo(encoder.id_type).max else ID_TYPE

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        texts = (text.as_py().decode(errors="replace") for text in batch["text"])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts)):
            ids = np.append(ids, end_id).astype(id_type)
            for start in range(0, len(ids), max_tokens):
                piece = ids[start : start + max_tokens]
                yield doc_id, start, len(piece), len(ids), piece.tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = chain.from_iterable(map(iter_pieces, batches))
        while piece_batch := list(islice(pieces, _PIECES_PER_BATCH)):
            *int_columns, token_ids = zip(*piece_batch)
            columns = [
                *(pa.array(column, pa.int64()) for column in int_columns),
                pa.array(token_ids),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
            )

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and contiguous, to rows with a ``length``.

    Existing columns with those names are replaced. Pieces of equal length are assigned in input order, and
    duplicate rows each get a slot. A length that is null or outside 1 to ``max_tokens`` raises ``ValueError``.
    Rows are shuffled only if the per-partition histograms are too large to broadcast.
    """
    length = when(col("length").between(1, max_tokens), col("length"))
    by_length = pieces.select(
        length.alias("length"), struct("*").alias("row")
    ).sortWithinPartitions("length")
    keyed_pieces = materialize(
        by_length.withColumn("key", monotonically_increasing_id())
    )
    keyed_pieces = keyed_pieces.withColumn("part", shiftright("key", _POSITION_BITS))
    partition_counts = materialize(
        keyed_pieces.groupBy("part", "length").agg(
            count("*").alias("n"), F.min("key").alias("first_key")
        )
    )
    histogram = dict(partition_counts.groupBy("length").sum("n").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
        )
    rank_ranges = _places(shortest_pack_first(histogram, max_tokens))
    plan_schema = dict.fromkeys(
        ("first_rank", "end_rank", "n_pieces", "first_sequence", "first_offset"),
        "bigint",
    )

    # Bucket the ranks, using as many buckets as there are ranges, to turn the range join into an equi-join.
    bucket_size = sum(histogram.values()) // max(1, len(rank_ranges)) + 1
    buckets = explode(
        expr(
            f"sequence(first_rank div {bucket_size}, (end_rank - 1) div {bucket_size})"
        )
    )
    plan = broadcast_if_small(
        from_rows(pieces.sparkSession, rank_ranges, **plan_schema).withColumn(
            "block", buckets
        )
    )
    ranked = keyed_pieces.join(
        broadcast_if_small(_partition_rank_offsets(partition_counts, histogram)), "part"
    )
    ranked = ranked.select("row", "length", expr("key + shifts[length] AS rank"))
    joined = ranked.withColumn("block", expr(f"rank div {bucket_size}")).join(
        plan, "block"
    )
    row = col("row").withField(
        "sequence_id", expr("first_sequence + (rank - first_rank) div n_pieces")
    )
    row = row.withField(
        "offset", expr("first_offset + (rank - first_rank) % n_pieces * length")
    )
    return (
        joined.filter("first_rank <= rank AND rank < end_rank")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, n_tokens, pieces, token_ids)`` rows, padded to ``max_tokens``.

    ``token_ids`` contains little-endian unsigned 32-bit integers. ``pieces`` has the ``offset``, ``length``,
    ``doc_id``, ``start`` and ``doc_tokens`` of each piece, for building attention masks. A sequence whose length is a
    power of two is left unpadded, to be batched with others of that length. Full-length pieces skip the shuffle.
    """

    @arrow_udf("binary")
    def pad(token_ids: pa.Array, n_tokens: pa.Array) -> pa.Array:
        padded = []
        for ids, size in zip(token_ids.to_pylist(), n_tokens.to_pylist()):
            sequence = np.full(
                size if size.bit_count() == 1 else max_tokens, pad_id, ID_TYPE
            )
            sequence[:size] = np.frombuffer(ids, f"<u{len(ids) // size}")
            padded.append(sequence.tobytes())
        return pa.array(padded, pa.binary())

    piece = struct(
        struct("offset", "length", "doc_id", "start", "doc_tokens").alias("place"),
        "token_ids",
    )
    is_full = col("length") == max_tokens
    grouped_pieces = (
        packed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(F.sum("length"), sort_array(collect_list(piece)))
    )
    sequences = (
        packed.filter(is_full)
        .select("sequence_id", "length", array(piece))
        .union(grouped_pieces)
    )
    token_ids = array_join(col("pieces.token_ids").cast("array<string>"), "").cast(
        "binary"
    )
    return sequences.toDF("sequence_id", "n_tokens", "pieces").select(
        "sequence_id",
        "n_tokens",
        col("pieces.place").alias("pieces"),
        pad(token_ids, "n_tokens").alias("token_ids"),
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Invert ``assemble_sequences``: return one row per piece, with its 32-bit token IDs as stored in the sequence."""
    ids = substring(
        "token_ids",
        col("offset") * ID_TYPE.itemsize + 1,
        col("length") * ID_TYPE.itemsize,
    )
    return sequences.select("sequence_id", inline("pieces"), "token_ids").withColumn(
        "token_ids", ids
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest sequence with enough capacity, or to a new sequence.

    Sequences with the same pattern are updated together. Each length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining and patterns and patterns[0].n_tokens + length <= max_tokens:
            n_tokens, runs, n_sequences = heapq.heappop(patterns)
            n_assigned = min(n_remaining, n_sequences)
            if n_sequences > n_assigned:
                heapq.heappush(
                    patterns, PackingPattern(n_tokens, runs, n_sequences - n_assigned)
                )
            new_runs = (
                (*runs[:-1], (length, runs[-1][1] + 1))
                if runs[-1][0] == length
                else (*runs, (length, 1))
            )
            heapq.heappush(
                patterns, PackingPattern(n_tokens + length, new_runs, n_assigned)
            )
            n_remaining -= n_assigned
        per_sequence = max_tokens // length
        for n_pieces, n_sequences in (
            (per_sequence, n_remaining // per_sequence),
            (n_remaining % per_sequence, 1),
        ):
            if n_pieces and n_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        n_pieces * length, ((length, n_pieces),), n_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def _partition_rank_offsets(
    partition_counts: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Return ``(part, shifts)``: per partition, a map from length to the offset from a piece's key to its rank."""
    first_ranks = np.cumsum(
        [1, *(histogram.get(length, 0) for length in range(max(histogram, default=0)))]
    )
    n_preceding = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - col(
        "n"
    )
    first_rank = (
        from_json(lit(str(first_ranks.tolist())), "array<bigint>")[col("length")]
        + n_preceding
    )
    offsets = partition_counts.select(
        "part", struct("length", first_rank - col("first_key")).alias("shift")
    )
    return offsets.groupBy("part").agg(
        map_from_entries(collect_list("shift")).alias("shifts")
    )


def _places(patterns: list[PackingPattern]) -> list[tuple[int, ...]]:
    """Return each pattern run's rank range (one-based, ordered by length), piece count, first sequence and offset."""
    runs, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            runs.append((length, sequence_id, offset, n_pieces, pattern.n_sequences))
            offset += length * n_pieces
        sequence_id += pattern.n_sequences
    rank_ranges, rank = [], 1
    for _, sequence_id, offset, n_pieces, n_sequences in sorted(runs):
        rank_ranges.append(
            (rank, rank + n_pieces * n_sequences, n_pieces, sequence_id, offset)
        )
        rank += n_pieces * n_sequences
    return rank_ranges
