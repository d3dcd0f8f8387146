"""Token alignment between two tokenizers over a corpus, for transferring labels or logits across vocabularies.

Tokens with overlapping byte ranges are linked, and token boundaries shared by both tokenizers split a text into
groups. Per-document alignment is implemented in ``diagonal``. Spark aggregates link counts per token ID pair over
the corpus, then uses those counts to summarize each document.
"""

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from basketmine.llm.columns import utf8
from basketmine.llm.diagonal import A_ENDS, B_ENDS, BOTH_END, link_tokens, token_indices
from basketmine.llm.tokenizer import Encoder, PieceEncoder
from basketmine.sources.scratch import materialize

# Maximum number of token ID pairs whose counts are broadcast. Counts for rarer pairs are fetched with a join.
MAX_BROADCAST_PAIRS = 1_000_000

_BLOCK_BYTES = 6 << 20
_BLOCK_LINKS = 1 << 20
_ALIGNED_SCHEMA = "doc_id bigint, a_ids binary, b_ids binary, links binary"
_SUMMARY_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint,"
    " groups_sha256 string, rare_pairs array<bigint>"
)
# Delimiters for serialized groups: "," between IDs on one side, "|" between sides A and B, ";" between groups.
_SEPARATORS = ",|;"


class Alignments(NamedTuple):
    """Rows from ``align_tokens`` concatenated into flat arrays. Links for row ``n`` start at ``bounds[n]``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    links: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Alignments":
        """Deserialize the binary columns into NumPy arrays."""
        a_ids, b_ids, links = (
            b"".join(batch[name].to_pylist()) for name in cls._fields[:3]
        )
        links = np.frombuffer(links, np.uint8)
        a_ids, b_ids = (
            np.frombuffer(
                ids, f"<u{len(ids) // np.count_nonzero(links & end_flag) if ids else 1}"
            )
            for ids, end_flag in ((a_ids, A_ENDS), (b_ids, B_ENDS))
        )
        return cls(
            a_ids,
            b_ids,
            links,
            np.append(0, np.cumsum(pc.binary_length(batch["links"]))),
        )

    def pairs(self) -> np.ndarray:
        """Return an int64 key per link, with the A ID in the high 32 bits and the B ID in the low 32 bits."""
        a_ids = self.a_ids[token_indices(self.links, A_ENDS)].astype(np.int64)
        return a_ids << 32 | self.b_ids[token_indices(self.links, B_ENDS)]

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link ``values`` within each row."""
        return np.diff(np.append(0, np.cumsum(values))[self.bounds])

    def group_texts(self) -> Iterator[bytes]:
        """Serialize each row's token ID groups as ``a1,a2|b1;a3|b2,b3``."""
        is_a_end = (self.links & A_ENDS) > 0
        is_b_end = (self.links & B_ENDS) > 0
        a_ends_group = is_b_end[is_a_end]
        b_ends_group = is_a_end[is_b_end]
        sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(mask), prepend=-1)
                for mask in (a_ends_group, b_ends_group)
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        codes = np.empty(len(is_a), np.int32)
        codes[is_a] = self.a_ids.astype(np.int32) * 3 + a_ends_group
        codes[~is_a] = self.b_ids.astype(np.int32) * 3 + 2 * b_ends_group
        codes = pa.array(codes).dictionary_encode()
        formatted = [
            f"{code // 3}{_SEPARATORS[code % 3]}"
            for code in codes.dictionary.to_pylist()
        ]
        offsets = np.append(
            0, np.cumsum(self.per_row(is_a_end) + self.per_row(is_b_end))
        )
        return (
            text[:-1]
            for text in _concat_by_index(
                pa.array(formatted, pa.large_binary()), codes.indices, offsets
            )
        )


def align_tokens(docs_df: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Tokenize and align each full ``text``, prefixed with a space, returning ``(doc_id, a_ids, b_ids, links)``.

    A is a byte-level BPE from the ``tokenizers`` library, and B is a SentencePiece model. Special token strings are
    treated as plain text. IDs are little-endian, using two bytes if the vocabulary fits and four otherwise.
    ``links`` holds one byte per link, as returned by ``link_tokens``. Use ``Alignments`` to deserialize all three.

    A text produces no tokens if it is null or empty, or if either tokenization fails to round-trip to its bytes.
    Each row is a separate document regardless of its ID. Other columns are ignored, and empty input returns no rows.
    """
    a_encoder = Encoder(a_path, special_as_text=True)
    b_encoder = PieceEncoder(b_path)
    a_vocabulary = a_encoder.token_bytes()
    b_vocabulary = b_encoder.token_bytes()

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [b" " + text for text in batch["text"].to_pylist()]
        decoded_texts = [text.decode(errors="replace") for text in texts]
        a_ids, b_ids = list(a_encoder.encode(decoded_texts)), b_encoder.encode(
            [text[1:] for text in decoded_texts]
        )
        round_trips = zip(
            texts,
            _decode_token_ids(a_vocabulary, a_ids),
            _decode_token_ids(b_vocabulary, b_ids),
        )
        is_valid = [
            len(text) > 1 and text == a_text == b_text
            for text, a_text, b_text in round_trips
        ]
        a_ids, b_ids = (
            [seq if valid else seq[:0] for seq, valid in zip(ids, is_valid)]
            for ids in (a_ids, b_ids)
        )
        links = link_tokens(
            _token_end_offsets(a_vocabulary, a_ids),
            _token_end_offsets(b_vocabulary, b_ids),
        )
        doc_end_offsets = np.append(0, np.flatnonzero(links & A_ENDS) + 1)[
            np.cumsum(list(map(len, a_ids)))
        ]
        columns = {
            "a_ids": [ids.astype(a_encoder.id_type).tobytes() for ids in a_ids],
            "b_ids": [ids.astype(b_encoder.id_type).tobytes() for ids in b_ids],
            "links": [
                doc_links.tobytes()
                for doc_links in np.split(links, doc_end_offsets[:-1])
            ],
        }
        return pa.record_batch({"doc_id": batch["doc_id"]} | columns)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(align_batch, _split_batches_by_bytes(batches, "text", _BLOCK_BYTES))

    return docs_df.select(
        col("doc_id").cast("bigint"), utf8("text").alias("text")
    ).mapInArrow(align, _ALIGNED_SCHEMA)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Build a translation table of ``(a_id, b_id, n_links, is_best)`` for every linked token ID pair.

    ``is_best`` is true if no pair with the same B ID has more links. Counts are pre-aggregated before the shuffle.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_bytes(batches, "links", _BLOCK_LINKS):
            yield pa.record_batch(
                pc.value_counts(Alignments.of(batch).pairs()).flatten(),
                ["pair", "n_links"],
            )

    counts = aligned_df.select("a_ids", "b_ids", "links").mapInArrow(
        count_pairs, "pair bigint, n_links bigint"
    )
    id_columns = shiftright("pair", 32).alias("a_id"), col("pair").bitwiseAND(
        (1 << 32) - 1
    ).alias("b_id")
    counts = counts.groupBy(*id_columns).agg(F.sum("n_links").alias("n_links"))
    return counts.withColumn(
        "is_best", col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def summarize_alignments(aligned_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return token, group and link counts for each aligned row, with link frequency statistics from ``counts``.

    ``n_best`` is the number of links whose pair is marked ``is_best``, and ``count_sum`` sums the pair counts of all
    the row's links. Pairs missing from ``counts`` contribute zero. ``groups_sha256`` is the digest of the row's
    ``Alignments.group_texts``. Rows without tokens get zero counts and an empty string.
    """
    counts = materialize(counts.select(_pair_key().alias("pair"), "n_links", "is_best"))
    n_pairs, n_links = counts.agg(count("*"), F.sum("n_links")).first()
    fits_broadcast = n_pairs <= MAX_BROADCAST_PAIRS
    # At most MAX_BROADCAST_PAIRS pairs can exceed this threshold, and the rest are too rare to skew the join.
    frequent_df = (
        counts
        if fits_broadcast
        else counts.filter(col("n_links") > n_links // MAX_BROADCAST_PAIRS)
    )
    lookup = aligned_df.sparkSession.sparkContext.broadcast(
        frequent_df.toArrow().sort_by("pair")
    )

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _summarize_batch(batch, lookup.value)
            for batch in _split_batches_by_bytes(batches, "links", _BLOCK_LINKS)
        )

    summary_df = aligned_df.select("doc_id", "a_ids", "b_ids", "links").mapInArrow(
        summarize, _SUMMARY_SCHEMA
    )
    return (
        summary_df if fits_broadcast else _add_rare_pair_counts(summary_df, counts)
    ).drop("rare_pairs")


def _pair_key() -> Column:
    return shiftleft(col("a_id").cast("bigint"), 32) + col("b_id")


def _summarize_batch(batch: pa.RecordBatch, lookup: pa.Table) -> pa.RecordBatch:
    alignments = Alignments.of(batch)
    pairs = pa.array(alignments.pairs()).dictionary_encode()
    unique_pairs = pairs.dictionary.to_numpy()
    pair_indices = pairs.indices.to_numpy()
    keys, n_links, is_best = (
        np.append(column, sentinel)
        for column, sentinel in zip(lookup.columns, (-1, 0, False))
    )
    lookup_indices = np.searchsorted(keys[:-1], unique_pairs)
    is_rare = keys[lookup_indices] != unique_pairs
    lookup_indices[is_rare] = -1
    rare_offsets = np.append(0, np.cumsum(alignments.per_row(is_rare[pair_indices])))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_a": alignments.per_row(alignments.links != B_ENDS),
            "n_b": alignments.per_row(alignments.links != A_ENDS),
            "n_groups": alignments.per_row(alignments.links == BOTH_END),
            "n_links": np.diff(alignments.bounds),
            "n_best": alignments.per_row(is_best[lookup_indices][pair_indices]),
            "count_sum": alignments.per_row(n_links[lookup_indices][pair_indices]),
            "groups_sha256": [
                sha256(text).hexdigest() if text else ""
                for text in alignments.group_texts()
            ],
            "rare_pairs": pa.ListArray.from_arrays(
                rare_offsets, unique_pairs[pair_indices[is_rare[pair_indices]]]
            ),
        }
    )


def _add_rare_pair_counts(summary_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Join ``rare_pairs`` to ``counts`` and add the results to each row's ``n_best`` and ``count_sum``."""
    summary_df = materialize(
        summary_df.withColumn("row", monotonically_increasing_id())
    )
    rare_df = (
        summary_df.select("row", explode("rare_pairs").alias("pair"))
        .join(counts, "pair")
        .groupBy("row")
    )
    rare_df = rare_df.agg(
        count_if("is_best").alias("rare_n_best"),
        F.sum("n_links").alias("rare_count_sum"),
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        summary_df.join(rare_df, "row", "left")
        .withColumns(totals)
        .select(summary_df.columns)
        .drop("row")
    )


def _split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding roughly ``n_bytes`` of ``column`` data.

    A slice may exceed ``n_bytes``, but by less than the size of its first value.
    """
    for batch in filter(len, batches):
        block_ids = np.cumsum(pc.binary_length(batch[column])) // n_bytes
        bounds = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def _decode_token_ids(vocabulary: pa.Array, ids: list[np.ndarray]) -> list[bytes]:
    return _concat_by_index(
        vocabulary, np.concatenate(ids), np.cumsum([0, *map(len, ids)])
    )


def _concat_by_index(
    strings: pa.Array, numbers: np.ndarray | pa.Array, bounds: np.ndarray
) -> list[bytes]:
    """Gather ``strings`` at the indices in ``numbers`` and concatenate each segment delimited by ``bounds``."""
    _, offsets, data = strings.take(numbers).buffers()
    byte_offsets = np.frombuffer(offsets, np.int64)[bounds].tolist()
    return [
        data[start:end].to_pybytes()
        for start, end in zip(byte_offsets, byte_offsets[1:])
    ]


def _token_end_offsets(vocabulary: pa.Array, ids: list[np.ndarray]) -> np.ndarray:
    return np.cumsum(pc.binary_length(vocabulary).to_numpy()[np.concatenate(ids)])
