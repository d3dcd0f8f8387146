"""A latent semantic space for short passages, fitted with a distributed randomized SVD.

Texts are represented as arrays of word hashes; in scripts without spaces, each character is a word. A passage is a
TF-IDF vector over the space's vocabulary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    length,
    lit,
    shiftrightunsigned,
    when,
)

from basketmine.llm.columns import utf8
from basketmine.llm.fitting import sample_values, sum_arrays
from basketmine.llm.randomized_svd import RowBlock, randomized_svd
from basketmine.llm.sparse import normalize_rows
from basketmine.llm.words import hash_words
from basketmine.sources.scratch import materialize_with_metrics, release, spread

PASSAGE_WORDS = 32
# Distance between passage starts. A term counts once per stride, so that one repeated word cannot dominate.
STRIDE = PASSAGE_WORDS // 2

# Above this limit, terms share columns. Collisions add slight noise to cosine similarities, but no word is dropped.
MAX_COLUMNS = 1 << 16

_TERM_BITS = 22
_PASSAGES_PER_BLOCK = 32


@dataclass(frozen=True)
class Vocabulary:
    """A sorted vocabulary of truncated word hashes. Column indices start at 1; 0 is for out-of-vocabulary words."""

    buckets: np.ndarray

    def __len__(self) -> int:
        return min(len(self.buckets) + 1, MAX_COLUMNS)

    def table(self) -> np.ndarray:
        """Build the lookup table for ``lookup_term_columns``. It is large, so each task builds its own."""
        table = np.zeros(1 << _TERM_BITS, np.min_scalar_type(len(self) - 1))
        table[self.buckets] = np.arange(len(self.buckets)) % (MAX_COLUMNS - 1) + 1
        return table


@dataclass(frozen=True)
class PassageSpace:
    """Each term's inverse passage frequency, and the latent vector that an occurrence adds to a passage."""

    terms: Vocabulary
    idf: np.ndarray
    vectors: np.ndarray


def word_hashes(text: Column | str) -> Column:
    """Hash the words of a text into an array of integers."""

    @arrow_udf("array<int>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        blocks = hash_words(texts, split_unspaced=True)
        return pa.array(
            [words.view(np.int32) for block in blocks for words in block],
            pa.list_(pa.int32()),
        )

    return hash_texts(utf8(text))


def to_word_arrays(hashes: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a column produced by ``word_hashes`` to NumPy arrays."""
    return [words.values.to_numpy().view(np.uint32) for words in hashes]


def lookup_term_columns(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the column index of each word hash."""
    return table.take(words >> 32 - _TERM_BITS)


def deduplicate_within_rows(term_ids: np.ndarray) -> np.ndarray:
    """Sort each row of term IDs and replace duplicates with zeros."""
    term_ids = np.sort(term_ids.astype(np.int32), axis=1)
    term_ids[:, 1:] *= term_ids[:, 1:] != term_ids[:, :-1]
    return term_ids


def pad_to_rows(
    texts: Sequence[np.ndarray], width: int, min_rows: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded rows of ``width`` words. Return the rows and each text's row offsets."""
    offsets = np.cumsum(
        [0, *(max(min_rows, -(-len(words) // width)) for words in texts)]
    )
    padded = np.zeros(offsets[-1] * width, np.uint32)
    for words, start in zip(texts, (offsets * width).tolist()):
        padded[start : start + len(words)] = words
    return padded.reshape(-1, width), offsets


def fit_passage_space(
    docs: DataFrame, queries: DataFrame, rank: int, max_sample_docs: int | None = None
) -> PassageSpace:
    """Fit a latent space for searching the ``text`` of ``docs`` for the ``words`` arrays in ``queries``.

    The vocabulary is limited to query words, so that words substituted by a paraphrase do not dilute the match.
    Passage frequencies are computed over the distinct queries: over the documents, a heavily duplicated leak would
    drive down the IDF of its own words. The SVD is fitted on the passages of the queries and of all documents,
    weighted equally, because common topics alone cannot distinguish the queries. Set
    ``max_sample_docs`` to fit on at most that many distinct documents.

    Each term vector is then rescaled to its IDF weight. Otherwise the components shared by all passages would
    dominate a large benchmark, and its rare, most informative words would be lost from the space.
    """
    words = queries.select(explode("words").alias("word"))
    buckets = (
        words.select(shiftrightunsigned("word", 32 - _TERM_BITS).alias("bucket"))
        .filter("bucket > 0")
        .distinct()
    )
    terms = Vocabulary(np.sort(buckets.toArrow()["bucket"].to_numpy()))
    idf = _compute_idf(queries.select("words").distinct(), terms)
    if max_sample_docs is not None:
        docs = sample_values(docs, "text", max_sample_docs)
    size = length("cells")
    is_query = col("is_query")
    texts, (query_size, size) = materialize_with_metrics(
        _encode_passages(docs, queries, terms), F.sum(when(is_query, size)), F.sum(size)
    )
    document_weight = (
        min(1, (query_size or 1) / max(1, (size or 0) - (query_size or 0))) ** 0.5
    )

    def iter_passage_blocks(batch: pa.RecordBatch) -> Iterator[RowBlock]:
        encoded = batch["cells"].to_pylist()
        term_ids = np.frombuffer(b"".join(encoded), np.uint16).reshape(
            -1, PASSAGE_WORDS
        )
        weights = np.where(batch["is_query"].to_pylist(), 1, document_weight).astype(
            np.float32
        )
        weights = np.repeat(
            weights,
            [len(text) // (term_ids.itemsize * PASSAGE_WORDS) for text in encoded],
        )
        for start in range(0, len(term_ids), _PASSAGES_PER_BLOCK):
            block = slice(start, start + _PASSAGES_PER_BLOCK)
            columns, values = _tf_idf(term_ids[block].astype(np.intp), idf)
            values *= (
                weights[block] / np.maximum(np.sqrt(np.vecdot(values, values)), 1e-12)
            )[:, None]
            yield columns, values

    _, components = randomized_svd(spread(texts), iter_passage_blocks, len(terms), rank)
    release(texts)
    return PassageSpace(terms, idf, normalize_rows(components) * idf[:, None])


def _encode_passages(
    docs: DataFrame, queries: DataFrame, terms: Vocabulary
) -> DataFrame:
    """Return ``(cells, is_query)``: each text's passages at two bytes per word, so the SVD need not re-tokenize."""

    def encode_blocks(blocks: Iterable[Sequence[np.ndarray]]) -> pa.Array:
        table, encoded = terms.table(), []
        for texts in blocks:
            passages, offsets = pad_to_rows(texts, PASSAGE_WORDS)
            passages = (
                deduplicate_within_rows(
                    lookup_term_columns(passages, table).reshape(-1, STRIDE)
                )
                .astype(np.uint16)
                .reshape(passages.shape)
            )
            encoded += (
                passages[start:end].tobytes() for start, end in pairwise(offsets)
            )
        return pa.array(encoded, pa.binary())

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return encode_blocks(hash_words(texts, split_unspaced=True))

    @arrow_udf("binary")
    def encode_hashes(hashes: pa.Array) -> pa.Array:
        return encode_blocks([to_word_arrays(hashes)])

    texts = docs.select(encode_texts(utf8("text")), lit(False)).union(
        queries.select(encode_hashes("words"), lit(True))
    )
    return texts.toDF("cells", "is_query")


def _tf_idf(term_ids: np.ndarray, idf: np.ndarray) -> RowBlock:
    """Compute dense TF-IDF rows for a block of passages, restricted to the columns that they use."""
    is_used = np.zeros(len(idf), bool)
    local_indices = np.empty(len(idf), np.intp)
    is_used[term_ids] = True
    columns = np.flatnonzero(is_used)
    local_indices[columns] = np.arange(len(columns))
    flat_indices = (
        local_indices[term_ids] + len(columns) * np.arange(len(term_ids))[:, None]
    )
    values = np.zeros(len(term_ids) * len(columns), np.float32)
    # Within a stride only column 0 can repeat, and its weight is zero.
    values[flat_indices[:, :STRIDE]] = idf[term_ids[:, :STRIDE]]
    values[flat_indices[:, STRIDE:]] += idf[term_ids[:, STRIDE:]]
    return columns, values.reshape(len(term_ids), -1)


def _compute_idf(texts: DataFrame, terms: Vocabulary) -> np.ndarray:
    """Compute each term's IDF over the passages of ``texts``. Unseen terms are treated as occurring in one passage."""

    def count_passages(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        term_ids = deduplicate_within_rows(
            lookup_term_columns(
                pad_to_rows(to_word_arrays(batch["words"]), PASSAGE_WORDS)[0],
                terms.table(),
            )
        )
        yield np.append(
            len(term_ids), np.bincount(term_ids.ravel(), minlength=len(terms))[1:]
        )

    passage_counts = sum_arrays(texts, count_passages, len(terms))
    idf = np.log1p(
        (1 + passage_counts[0]) / (1 + np.maximum(1, passage_counts))
    ).astype(np.float32)
    idf[0] = 0
    return idf
