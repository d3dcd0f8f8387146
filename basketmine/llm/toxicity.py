"""Toxicity scoring with a fastText-style bag-of-subwords classifier (Joulin et al., 2017).

A text window is represented by the mean of its character n-gram embeddings and classified by a linear softmax
layer. Both are trained jointly, with sparse updates to an embedding table that has one row per hash bucket. A
misspelt insult keeps most of its n-grams, and so most of its score. A text's score is the maximum over all sliding
windows, so surrounding clean text cannot dilute a toxic passage.

Training uses every labelled text. The texts are split into shards that are trained in parallel, and the per-shard
models are averaged (McDonald, Hall and Mann, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from basketmine.llm.columns import utf8
from basketmine.llm.fitting import (
    sample_per_class,
    sum_arrays,
    drop_near_duplicate_texts,
)
from basketmine.llm.words import Subwords, iter_text_blocks
from basketmine.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
    short_lived_shuffles,
    spread,
)

TOXIC_SCORE = 0.7
WINDOW_CHARS = 1_536
SUBWORDS = Subwords(shortest=3, longest=7, bits=21)
# A window has one slot per character position and n-gram length. Slots where no n-gram starts, or past the end of
# a short text, are zero-padded so that a single n-gram cannot dominate the score of a very short text.
WINDOW_SLOTS = WINDOW_CHARS * (SUBWORDS.longest - SUBWORDS.shortest + 1)
# Approximate maximum number of windows per class in a shard. Larger training sets use more shards.
SHARD_WINDOWS = 5_000

# The likelihood-ratio statistic at which a subword has a 50% probability of indicating toxicity.
_EVIDENCE_PRIOR_COUNT = 10
# With many labels even a small difference is significant, so test against this toxic-to-clean rate ratio instead.
_TOXIC_RATE_RATIO = 2
_BATCH_SIZE = 32
_EMBEDDING_LEARNING_RATE = 0.1
_SOFTMAX_LEARNING_RATES = (0.1, 0.5)
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings (one per hash bucket) and the softmax layer parameters."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability (0 to 1) of the highest-scoring window. Null is treated as empty text."""
        # With two classes only the logit difference matters, so each subword's contribution reduces to a scalar.
        bucket_logits = (
            self.embeddings @ np.diff(self.weights).astype(np.float32)
        ).ravel() / WINDOW_SLOTS
        bias = float(self.bias[1] - self.bias[0])

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    np.array(
                        [total for total, _ in _find_best_windows(texts, bucket_logits)]
                    )
                    + bias
                ).round(6)
            )

        return toxicity(utf8(text))


class SubwordBags(NamedTuple):
    """Sparse subword bags: the distinct ``buckets``, plus each subword's window index and index into ``buckets``."""

    buckets: np.ndarray
    windows: np.ndarray
    places: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int | None = None,
    n_dimensions: int = 4,
    n_steps: int = 400,
) -> ToxicityModel:
    """Train a toxicity model on all documents that appear in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Examples come from ``get_labelled_texts``, with near-duplicates removed. Every subword is trainable, with a
    learning rate scaled by the count-based probability that it indicates toxicity. Each text contributes its most
    likely toxic window, which for a clean text is the hardest negative. With only one class, all texts are assigned
    that class; with no labels, all score 0.5. Each shard trains for ``n_steps`` steps or one epoch, whichever is longer.
    """
    spark = docs.sparkSession
    with short_lived_shuffles(spark):
        labelled = materialize(get_labelled_texts(docs, labels, max_examples))
    examples = drop_near_duplicate_texts(spread(labelled), "toxic")
    # Each task produces a large count array, so cap the number of tasks at the number of cores.
    n_tasks = spark.sparkContext.defaultParallelism
    bucket_toxicity = sum_arrays(
        examples.coalesce(n_tasks),
        _count_document_frequencies,
        (2, 1 << SUBWORDS.bits),
        _compute_bucket_toxicity,
    )

    @arrow_udf("binary")
    def extract_window(texts: pa.Array) -> pa.Array:
        best_windows = (
            codes for _, codes in _find_best_windows(texts, bucket_toxicity)
        )
        return pa.array(
            [codes.tobytes().decode("utf-32-le").encode() for codes in best_windows],
            pa.binary(),
        )

    row_hash = xxhash64("text", "toxic").alias("draw")
    is_toxic = col("toxic")
    windows = examples.select(row_hash, extract_window("text").alias("text"), is_toxic)
    windows, class_sizes = materialize_with_metrics(
        windows, count_if(~is_toxic), count_if(is_toxic)
    )
    release(labelled)
    with short_lived_shuffles(spark):
        model = _fit_shards(
            _shard_windows(windows, *class_sizes),
            bucket_toxicity,
            n_dimensions,
            n_steps,
        )
    release(windows)
    return model


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int | None = None
) -> DataFrame:
    """Return the distinct ``(toxic, text)`` rows, optionally sampled to at most ``max_examples`` per class.

    Null labels and ids are ignored. If several texts share an id, only the lexicographically smallest is kept.
    """
    valid_labels = (
        labels.select("doc_id", (col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .distinct()
    )
    doc_ids = docs.groupBy("doc_id").agg((count("*") > 1).alias("is_shared"))
    selected_labels = valid_labels.join(doc_ids, "doc_id")
    if max_examples is not None:
        selected_labels = sample_per_class(
            selected_labels, "toxic", "doc_id", max_examples
        )
    selected_labels, (n_shared,) = materialize_with_metrics(
        selected_labels, count_if("is_shared")
    )
    examples = docs.select("doc_id", utf8("text").alias("text")).join(
        broadcast_if_small(selected_labels), "doc_id"
    )
    texts = examples.filter("NOT is_shared").select("toxic", "text")
    if n_shared:
        deduplicated = (
            examples.filter("is_shared")
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
        )
        texts = texts.union(deduplicated.drop("doc_id"))
    return texts.distinct()


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = TOXIC_SCORE
) -> DataFrame:
    """Keep the rows that score below ``max_score``, preserving all columns. Each row is scored independently."""
    return docs.filter(model.score("text") < max_score)


def compute_gradients(
    bags: SubwordBags,
    is_toxic: np.ndarray,
    vectors: np.ndarray,
    weights: np.ndarray,
    bias: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to ``vectors``, ``weights`` and ``bias``.

    ``vectors`` holds each bucket's contribution to a window's mean embedding.
    """
    n_windows = len(is_toxic)
    class_signs = np.array([-1, 1], vectors.dtype)
    weight_diff = weights @ class_signs
    logits = (
        np.bincount(bags.windows, (vectors @ weight_diff)[bags.places], n_windows)
        + bias @ class_signs
    )
    errors = (_sigmoid(logits) - is_toxic) / n_windows
    bucket_errors = np.bincount(bags.places, errors[bags.windows], len(vectors)).astype(
        vectors.dtype
    )
    return [
        np.outer(bucket_errors, weight_diff),
        np.outer(bucket_errors @ vectors, class_signs),
        errors.sum() * class_signs,
    ]


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield document frequencies per class and bucket. Bucket 0 occurs in every text, so it holds the class size."""
    counts = np.zeros((2, 1 << SUBWORDS.bits), np.int32)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    for label in (0, 1):
        for block in iter_text_blocks(batch["text"].filter(is_toxic == label)):
            key_prefixes = block.owners().astype(np.uint32) << SUBWORDS.bits
            keys = np.sort(
                np.concatenate(
                    [
                        key_prefixes | buckets
                        for buckets in SUBWORDS.buckets(block.codes)
                    ]
                )
            )
            keys = keys[np.append(True, keys[1:] != keys[:-1])]
            np.add.at(counts[label], keys % counts.shape[1], np.int32(1))
    yield counts


def _compute_bucket_toxicity(holders: np.ndarray) -> np.ndarray:
    """Estimate the probability that each bucket is much more frequent in toxic texts than in clean ones.

    ``holders`` contains the document frequencies per class and bucket. The result is 0 only for bucket 0.
    """
    weighted_sizes = holders[:, :1] * np.array([[1.0], [_TOXIC_RATE_RATIO]])
    overrepresented = np.flatnonzero(
        holders[1] * weighted_sizes[0] > holders[0] * weighted_sizes[1]
    )
    observed = holders[:, overrepresented]
    g_statistic = np.zeros(holders.shape[1], np.float32)
    expected = observed.sum(axis=0) * weighted_sizes / max(1, weighted_sizes.sum())
    g_statistic[overrepresented] = 2 * (
        observed * np.log(np.maximum(observed, 1) / expected)
    ).sum(axis=0)
    # With very few labels nothing is significant, so lower the threshold to still use the strongest subwords.
    probabilities = _sigmoid(
        g_statistic - min(_EVIDENCE_PRIOR_COUNT, g_statistic.max() / 2)
    )
    probabilities[0] = 0
    return probabilities


def _find_best_windows(
    texts: pa.Array, values: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """For each text, yield the maximum sliding-window sum of per-bucket ``values`` and that window's code points."""
    segments = []
    for block in iter_text_blocks(texts):
        block_scores = sum(
            values.take(buckets) for buckets in SUBWORDS.buckets(block.codes)
        )
        for start, end in zip(block.bounds.tolist(), block.bounds[1:].tolist()):
            segments.append((block_scores[start:end], block.codes[start:end]))
            if block.is_open and end == len(block_scores):
                continue
            scores, codes = map(np.concatenate, zip(*segments))
            prefix_sums = np.append(0, scores.cumsum(dtype=float))
            width = min(WINDOW_CHARS, len(scores))
            segments = []
            best_start = (prefix_sums[width:] - prefix_sums[:-width]).argmax()
            yield prefix_sums[best_start + width] - prefix_sums[best_start], codes[
                best_start : best_start + width
            ]


def _build_subword_bags(windows: pa.Array) -> SubwordBags:
    keys, window_offset = [], 0
    for block in iter_text_blocks(windows):
        window_indices = (block.owners() + window_offset).astype(np.uint32)
        keys += [
            (buckets * len(windows) + window_indices)[buckets > 0]
            for buckets in SUBWORDS.buckets(block.codes)
        ]
        window_offset += len(block.bounds) - 1
    buckets, window_indices = np.divmod(
        np.sort(np.concatenate(keys)).astype(np.int64), len(windows)
    )
    is_new_bucket = np.diff(buckets, prepend=0) > 0
    return SubwordBags(
        buckets[is_new_bucket], window_indices, np.cumsum(is_new_bucket) - 1
    )


def _shard_windows(windows: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Repartition the windows into one ``shard`` per partition, replicating minority-class splits to cover all shards."""
    n_clean_splits, n_toxic_splits = (
        max(1, -(-size // SHARD_WINDOWS)) for size in (n_clean, n_toxic)
    )
    n_splits = when(col("toxic"), n_toxic_splits).otherwise(n_clean_splits)
    n_shards = max(n_clean_splits, n_toxic_splits)
    shard_ids = sequence(
        pmod("draw", n_splits).cast("int"), lit(n_shards - 1), n_splits
    )
    return windows.withColumn("shard", explode(shard_ids)).repartitionById(
        n_shards, "shard"
    )


def _fit_shards(
    shards: DataFrame, lr_scales: np.ndarray, n_dimensions: int, n_steps: int
) -> ToxicityModel:
    """Train the shards in parallel from the same initialization and return a model that averages their logits.

    With two classes all embedding updates lie along the difference of the class weights, so an embedding can be
    represented by its contribution to the logit. Only that scalar is aggregated for each bucket.
    """

    def fit_shard(shard: pa.RecordBatch) -> list[np.ndarray]:
        model = _fit(
            shard["text"],
            shard["toxic"].to_numpy(zero_copy_only=False),
            lr_scales,
            n_dimensions,
            n_steps,
        )
        bucket_logits = (model.embeddings @ np.diff(model.weights)).ravel()
        return [
            np.concatenate(
                [[1], model.bias, model.weights.ravel(), bucket_logits], dtype=float
            )
        ]

    def average_params(total: np.ndarray) -> np.ndarray:
        return (total[1:] / max(1, total[0])).astype(np.float32)

    n_tasks = shards.sparkSession.sparkContext.defaultParallelism
    n_softmax_params = 2 + 2 * n_dimensions
    shards = shards.sortWithinPartitions("shard", "draw").coalesce(n_tasks)
    params = sum_arrays(
        shards,
        fit_shard,
        1 + n_softmax_params + len(lr_scales),
        average_params,
        by="shard",
    )
    bias, weights, bucket_logits = np.split(params, [2, n_softmax_params])
    weights = weights.reshape(n_dimensions, 2)
    return ToxicityModel(
        bucket_logits[:, None] * np.linalg.pinv(np.diff(weights)), weights, bias
    )


def _generate_batch_indices(
    n_rows: int, n_steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Return mini-batch row indices, shuffled per epoch, for ``n_steps`` steps or one epoch, whichever is longer."""
    n_samples = max(n_steps, -(-n_rows // _BATCH_SIZE)) * _BATCH_SIZE
    epochs = [rng.permutation(n_rows) for _ in range(-(-n_samples // n_rows))]
    return np.concatenate(epochs)[:n_samples].reshape(-1, _BATCH_SIZE)


def _fit(
    windows: pa.Array,
    is_toxic: np.ndarray,
    lr_scales: np.ndarray,
    n_dimensions: int,
    n_steps: int,
) -> ToxicityModel:
    """Minimize cross-entropy with mini-batch AdaGrad. Each step updates only the embeddings used by its batch."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(lr_scales), n_dimensions), np.float32)
    embedding_sq_grads = np.full(len(lr_scales), 1e-4, np.float32)
    weights = rng.normal(size=(n_dimensions, 2)).astype(np.float32)
    weights /= np.linalg.norm(np.diff(weights))
    softmax_params = (weights, np.zeros(2, np.float32))
    softmax_sq_grads = np.full(2, 1e-8)
    for rows in _generate_batch_indices(len(windows), n_steps, rng):
        bags = _build_subword_bags(windows.take(rows))
        dropout_mask = (
            rng.random((len(bags.buckets), 1), np.float32) >= _DROPOUT
        ) / np.float32(1 - _DROPOUT)
        vectors = embeddings.take(bags.buckets, axis=0)
        vector_grads, *softmax_grads = compute_gradients(
            bags, is_toxic[rows], vectors * dropout_mask, *softmax_params
        )
        vector_grads *= dropout_mask
        embedding_sq_grads[bags.buckets] += np.einsum(
            "ij,ij->i", vector_grads, vector_grads
        )
        step_sizes = (
            _EMBEDDING_LEARNING_RATE
            * lr_scales[bags.buckets]
            / np.sqrt(embedding_sq_grads[bags.buckets])
        )
        embeddings[bags.buckets] = vectors - step_sizes[:, None] * vector_grads
        softmax_sq_grads += [np.square(grad).sum() for grad in softmax_grads]
        for param, grad, step_size in zip(
            softmax_params,
            softmax_grads,
            _SOFTMAX_LEARNING_RATES / np.sqrt(softmax_sq_grads),
        ):
            param -= step_size * grad
    embeddings *= WINDOW_SLOTS
    return ToxicityModel(embeddings, *softmax_params)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
