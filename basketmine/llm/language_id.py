"""Nearest-centroid language identification.

Each text is represented as a unit TF-IDF vector of character n-grams. Spherical k-means fits several
centroids per language, so different scripts, dialects or genres need not be averaged into one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_distinct, xxhash64

from basketmine.llm.columns import or_empty, utf8
from basketmine.llm.fitting import sample_per_class, sum_arrays
from basketmine.llm.sparse import SPARSE_ROW_SCHEMA, to_dense, to_sparse, normalize_rows
from basketmine.llm.words import Subwords

UNDETERMINED = "und"
# Centroids are sent to every task and take 64 KB each.
MAX_CENTROIDS = 2_048

_NGRAMS = Subwords(shortest=1, longest=3, bits=14)
_N_FEATURES = 1 << _NGRAMS.bits
_MAX_ITERATIONS = 25
# A language's radius is this quantile of its training distances, plus this fraction of the remaining distance to 1.
_RADIUS_QUANTILE = 0.99
_RADIUS_MARGIN = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and unit centroids, with the language and rejection radius of each centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return ``(lang, score, rejected)``: the nearest centroid's language, cosine similarity and rejection flag.

        A text is rejected if its cosine distance exceeds the language's radius, which is typical of unknown
        languages. Ties are broken by language name. Returns ``("und", 0, true)`` if the text is null or
        has no letters, or if the model is empty.
        """
        centroids = np.vstack([self.centroids, np.zeros(_N_FEATURES, np.float32)])
        languages = [*self.languages, UNDETERMINED]
        radii = np.append(self.radii, 0)

        @arrow_udf("lang string, score double, rejected boolean")
        def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
            cosines = np.concatenate(
                [vectors @ centroids.T for vectors in _tf_idf_vectors(texts, self.idf)]
            )
            nearest = np.where(
                has_letter.to_numpy(zero_copy_only=False),
                cosines.argmax(axis=1),
                len(languages) - 1,
            )
            scores = (
                cosines[np.arange(len(nearest)), nearest]
                .astype(float)
                .clip(0, 1)
                .round(4)
            )
            fields = [
                pa.array(languages).take(nearest),
                scores,
                1 - scores > radii[nearest],
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "rejected"])

        return predict_language(utf8(text), _has_letter(text))


def train_languages(
    docs: DataFrame, n_centroids: int = 4, max_examples: int = 1_000
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows, including duplicates. Each language's ``n_centroids``
    centroids are fitted within a single task on up to ``max_examples`` distinct texts.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter("text")).select(
        "lang", utf8("text").alias("text")
    )
    n_languages = docs.agg(count_distinct("lang")).first()[0]
    if n_languages * n_centroids > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages of {n_centroids} centroids are more than {MAX_CENTROIDS} centroids"
        )
    doc_freqs = sum_arrays(
        labelled.select("text"), _count_document_frequencies, _N_FEATURES
    )
    idf = (np.log((1 + doc_freqs[0]) / (1 + doc_freqs)) + 1).astype(np.float32)

    @arrow_udf(SPARSE_ROW_SCHEMA)
    def vectorize(texts: pa.Array) -> pa.Array:
        return to_sparse(_tf_idf_vectors(texts, idf))

    def fit_centroids(examples: pa.Table) -> pa.Table:
        vectors = to_dense(
            examples.sort_by("draw")["vector"].combine_chunks(), _N_FEATURES
        )
        centroids = _spherical_k_means(vectors, n_centroids)
        distance_quantile = np.quantile(
            1 - (vectors @ centroids.T).max(axis=1), _RADIUS_QUANTILE
        )
        radius = float(distance_quantile + _RADIUS_MARGIN * (1 - distance_quantile))
        return pa.table(
            {
                "lang": examples["lang"][:1],
                "centroids": [centroids.tobytes()],
                "radius": [radius],
            }
        )

    sample = sample_per_class(labelled, "lang", "text", max_examples)
    sample = sample.select(
        "lang", xxhash64("text").alias("draw"), vectorize("text").alias("vector")
    )
    clusters = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids binary, radius double"
    )
    fitted = sorted(clusters.collect())
    centroid_rows = [
        row
        for row in fitted
        for _ in np.frombuffer(row.centroids, np.float32).reshape(-1, _N_FEATURES)
    ]
    centroids = np.frombuffer(
        b"".join(row.centroids for row in fitted), np.float32
    ).reshape(-1, _N_FEATURES)
    return LanguageModel(
        idf,
        centroids,
        [row.lang for row in centroid_rows],
        np.array([row.radius for row in centroid_rows]),
    )


def _has_letter(text: Column | str) -> Column:
    return or_empty(text).rlike(r"\p{L}")


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield n-gram document frequencies, storing the document count in the otherwise unused bucket 0."""
    for counts in _NGRAMS.count(batch["text"]):
        counts[:, 0] = 1
        yield np.count_nonzero(counts, axis=0)


def _tf_idf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield unit TF-IDF vectors. Square-root scaling keeps a few very common n-grams from dominating."""
    return (normalize_rows(np.sqrt(counts) * idf) for counts in _NGRAMS.count(texts))


def _spherical_k_means(vectors: np.ndarray, n_centroids: int) -> np.ndarray:
    """Fit unit centroids to unit vectors, which must be in random order. Empty clusters are dropped."""
    assignments = np.arange(len(vectors)) % n_centroids
    for _ in range(_MAX_ITERATIONS):
        centroids = normalize_rows(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32)
            @ vectors
        )
        assignments, previous_assignments = (vectors @ centroids.T).argmax(
            axis=1
        ), assignments
        if np.array_equal(assignments, previous_assignments):
            break
    return centroids
