"""Exact word n-gram matching between texts and a bounded set of sources."""

from collections.abc import Iterator, Sequence

import numpy as np

_SEED_LENGTHS = (1, 2, 4, 8)
_FILTER_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordNgramIndex:
    """Index of all word n-grams in the sources, with n set per source by ``lengths``. A shorter source is one n-gram."""

    def __init__(self, sources: Sequence[np.ndarray], lengths: Sequence[int]):
        self._sources, self._lengths = sources, lengths
        # Maps each seed (n-gram prefix) length to the sorted seed hashes, their source indices and their offsets.
        self._runs: dict[int, np.ndarray] = {}
        entries = {}
        for source_idx, words in enumerate(sources):
            if n_words := min(lengths[source_idx], len(words)):
                seed_length = max(
                    length for length in _SEED_LENGTHS if length <= n_words
                )
                hashes = _hash_word_ngrams(words, seed_length)[
                    : len(words) - n_words + 1
                ]
                offsets = np.arange(len(hashes), dtype=np.uint64)
                entries.setdefault(seed_length, []).append(
                    np.stack([hashes, np.full_like(hashes, source_idx), offsets])
                )
        for seed_length, chunks in entries.items():
            ngrams = np.hstack(chunks)
            self._runs[seed_length] = ngrams.take(ngrams[0].argsort(), axis=1)

    def find(self, texts: Sequence[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text index, source index, text offset, source offset)`` for every matching n-gram."""
        if not texts:
            return
        words = np.concatenate(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        for seed_length, ngrams in self._runs.items():
            hashes, prefilter = _hash_word_ngrams(words, seed_length), np.zeros(
                1 << _FILTER_BITS, bool
            )
            prefilter[ngrams[0] >> 64 - _FILTER_BITS] = True
            positions = np.flatnonzero(prefilter[hashes >> 64 - _FILTER_BITS])
            starts, ends = (
                np.searchsorted(ngrams[0], hashes[positions], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(bounds, positions, "right") - 1
            candidates = np.column_stack(
                [text_indices, positions - bounds[text_indices], starts, ends]
            )[starts < ends]
            for text_idx, text_offset, start, end in candidates.tolist():
                for source_idx, source_offset in ngrams[1:, start:end].T.tolist():
                    ngram = self._sources[source_idx][
                        source_offset : source_offset + self._lengths[source_idx]
                    ]
                    if (
                        texts[text_idx][
                            text_offset : text_offset + len(ngram)
                        ].tobytes()
                        == ngram.tobytes()
                    ):
                        yield text_idx, source_idx, text_offset, source_offset


def _hash_word_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` consecutive words."""
    hashes = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for offset in range(size):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
