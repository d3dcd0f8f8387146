"""Per-task decontamination: find candidate passages by cosine similarity, then verify their word overlap."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from basketmine.llm.passage_space import (
    PASSAGE_WORDS,
    STRIDE,
    PassageSpace,
    lookup_term_columns,
    pad_to_rows,
    deduplicate_within_rows,
)
from basketmine.llm.sparse import normalize_rows
from basketmine.llm.word_runs import WordNgramIndex
from basketmine.llm.words import hash_words

# Shorter items must match exactly, because changing one word makes them a different item.
MIN_PARAPHRASE_WORDS = 5

_CHARACTERS_PER_WORD = 3
_QUERY_WORDS = 2 * PASSAGE_WORDS
_PASSAGES_PER_BATCH = 1_024
_PAIRS_PER_BATCH = 4_096
_N_SLOTS = 2_048
# Common words can match an item's word order by chance. Meeting both thresholds rules out a chance match.
_STRONG_MATCH_OVERLAP = 0.7
_STRONG_MATCH_WORDS = 8


class LeakRules(NamedTuple):
    """Thresholds for selecting candidate passages and confirming them as leaks.

    Overlap is the fraction of an item's words in their longest common subsequence with the text around
    the passage, so it is independent of other documents. To rule out chance, a match of under 70% or under eight
    words must fit within twice the item's length and contain more than the benchmark's common words. A match
    below both thresholds also requires the exact answer.
    Items of over 64 words are also checked chunk by chunk, so that long excerpts are detected.

    An exact match of ``min_run`` consecutive words, or of an entire shorter item, is a leak regardless of
    cosine similarity and overlap. In scripts without spaces, three characters count as one word of such an n-gram.
    """

    min_cosine: float = 0.4
    min_overlap: float = 0.5
    min_overlap_with_answer: float = 0.5
    min_run: int = 13


class Leak(NamedTuple):
    """Evidence that a text contains a benchmark item."""

    item_id: int | None
    overlap: float
    has_answer: bool
    cosine: float
    is_short: bool


class BenchmarkItem(NamedTuple):
    """A benchmark item and its answer as word hashes. Scripts without spaces are tokenized by character."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray
    is_unspaced: bool
    is_short: bool


class _AlignmentTarget(NamedTuple):
    """An item or chunk to align against, with its item index (``number``) and common words (``fillers``)."""

    number: int
    item: BenchmarkItem
    fillers: np.ndarray

    @property
    def slack(self) -> int:
        """The maximum shift in word position allowed for a paraphrase."""
        return max(PASSAGE_WORDS, len(self.item.words) // 4)

    def region(self, words: np.ndarray, start: int) -> np.ndarray:
        """Return the slice of ``words`` to align against, given the target's approximate ``start``."""
        size = len(self.item.words)
        end = start + size + len(self.item.answer) + PASSAGE_WORDS + 2 * self.slack
        return words[max(0, start - min(size, _QUERY_WORDS) - self.slack) : max(0, end)]


class LeakSearch:
    """A search index over a bounded, non-empty set of items, split into queries at most two passages long."""

    def __init__(
        self, items: Sequence[BenchmarkItem], space: PassageSpace, rules: LeakRules
    ):
        self._space, self._rules = space, rules
        self._targets: list[_AlignmentTarget] = []
        # Per query: maps the index of each target containing it to its offset in that target.
        self._origins: list[dict[int, int]] = []
        # Per item: the index of its full-item target and the slice of its queries.
        self._wholes: list[tuple[int, slice]] = []
        ngram_lengths = [
            rules.min_run * (_CHARACTERS_PER_WORD if item.is_unspaced else 1)
            for item in items
        ]
        self._runs = WordNgramIndex([item.words for item in items], ngram_lengths)
        term_table = space.terms.table()
        queries = [
            query
            for item_idx, item in enumerate(items)
            for query in self._add_item(item_idx, item, term_table)
        ]
        strides = (
            deduplicate_within_rows(pad_to_rows([columns], STRIDE)[0])
            for columns in queries
        )
        self._queries = normalize_rows(
            np.array([space.vectors[terms.ravel()].sum(axis=0) for terms in strides])
        )
        self._lengths = np.array(list(map(len, queries)))
        # Map each term column's hash slot to a bitmask of the query positions holding words in that slot.
        self._slots = np.zeros((len(queries), _N_SLOTS), np.uint8)
        self._places = np.zeros((len(queries), _QUERY_WORDS + 1), np.uint64)
        for query_idx, columns in enumerate(queries):
            slots, mask_indices = np.unique(
                columns.astype(int) % _N_SLOTS, return_inverse=True
            )
            self._slots[query_idx, slots] = np.arange(1, len(slots) + 1)
            np.bitwise_or.at(
                self._places[query_idx],
                mask_indices + 1,
                1 << np.arange(len(columns), dtype=np.uint64),
            )

    def leaks(self, texts: pa.Array) -> Iterator[list[Leak]]:
        """Yield one list per text, in input order, with the best match for each item it contains."""
        term_table = self._space.terms.table()
        for block in hash_words(texts, split_unspaced=True):
            best_leaks = [{} for _ in block]
            for (text_idx, target_idx, start), cosine in self._candidates(
                block, term_table
            ).items():
                if leak := self._check(
                    block[text_idx], self._targets[target_idx], start, cosine
                ):
                    item_idx = self._targets[target_idx].number
                    best_leaks[text_idx][item_idx] = max(
                        leak,
                        best_leaks[text_idx].get(item_idx, leak),
                        key=lambda leak: leak[1:],
                    )
            for text_idx, item_idx, position, offset in self._runs.find(block):
                if item_idx not in best_leaks[text_idx]:
                    best_leaks[text_idx][item_idx] = self._describe_run(
                        block[text_idx], item_idx, position, offset, term_table
                    )
            yield from (
                [leaks[item_idx] for item_idx in sorted(leaks)] for leaks in best_leaks
            )

    def _add_item(
        self, item_idx: int, item: BenchmarkItem, term_table: np.ndarray
    ) -> list[np.ndarray]:
        """Register an item's alignment targets and query offsets, and return each query's term columns."""
        columns = lookup_term_columns(item.words, term_table)
        full_target_idx = len(self._targets)
        is_common = self._space.idf[columns] < self._space.idf[columns].max() / 2
        self._targets.append(_AlignmentTarget(item_idx, item, item.words[is_common]))
        chunks = np.array_split(
            np.arange(len(columns)), -(-len(columns) // _QUERY_WORDS)
        )
        self._wholes.append(
            (
                full_target_idx,
                slice(len(self._origins), len(self._origins) + len(chunks)),
            )
        )
        for positions in chunks:
            self._origins.append({full_target_idx: int(positions[0])})
            if len(chunks) > 1:
                self._origins[-1][len(self._targets)] = 0
                chunk = item._replace(
                    words=item.words[positions], answer=item.answer[:0]
                )
                self._targets.append(
                    _AlignmentTarget(item_idx, chunk, chunk.words[is_common[positions]])
                )
        return [columns[positions] for positions in chunks]

    def _candidates(
        self, texts: list[np.ndarray], term_table: np.ndarray
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per (text index, target index, approximate start in the text)."""
        terms, row_offsets = pad_to_rows(texts, STRIDE, min_rows=2)
        terms = lookup_term_columns(terms, term_table)
        row_to_text = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
        half_passages = deduplicate_within_rows(terms)
        slots = terms.astype(np.int32) % _N_SLOTS
        candidates = {}
        for rows, queries, cosines in self._near_passages(half_passages, row_to_text):
            mask = self._may_overlap(slots, row_to_text, rows, queries)
            for row, query, cosine in zip(
                rows[mask].tolist(), queries[mask].tolist(), cosines[mask].tolist()
            ):
                text_idx = row_to_text[row]
                for target_idx, offset in self._origins[query].items():
                    start = (row - row_offsets[text_idx]) * STRIDE - offset
                    key = (
                        text_idx,
                        target_idx,
                        start - start % self._targets[target_idx].slack,
                    )
                    candidates[key] = max(cosine, candidates.get(key, 0))
        return candidates

    def _near_passages(
        self, half_passages: np.ndarray, row_to_text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (rows, queries, cosines) for the two-row passages that are similar to a query."""
        for first_row in range(0, len(half_passages) - 1, _PASSAGES_PER_BATCH):
            batch_slice = slice(first_row, first_row + _PASSAGES_PER_BATCH + 1)
            sums = self._space.vectors.take(half_passages[batch_slice, 0], axis=0)
            for columns in half_passages[batch_slice].T[1:]:
                sums += self._space.vectors.take(columns, axis=0)
            is_passage = np.diff(row_to_text[batch_slice]) == 0
            cosines = (
                normalize_rows((sums[:-1] + sums[1:]) * is_passage[:, None])
                @ self._queries.T
            )
            similar_pairs = np.flatnonzero(cosines >= self._rules.min_cosine)
            for start in range(0, len(similar_pairs), _PAIRS_PER_BATCH):
                rows, queries = np.divmod(
                    similar_pairs[start : start + _PAIRS_PER_BATCH], len(self._queries)
                )
                yield first_row + rows, queries, cosines[rows, queries]

    def _may_overlap(
        self,
        slots: np.ndarray,
        row_to_text: np.ndarray,
        rows: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs whose query could reach the minimum overlap in the text around the passage.

        The check is vectorized over all pairs. Words that share a hash slot are treated as equal, so collisions
        can only overestimate the overlap.
        """
        lengths = self._lengths[queries]
        radii = -(-(lengths + 2 * PASSAGE_WORDS) // STRIDE)
        slot_offsets = queries * _N_SLOTS
        mask_offsets = queries * (_QUERY_WORDS + 1)
        unmatched = ~np.zeros(len(rows), np.uint64)
        for shift in range(-radii.max(), radii.max() + 2):
            shifted = np.clip(rows + shift, 0, len(slots) - 1)
            in_window = (
                (shifted == rows + shift)
                & (row_to_text[shifted] == row_to_text[rows])
                & (max(-shift, shift - 1) <= radii)
            )
            mask_indices = self._slots.take(slots[shifted].T + slot_offsets) * in_window
            for position_masks in self._places.take(mask_indices + mask_offsets):
                unmatched = _lcs_step(unmatched, position_masks)
        min_overlap = min(self._rules.min_overlap, self._rules.min_overlap_with_answer)
        return (np.bitwise_count(~unmatched) / lengths >= min_overlap) & (
            lengths >= MIN_PARAPHRASE_WORDS
        )

    def _check(
        self, words: np.ndarray, target: _AlignmentTarget, start: int, cosine: float
    ) -> Leak | None:
        item = target.item
        size = len(target.item.words)
        rules = self._rules
        region = target.region(words, start)
        lcs_length = longest_common_subsequence(item.words, region)
        if size <= _QUERY_WORDS and (
            lcs_length / size < _STRONG_MATCH_OVERLAP
            or lcs_length < _STRONG_MATCH_WORDS
        ):
            lcs_length = longest_common_subsequence(item.words, region, span=2 * size)
            n_informative = lcs_length - longest_common_subsequence(
                target.fillers, region, span=2 * size
            )
            if n_informative < (1 if lcs_length / size >= _STRONG_MATCH_OVERLAP else 2):
                return None
        overlap = lcs_length / size
        if overlap < min(rules.min_overlap, rules.min_overlap_with_answer):
            return None
        has_answer = _contains_phrase(region, item.answer)
        meets_threshold = overlap >= rules.min_overlap and (
            overlap >= _STRONG_MATCH_OVERLAP or lcs_length >= _STRONG_MATCH_WORDS
        )
        if not meets_threshold and not has_answer:
            return None
        return Leak(
            item.item_id,
            round(overlap, 4),
            has_answer,
            round(min(1, cosine), 3),
            item.is_short,
        )

    def _describe_run(
        self,
        words: np.ndarray,
        item_idx: int,
        position: int,
        offset: int,
        term_table: np.ndarray,
    ) -> Leak:
        """Build the ``Leak`` for an exact n-gram match at ``position`` in the text and ``offset`` in the item."""
        full_target_idx, query_slice = self._wholes[item_idx]
        item = self._targets[full_target_idx].item
        region = self._targets[full_target_idx].region(words, position - offset)
        overlap = longest_common_subsequence(item.words, region) / len(item.words)
        terms = deduplicate_within_rows(
            lookup_term_columns(
                pad_to_rows([words[position : position + PASSAGE_WORDS]], STRIDE)[0],
                term_table,
            )
        )
        passage = normalize_rows(
            self._space.vectors[terms.ravel()].sum(axis=0, keepdims=True)
        )
        cosine = float((passage @ self._queries[query_slice].T).max())
        has_answer = _contains_phrase(region, item.answer)
        return Leak(
            item.item_id,
            round(overlap, 4),
            has_answer,
            round(min(1, cosine), 3),
            item.is_short,
        )


def longest_common_subsequence(
    words: np.ndarray, other: np.ndarray, span: int | None = None
) -> int:
    """Return the LCS length of ``words`` and ``other``, limited to a ``span``-word window of ``other`` if given."""
    position_masks = {}
    for position, word in enumerate(words.tolist()):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    match_positions = [
        position
        for position, word in enumerate(other.tolist())
        if word in position_masks
    ]
    masks = [position_masks[word] for word in other[match_positions].tolist()]
    max_length = previous_end = 0
    for start, position in enumerate(match_positions):
        end = bisect_left(match_positions, position + (span or len(other)))
        if end > previous_end and end - start > max_length:
            max_length = max(
                max_length, (~reduce(_lcs_step, masks[start:end], -1)).bit_count()
            )
        previous_end = end
    return max_length


def _lcs_step(
    unmatched: int | np.ndarray, places: int | np.ndarray
) -> int | np.ndarray:
    """Advance bit-parallel LCS by one word (Hyyrö, 2004). The number of cleared bits is the current LCS length."""
    matches = unmatched & places
    return (unmatched + matches) | (unmatched - matches)


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    return 0 < len(phrase) <= len(words) and bool(
        (sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any()
    )
