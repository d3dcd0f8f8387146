"""Tokenization of UTF-8 text batches into words or character n-grams, in blocks of bounded size."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BLOCK_CHARS = 1 << 17
_MAX_TEXTS_PER_BLOCK = 128
_WHITE_SPACE = re.compile(rb"\s")

# Code point ranges of scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3000, 0x3130),
    (0x31F0, 0xA000),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x20000, 0x40000),
)

# Odd multipliers for hashing, and the inverse of the first modulo 2 ** 32.
_HASH_BASE = 0x9E3779B1
_MIX_MULTIPLIER = 0x85EBCA6B
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 32)


class TextBlock(NamedTuple):
    """Consecutive texts as case-folded code points, with everything but letters, marks and digits mapped to 0.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, which starts and ends with a 0. If ``is_open``
    is true, the last text continues as the first text of the next block.
    """

    codes: np.ndarray
    bounds: np.ndarray
    is_open: bool

    def owners(self) -> np.ndarray:
        """Return, for each code point, the index of its text within the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Subwords(NamedTuple):
    """Feature hasher that maps character n-grams of words, including word boundary markers, to ``bits`` bits."""

    shortest: int
    longest: int
    bits: int

    def buckets(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket of the n-gram starting at each position, or 0 if none does."""
        padded = np.pad(codes, (0, self.longest))
        in_word = padded > 0
        hashes = np.zeros_like(codes)
        for length in range(1, self.longest + 1):
            last_chars = slice(length - 1, length - 1 + len(codes))
            hashes = _mix_hashes(hashes + padded[last_chars] + 1)
            if length == 1:
                is_valid = in_word[last_chars]
            elif length == 2:
                is_valid = is_valid | in_word[last_chars]
            else:
                is_valid = (
                    is_valid & in_word[last_chars.start - 1 : last_chars.stop - 1]
                )
            if length >= self.shortest:
                yield np.maximum(hashes >> 32 - self.bits, 1) * is_valid

    def count(
        self, texts: pa.Array, columns: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield n-gram count matrices with one row per text, in input order. Column 0 is always zero.

        There is one column per bucket, unless ``columns`` maps the buckets to fewer columns.
        """
        n_columns = 1 << self.bits if columns is None else int(columns.max()) + 1
        pending_counts = 0
        for block in iter_text_blocks(texts):
            flat_indices = block.owners() * n_columns
            flat_indices = [
                flat_indices + (buckets if columns is None else columns.take(buckets))
                for buckets in self.buckets(block.codes)
            ]
            counts = np.bincount(
                np.concatenate(flat_indices),
                minlength=(len(block.bounds) - 1) * n_columns,
            )
            counts = counts.reshape(-1, n_columns).astype(np.float32)
            counts[:, 0] = 0
            counts[0] += pending_counts
            pending_counts = counts[-1] if block.is_open else 0
            yield counts[:-1] if block.is_open else counts


def iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Yield ``texts`` in blocks. A span without whitespace that exceeds the block size is split into several words."""
    code_lookup = np.zeros(0, np.uint32)
    for segments, is_open in _batch_segments(
        segment for text in texts for segment in _split_at_word_boundaries(text.as_py())
    ):
        codes = np.frombuffer(f" {'  '.join(segments)} ".encode("utf-32-le"), np.uint32)
        if new_codes := range(len(code_lookup), int(codes.max()) + 1):
            new_entries = [
                code if unicodedata.category(chr(code))[0] in "LMN" else 0
                for code in new_codes
            ]
            code_lookup = np.concatenate(
                [code_lookup, np.array(new_entries, np.uint32)]
            )
        yield TextBlock(
            code_lookup.take(codes),
            np.cumsum([0] + [len(segment) + 2 for segment in segments]),
            is_open,
        )


def hash_words(
    texts: pa.Array, split_unspaced: bool = False
) -> Iterator[list[np.ndarray]]:
    """Yield lists with one array of 32-bit word hashes per text, in input order, ignoring case and punctuation.

    With ``split_unspaced``, each character of a script without spaces, such as Chinese, is treated as a word.
    """
    max_block_size = _BLOCK_CHARS + 2 * _MAX_TEXTS_PER_BLOCK
    powers, inverse_powers = (
        np.full(max_block_size, base, np.uint32).cumprod(dtype=np.uint32)
        for base in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
    pending = []
    for block in iter_text_blocks(texts):
        in_word = block.codes > 0
        is_start = in_word[1:] > in_word[:-1]
        if split_unspaced and block.codes.max() >= _UNSPACED_SCRIPT_RANGES[0][0]:
            is_unspaced = (
                np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), block.codes, "right")
                % 2
                == 1
            )
            is_start |= in_word[1:] & (is_unspaced[1:] | is_unspaced[:-1])
        starts = np.flatnonzero(is_start) + 1
        terms = _mix_hashes(block.codes) * powers[: len(block.codes)]
        hashes = _mix_hashes(
            np.add.reduceat(terms, starts, dtype=np.uint32) * inverse_powers[starts]
        )
        words = np.split(hashes, np.searchsorted(starts, block.bounds[1:-1]))
        tail = [words.pop()] if block.is_open else []
        if words and pending:
            words[0], pending = np.concatenate([*pending, words[0]]), []
        pending += tail
        yield words


def split_words(text: bytes) -> Iterator[list[bytes]]:
    """Split ``text`` on ASCII whitespace, yielding token lists that each cover about one block."""
    start = 0
    while start < len(text):
        match = _WHITE_SPACE.search(text, start + _BLOCK_CHARS)
        end = match.end() if match else len(text)
        yield text[start:end].split()
        start = end


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(_HASH_BASE)
    return (values ^ values >> 15) * np.uint32(_MIX_MULTIPLIER)


def _split_at_word_boundaries(encoded: bytes) -> Iterator[tuple[str, bool]]:
    """Decode and case-fold a text, then split it at word boundaries into ``(segment, has_more)`` pairs."""
    text, start = encoded.decode(errors="replace").casefold(), 0
    while (limit := start + _BLOCK_CHARS) < len(text):
        end = (
            max(text.rfind(separator, start, limit) for separator in " \t\n") + 1
            or limit
        )
        yield text[start:end], True
        start = end
    yield text[start:], False


def _batch_segments(
    segments: Iterable[tuple[str, bool]],
) -> Iterator[tuple[list[str], bool]]:
    batch, n_chars = [], 0
    for segment, has_more in segments:
        if n_chars + len(segment) > _BLOCK_CHARS or len(batch) == _MAX_TEXTS_PER_BLOCK:
            yield batch, False
            batch, n_chars = [], 0
        batch.append(segment)
        n_chars += len(segment)
        if has_more:
            yield batch, True
            batch, n_chars = [], 0
    if batch:
        yield batch, False
