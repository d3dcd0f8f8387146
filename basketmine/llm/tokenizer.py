"""Encode text as token ids using a Hugging Face ``tokenizers`` file or a SentencePiece model."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_CHUNK_CHARS = 1 << 16
_GROUP_CHARS = 4 << 20

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pre-tokenizer always starts a new word at a space followed by non-whitespace.
_SAFE_SPLIT_POINT = re.compile(r" (?=[!-~])")
# Safe characters have stable Unicode categories: tab, newlines, printable Latin, Cyrillic and common punctuation.
_UNSAFE_CHARS = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\u024f\u0400-\u045f\u2010-\u2027]")
_WORD_END, _WORD_END_ID = "\0", 1 << 31
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\u2581"


class Encoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The tokenizer file is read once, at construction. For plain byte-level BPE, text made of safe characters
    takes a fast path (about 10x faster) that encodes each distinct word once with ``tiktoken``.
    With ``special_as_text``, special token strings are encoded as regular text. ``id_type`` is
    the narrowest dtype that fits every token id.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        self._ranks = _merge_ranks(config)
        added_tokens = [
            token
            for token in config["added_tokens"]
            if not (special_as_text and token["special"])
        ]
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._needs_context = any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        self.id_type = _id_type(
            max(Tokenizer.from_str(self._definition).get_vocab().values())
        )

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, in input order."""
        encoded_chunks = chain.from_iterable(
            map(self._encode_group, self._groups(texts))
        )
        for _, text_chunks in groupby(encoded_chunks, itemgetter(0)):
            yield np.concatenate([ids for _, ids in text_chunks])

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        if self._ranks is None:
            raise ValueError(
                "only the tokens of a plain byte-level BPE stand for bytes"
            )
        token_to_id = self._ranks | {
            content.encode(): token_id for content, token_id in self._added_ids.items()
        }
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        return pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.large_binary(),
        )

    def _groups(self, texts: Iterable[str]) -> Iterator[list[tuple[int, str, bool]]]:
        """Yield size-bounded batches of ``(text_index, chunk, use_fast_path)`` tuples."""
        batch, n_chars = [], 0
        for text_index, text in enumerate(texts):
            for chunk, use_fast_path in self._divide(text):
                batch.append((text_index, chunk, use_fast_path))
                if (n_chars := n_chars + len(chunk)) >= _GROUP_CHARS:
                    yield batch
                    batch, n_chars = [], 0
        if batch:
            yield batch

    def _divide(self, text: str) -> Iterator[tuple[str, bool]]:
        """Split text into independently encodable chunks, first at added tokens and then at word boundaries."""
        parts = (
            self._added_token.split(text)
            if any(token in text for token in self._added_ids)
            else [text]
        )
        if self._ranks is None or (len(parts) > 1 and self._needs_context):
            yield text, False
            return
        for index, part in enumerate(parts):
            if index % 2:
                yield part, False
                continue
            for chunk in _iter_text_chunks(part):
                yield chunk, len(
                    chunk
                ) <= 2 * _CHUNK_CHARS and not _UNSAFE_CHARS.search(chunk)

    def _encode_group(
        self, batch: list[tuple[int, str, bool]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        fast_path_chunks = [
            chunk.encode() for _, chunk, use_fast_path in batch if use_fast_path
        ]
        fast_path_chunks = iter(
            _encode_by_word(
                fast_path_chunks,
                lambda _, next_bytes: next_bytes > ord(" "),
                self._encode_words,
            )
        )
        for text_index, chunk, use_fast_path in batch:
            ids = (
                next(fast_path_chunks)
                if use_fast_path
                else self._general.encode(chunk, add_special_tokens=False).ids
            )
            yield text_index, np.asarray(ids, np.uint32)

    def _encode_words(self, words: Sequence[str]) -> np.ndarray:
        return self._fast.encode_to_numpy(
            _WORD_END.join([*words, ""]), allowed_special="all"
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={_WORD_END: _WORD_END_ID},
        )


class PieceEncoder:
    """Encoder equivalent to ``SentencePieceProcessor.encode`` that encodes each distinct word once.

    The model must add a leading space, preserve all whitespace, and have no pieces that span word boundaries.
    """

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        preserves_whitespace = (
            self._model.normalize("a  b\t") == f"{_SPACE_MARK}a{2 * _SPACE_MARK}b\t"
        )
        if not preserves_whitespace or any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ):
            raise ValueError(f"the pieces of {path} do not spell a text word by word")
        self.id_type = _id_type(len(pieces) - 1)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        prefixed_texts = [
            f" {text}".replace(_SPACE_MARK, " ").encode() if text else b""
            for text in texts
        ]
        return _encode_by_word(
            prefixed_texts,
            lambda prev_bytes, _: prev_bytes != ord(" "),
            self._encode_words,
        )

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        tokens = []
        for token_id in range(self._model.vocab_size()):
            piece = self._model.id_to_piece(token_id)
            is_byte = self._model.is_byte(token_id)
            tokens.append(
                bytes.fromhex(piece[3:-1])
                if is_byte
                else piece.replace(_SPACE_MARK, " ").encode()
            )
        return pa.array(tokens, pa.large_binary())

    def _encode_words(self, words: Sequence[str]) -> np.ndarray:
        # The model restores the stripped leading space, except for empty input.
        space_ids = [self._model.piece_to_id(_SPACE_MARK)]
        encoded = self._model.encode([word[1:] for word in words], num_threads=1)
        return np.array(
            [
                token_id
                for ids in encoded
                for token_id in (*(ids or space_ids), _WORD_END_ID)
            ],
            np.uint32,
        )


def _id_type(max_id: int) -> np.dtype:
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _encode_by_word(
    texts: list[bytes],
    can_split: Callable[[np.ndarray, np.ndarray], np.ndarray],
    encode_words: Callable[[Sequence[str]], np.ndarray],
) -> list[np.ndarray]:
    """Return the token ids of each text, encoding each distinct word only once.

    A word starts at each space for which ``can_split`` is true, given the previous and next bytes. ``encode_words``
    must return the concatenated token ids of its words, with ``_WORD_END_ID`` after each word.
    """
    if not texts:
        return []
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & can_split(data[:-2], data[2:])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    words = words.dictionary_encode()

    dict_ids = encode_words(words.dictionary.to_numpy(zero_copy_only=False))
    dict_ends = np.flatnonzero(dict_ids == _WORD_END_ID).astype(np.int32)
    n_tokens = (np.diff(dict_ends, prepend=-1) - 1)[words.indices]
    ends = np.cumsum(n_tokens, dtype=np.int32)
    ids = dict_ids[
        np.repeat(dict_ends[words.indices] - ends, n_tokens)
        + np.arange(n_tokens.sum(), dtype=np.int32)
    ]
    return np.split(
        ids, np.append(0, ends)[np.searchsorted(word_offsets, text_offsets[1:-1])]
    )


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while split_point := _SAFE_SPLIT_POINT.search(text, start + _CHUNK_CHARS):
        yield text[start : split_point.start()]
        start = split_point.start()
    yield text[start:]


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order. Return None for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        return None
    # The tokenizer file stores printable bytes as is and maps the rest to code points starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
