"""Test token alignment against the two underlying tokenizers and a byte-by-byte reference implementation."""

import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketmine.llm import alignment, diagonal
from basketmine.llm.alignment import (
    Alignments,
    align_tokens,
    count_links,
    summarize_alignments,
)
from basketmine.llm.commands import main
from basketmine.llm.diagonal import A_ENDS, B_ENDS, link_tokens, token_indices
from basketmine.llm.queries import PIECE_MODEL_FILE, TOKENIZER_FILE, alignment_report
from basketmine.llm.tokenizer import PieceEncoder
from basketmine.sources.scratch import materialize
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_reports import read_column

TRICKY_TEXTS = [
    "<|endoftext|> <s>x</s> <unk><0x41>",
    "a▁b",
    "  two  spaces  ",
    "a \n\n b\u00a0c ",
    "日本語のﬁＡ",
]


def tokenizer_paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    ]


@cache
def tokenizers():
    byte_level = Tokenizer.from_file(tokenizer_paths()[0])
    byte_level.encode_special_tokens = True
    return (
        byte_level,
        SentencePieceProcessor(model_file=tokenizer_paths()[1]),
        PieceEncoder(tokenizer_paths()[1]),
    )


def brute_force_links(a_lengths, b_lengths):
    """Return the index pairs of tokens whose byte ranges overlap."""
    byte_to_token = (
        [i for i, size in enumerate(lengths) for _ in range(size)]
        for lengths in (a_lengths, b_lengths)
    )
    return sorted(set(zip(*byte_to_token, strict=True)))


def brute_force_alignment(text):
    """Return a text's linked token id pairs and the token ids in each alignment group."""
    byte_level, model, _ = tokenizers()
    if not text or "▁" in text:
        return [], []
    a_encoding = byte_level.encode(f" {text}", add_special_tokens=False)
    b_ids = model.encode(text)
    a_ids = a_encoding.ids
    a_lengths = list(map(len, a_encoding.tokens))
    b_lengths = [
        1 if model.is_byte(n) else len(model.id_to_piece(n).replace("▁", " ").encode())
        for n in b_ids
    ]
    shared_boundaries = sorted(set(accumulate(a_lengths)) & set(accumulate(b_lengths)))
    groups = [([], []) for _ in shared_boundaries]
    for side, (ids, lengths) in enumerate([(a_ids, a_lengths), (b_ids, b_lengths)]):
        for token_id, group_index in zip(
            ids, np.searchsorted(shared_boundaries, list(accumulate(lengths)))
        ):
            groups[group_index][side].append(str(token_id))
    return [
        (a_ids[i], b_ids[j]) for i, j in brute_force_links(a_lengths, b_lengths)
    ], groups


def brute_report(docs):
    aligned = [(doc_id, *brute_force_alignment(text)) for doc_id, text in docs]
    counts = Counter(pair for _, pairs, _ in aligned for pair in pairs)
    max_counts = Counter()
    report = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, pairs, groups in aligned:
        n_tokens = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
        serialized = ";".join("|".join(map(",".join, group)) for group in groups)
        digest = serialized and sha256(serialized.encode()).hexdigest()
        report[
            doc_id,
            *n_tokens,
            len(groups),
            len(pairs),
            n_best,
            sum(map(counts.get, pairs)),
            digest,
        ] += 1
    return report


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from([A_ENDS, B_ENDS, 3]), st.integers(1, 40))),
    st.sampled_from([2, 7, 127]),
)
def test_link_tokens_matches_brute_force(runs, lane_tokens):
    boundary_flags = np.array(
        [*(flag for flag, length in runs for _ in range(length)), 3]
    )
    a_ends, b_ends = (
        np.flatnonzero(boundary_flags & side) + 1 for side in (A_ENDS, B_ENDS)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(diagonal, "_LANE_TOKENS", lane_tokens)
        patch.setattr(diagonal, "_WIDEST_WINDOW", 16)
        links = link_tokens(a_ends, b_ends)
    actual = list(zip(token_indices(links, A_ENDS), token_indices(links, B_ENDS)))
    assert actual == brute_force_links(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )


def test_matching_boundaries_need_logarithmic_probe_count(monkeypatch):
    widths, view = [], diagonal.sliding_window_view
    monkeypatch.setattr(
        diagonal,
        "sliding_window_view",
        lambda ends, width: widths.append(width) or view(ends, width),
    )
    monkeypatch.setattr(diagonal, "_LANE_TOKENS", 10_000)
    assert (link_tokens(np.arange(1, 1_000), np.arange(1, 1_000)) == 3).all()
    assert widths[::2] == [4, 8, 16, 32, 64, 128, 256, 512]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("ab  ▁\n\t1é!")))
def test_piece_encoder_matches_sentencepiece(texts):
    _, model, encoder = tokenizers()
    assert [ids.tolist() for ids in encoder.encode(texts)] == [
        model.encode(text) for text in texts
    ]


@pytest.mark.parametrize("max_pairs", [1_000_000, 40, 1])
def test_edge_cases_match_brute_force_across_broadcast_limits(
    spark, monkeypatch, max_pairs
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", max_pairs)
    monkeypatch.setattr(alignment, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(alignment, "_BLOCK_LINKS", 100)
    data = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *TRICKY_TEXTS,
                prose(0, 20_000),
                "ab" * 3_000,
                *map(prose, range(9), range(9)),
            ]
        )
    )
    data += [data[6], (6, "same id"), (None, "no id"), (None, None)]
    aligned = materialize(
        align_tokens(
            with_conflicting_columns(make_df(spark, data, SCHEMA)), *tokenizer_paths()
        )
    )
    assert Counter(
        map(tuple, summarize_alignments(aligned, count_links(aligned)).collect())
    ) == brute_report(data)


def test_handles_invalid_utf8_and_empty_input(spark):
    malformed = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61ff")).cast("string").alias("text")
    )
    for docs, expected in [
        (malformed, [(0, 0, 0, 0, 0, 0, 0, "")]),
        (documents(spark, []), []),
    ]:
        aligned = align_tokens(docs, *tokenizer_paths())
        assert rows(summarize_alignments(aligned, count_links(aligned))) == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            tokenizer_paths()[1],
        )


def test_report_on_documents_table_matches_brute_force(spark, small_tables):
    expected = brute_report(read_column(small_tables, "documents", "text").items())
    assert (
        Counter(map(tuple, alignment_report(spark, small_tables).collect())) == expected
    )


def test_align_tokens_command_output_round_trips(spark, tmp_path):
    text = "Unbelievably, tokenizers disagree 12345 times"
    documents(spark, [text, text]).write.parquet(f"{tmp_path}/docs")
    options = [
        "--tokenizer",
        tokenizer_paths()[0],
        "--piece-model",
        tokenizer_paths()[1],
    ]
    assert main(["align-tokens", f"{tmp_path}/docs", f"{tmp_path}/out", *options]) == 0
    actual = Alignments.of(spark.read.parquet(f"{tmp_path}/out/documents").toArrow())
    assert actual.b_ids.tolist() == tokenizers()[1].encode(text) * 2
    expected = sorted(
        (*pair, count)
        for pair, count in Counter(brute_force_alignment(text)[0] * 2).items()
    )
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out/pairs"), "a_id", "b_id", "n_links")
        == expected
    )
