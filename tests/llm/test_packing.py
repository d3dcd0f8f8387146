"""Test that packing preserves every token and uses no more sequences than greedy per-piece packing."""

import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketmine.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    shortest_pack_first,
)
from basketmine.llm.queries import TOKENIZER_FILE
from basketmine.llm.tokenizer import Encoder
from basketmine.sources.scratch import materialize
from tests.helpers import make_df, physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, prose, with_conflicting_columns


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(texts)] == expected


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text()
        | st.text(st.characters(max_codepoint=0x45F))
        | st.text("ab  's\n\r\t1é!—")
    )
)
def test_encoder_matches_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_encoder_matches_tokenizer_on_long_texts_and_special_tokens(
    encoders, monkeypatch
):
    monkeypatch.setattr("basketmine.llm.tokenizer._GROUP_CHARS", 100_000)
    assert_same_ids(
        encoders,
        ["", prose(0, 30_000), "ab" * 20_000, " " * 30_000 + "x", "a <|endoftext|> b"],
    )


def test_long_text_with_special_tokens_is_encoded_in_chunks():
    encoder = Encoder(tokenizer_path())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    chunk_lengths = []

    def encode_spy(text, **kwargs):
        chunk_lengths.append(len(text))
        return tokenizer.encode(text, **kwargs)

    encoder._general = SimpleNamespace(encode=encode_spy)
    text = (
        f"{prose(0, 40_000)} \U0001f600  <|endoftext|><|endoftext|> {prose(1, 40_000)}"
    )
    assert_same_ids((encoder, tokenizer), [text])
    assert 0 < max(chunk_lengths) < 70_000


def test_token_ids_use_16_bits_and_are_shuffled_only_for_assembly(spark):
    pieces = tokenize_into_pieces(
        make_df(spark, [(0, "one two three")], SCHEMA), tokenizer_path(), end_id=1
    )
    assert rows(pieces.selectExpr("length", "length(token_ids)")) == [(4, 8)]
    assert (
        physical_plan(assemble_sequences(pack_pieces(pieces), pad_id=0)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_out_of_vocabulary_end_id_widens_token_dtype(spark):
    pieces = tokenize_into_pieces(
        make_df(spark, [(0, ""), (1, None), (2, "")], SCHEMA),
        tokenizer_path(),
        end_id=70_000,
    )
    (sequence,) = assemble_sequences(
        pack_pieces(pieces, 5), pad_id=80_000, max_tokens=5
    ).collect()
    assert (
        np.frombuffer(sequence.token_ids, "<u4").tolist() == [70_000] * 3 + [80_000] * 2
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_packing_matches_per_piece_packing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        packs = sorted(
            [packs[0] + length, *packs[1:]]
            if packs and packs[0] + length <= 20
            else [length, *packs]
        )
    sequences = [
        pattern
        for pattern in shortest_pack_first(Counter(lengths), 20)
        for _ in range(pattern.n_sequences)
    ]
    assert sorted(sequence.n_tokens for sequence in sequences) == packs
    assert sorted(
        length
        for sequence in sequences
        for length, n in sequence.runs
        for _ in range(n)
    ) == sorted(lengths)


def test_documents_round_trip_through_packed_sequences(spark, any_limits):
    rng = random.Random(0)
    texts = [prose(i, rng.randint(1, 60)) for i in range(60)]
    data = [*enumerate([*EDGE_CASE_TEXTS, *texts, *["same"] * 80, prose(0, 2_000)])]
    data += [data[10], (None, "no id")]
    pieces = tokenize_into_pieces(
        make_df(spark, data, SCHEMA), tokenizer_path(), end_id=1, max_tokens=48
    )
    pieces = with_conflicting_columns(pieces.withColumnRenamed("start", "first"))
    packed = materialize(
        pack_pieces(pieces.withColumn("start", pieces["first"]), max_tokens=48)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=50_256, max_tokens=48).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_counts = Counter()
    lengths = defaultdict(list)
    for piece in packed.orderBy("offset").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")[
            piece.offset :
        ][: piece.length]
        token_counts.update(
            (piece.doc_id, position, token)
            for position, token in enumerate(ids.tolist(), piece.start)
        )
        assert piece.offset == sum(lengths[piece.sequence_id]) and (
            piece.key,
            piece.row,
        ) == ("own key", "own row")
        lengths[piece.sequence_id].append(piece.length)
    ids = [(doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in data]
    assert token_counts == Counter(
        (doc_id, position, token)
        for doc_id, tokens in ids
        for position, token in enumerate(tokens)
    )
    assert token_counts.total() >= 0.97 * 48 * len(sequences)
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.token_ids, "<u4")[sequence.n_tokens :].tolist()
        assert padding == (
            []
            if sequence.n_tokens.bit_count() == 1
            else [50_256] * (48 - sequence.n_tokens)
        )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                [(0, 0, 9), (1, 0, None), (2, 0, 8)],
                "doc_id int, start int, length int",
            ),
            8,
        )
