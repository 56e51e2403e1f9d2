"""Tests that packed sequences contain every token of every document exactly once."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsentry.llm import tokens
from cardsentry.llm.packing import pack_sequences, pieces
from cardsentry.llm.tokens import ID_TYPE, Encoder
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, prose

END, PAD = 2, 7


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


def load(filename: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / filename))


@pytest.fixture(scope="module")
def tokenizer():
    return load("word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 200)
    reference_tokenizer = load(name)
    encoder = Encoder.load(name)
    fragments = st.sampled_from(
        [" ", "\n", "\xa0", "'s", "'", "İ", "Σ", "\u0301", "12", "...", "<|endoftext|>"]
    )

    @settings(database=None, deadline=None)
    @given(st.lists(st.lists(fragments | st.text(max_size=4)).map("".join), max_size=4))
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            list(map(unpacked, encoder.encode([text.encode() for text in texts])))
            == expected
        )

    assert_matches_reference()


@pytest.mark.parametrize("length", [24, 4096])
def test_packing_concatenates_documents_and_splits_at_sequence_length(
    spark, tokenizer, length
):
    rows = edge_case_rows(long_words=40_000) + [(n, prose(n, n)) for n in range(60)]
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        for _, text in rows
    ]
    packed_df = pack_sequences(
        documents(spark, rows), Encoder(tokenizer), END, length, PAD
    )

    sequences = packed_df.orderBy("sequence_id").collect()
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {length}
    token_stream = [
        token
        for sequence in sequences
        for token in unpacked(sequence.input_ids)[: sequence.n_tokens]
    ]
    assert token_stream == [token for ids in expected_ids for token in ids]

    expected_pieces, position = [], 0
    for (doc_id, _), ids in zip(rows, expected_ids):
        start = 0
        while start < len(ids):
            sequence_id, offset = divmod(position + start, length)
            piece = ids[start : start + length - offset]
            expected_pieces.append(
                (sequence_id, doc_id, start, len(piece), len(ids), offset, piece)
            )
            start += len(piece)
        position += len(ids)
    assert_same_rows(
        [(*piece[:-1], unpacked(piece.ids)) for piece in pieces(packed_df).collect()],
        expected_pieces,
    )


@pytest.mark.parametrize(
    "n_docs, sequences",
    [(0, []), (3, [[END] * 3 + [PAD] * 3]), (10, [[END] * 6, [END] * 4])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, n_docs, sequences
):
    packed_df = pack_sequences(
        documents(spark, [(n, None) for n in range(n_docs)]),
        Encoder(tokenizer),
        END,
        6,
        PAD,
    )
    assert [unpacked(row.input_ids) for row in sorted(packed_df.collect())] == sequences
