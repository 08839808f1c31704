"""Test tokenization, first-fit decreasing packing, and the document-to-sequence round trip."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtlake.llm import packing
from courtlake.llm.settings import get_tokenizer_path
from courtlake.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset

LENGTHS_SCHEMA = "doc_id bigint, start bigint, length bigint, offset string"
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\r\n", " ", "'s", "'LL", "<|endoftext|>", "12"]
)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_text(encoding="utf-8"))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(FRAGMENTS | st.text(max_size=6)).map("".join))
def test_fast_encoder_matches_reference_tokenizer(encoder, text):
    assert encoder.faster and encoder.encode(text).tolist() == reference_token_ids(
        encoder.tokenizer, text
    )


def test_encoder_handles_long_whitespace_runs_and_other_tokenizers(encoder):
    text = "a" + " " * 1_200_000 + "b"
    assert encoder.encode(text).tolist() == reference_token_ids(encoder.tokenizer, text)
    word_bpe = Encoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    )
    assert word_bpe.encode("Two  Words").tolist() == reference_token_ids(
        word_bpe.tokenizer, "Two  Words"
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert packing.first_fit(lengths, 20) == expected


def test_first_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="exceeds"):
        packing.first_fit([21], 20)


def test_packs_every_token_exactly_once_on_edge_cases(odd_documents, encoder):
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(odd_documents, get_tokenizer_path()), 1024, 40
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    actual, lengths = Counter(), defaultdict(list)
    for piece in packed.orderBy("offset").collect():
        assert piece.offset == sum(lengths[piece.sequence_id])
        lengths[piece.sequence_id].append(piece.length)
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, *ids.tolist()] += 1

    documents = [
        (doc_id, [*reference_token_ids(encoder.tokenizer, text), 0])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 1024])
        for doc_id, ids in documents
        for start in range(0, len(ids), 1024)
    )
    for sequence_id, sequence in sequences.items():
        num_tokens = sum(sequence.piece_lengths)
        assert sequence.piece_lengths == lengths[sequence_id] and num_tokens <= 1024
        assert len(sequence.ids) == 4 * (
            num_tokens if num_tokens.bit_count() == 1 else 1024
        )


def test_packing_has_low_padding_and_is_independent_of_partitioning(table):
    rng = random.Random(0)
    pieces = table(
        [(n, 0, rng.randint(1, 100), "replaced") for n in range(6000)], LENGTHS_SCHEMA
    )
    packed = collect_multiset(packing.pack_pieces(pieces, 100, 2000))
    assert packed == collect_multiset(
        packing.pack_pieces(pieces.repartition(5), 100, 2000)
    )
    assert (
        sum(row[2] for row in packed) / (100 * len({row[-1] for row in packed})) > 0.98
    )


def test_hot_key_is_split_across_packing_groups(table, small_blocks):
    packed = packing.pack_pieces(
        table([(None, 0, 1, None)] * 2000, LENGTHS_SCHEMA), 1024, 200
    )
    assert max(collect_multiset(packed, "sequence_id").values()) < 300
