"""Tests for packing documents into sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flowloom.errors import InputError
from flowloom.llm import queries
from flowloom.llm.bin_slack import solve_subset_sum, plan_sequences
from flowloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from flowloom.runtime.staging import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_tokenizer_edge_cases,
    make_corpus,
    load_sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import sample_dir

TOKENIZER = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True

histograms = st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4)


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(histograms, st.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(available, capacity):
    subset = solve_subset_sum(available, capacity)
    sums = map(
        sum,
        product(
            *(
                range(0, length * count + 1, length)
                for length, count in available.items()
            )
        ),
    )
    assert sum(subset.elements()) == max(total for total in sums if total <= capacity)
    assert subset <= Counter(available)


@given(histograms)
def test_plan_uses_each_piece_exactly_once(histogram):
    used = Counter()
    for pattern, repeats in plan_sequences(histogram, 30):
        assert sum(pattern.elements()) <= 30
        used.update(list(pattern.elements()) * repeats)
    assert used == Counter(histogram)


def test_minimum_bin_slack_outperforms_first_fit_decreasing():
    assert list(plan_sequences({4: 2 * 10**9, 3: 4 * 10**9}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**9)
    ]


def test_documents_round_trip_through_packed_sequences(spark, either_plan):
    texts = EDGE_CASE_TEXTS + make_tokenizer_edge_cases(60) + [" the" * 63, " the" * 64]
    docs = with_conflicting_columns(make_corpus(spark, texts), "length", "ids")
    packed = pack_pieces(
        tokenize_and_split(
            docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=64
        ),
        64,
    )
    pieces = sorted(packed.collect())
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 50256, 64).collect()
    }
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4").tolist()
        unpadded_length = sum(sequences[piece.sequence_id].lengths)
        assert token_ids[unpadded_length:] == [50256] * (64 - unpadded_length)
        restored[piece.doc_id] += token_ids[piece.offset : piece.offset + piece.length]
    assert list(restored.values()) == [reference_token_ids(text) for text in texts]
    assert max(sequence_lengths(pieces)) == 64


def test_handles_duplicate_rows_null_ids_and_very_long_text(spark):
    docs = make_corpus(
        spark, ["a b", "a b", None, " the" * 600_000], ids=[1, 1, None, 2]
    )
    pieces = tokenize_and_split(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    packed = pack_pieces(
        with_conflicting_columns(pieces, "offset", "number", "size", "row")
    ).collect()
    assert Counter((piece.doc_id, piece.doc_tokens) for piece in packed) == {
        (1, 3): 2,
        (None, 1): 1,
        (2, 600_001): 293,
    }
    assert sorted(sequence_lengths(packed)) == [600_001 % 2048 + 7] + [2048] * 292


def test_handles_empty_corpus_and_rejects_invalid_input(spark):
    assert queries.build_packing_manifest(make_corpus(spark, [])).count() == 0
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(local_table(spark, [(0,), (None,), (2049,), (5,)], "length long"))
    with pytest.raises(InputError, match="byte-level"):
        tokenize_and_split(
            make_corpus(spark, []), tokenizer_file("word_bpe_49k.json"), end_id=1
        )


def test_job_packs_all_tokens_with_little_padding(spark):
    token_ids_by_doc = {
        doc["doc_id"]: np.array(reference_token_ids(doc["text"]), "<u4")
        for doc in load_sample_rows("documents")
    }
    pieces = queries.packed_sequences(spark, sample_dir("sf0.01")).collect()
    expected = {
        (
            doc_id,
            start,
            len(token_ids[start : start + 2048]),
            zlib.crc32(token_ids[start : start + 2048]),
            len(token_ids),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
        for start in range(0, len(token_ids), 2048)
    }
    assert sorted(tuple(piece)[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
