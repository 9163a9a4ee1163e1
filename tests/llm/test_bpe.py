"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    merge_chunk_boundaries,
)
from flowloom.llm.merges import BpeMerger
from flowloom.runtime.staging import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_tokenizer_edge_cases,
    make_corpus,
    load_sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import collect_column, sample_dir

VOCABULARY = Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)
MERGER = BpeMerger(VOCABULARY.ranks)

# With the second pattern, a chunk that starts inside a long number may never realign with the true boundaries.
patterns = st.sampled_from(
    [SPLIT_PATTERN, SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")]
).map(regex.compile)


@given(
    st.text("'lsa 1\n!", max_size=60), st.integers(1, 9), st.integers(0, 9), patterns
)
def test_merged_chunk_boundaries_match_unchunked_text(
    text, chunk_size, overlap, pattern
):
    starts = range(0, len(text), chunk_size)
    chunks = [
        (
            start,
            list(map(len, pattern.findall(text[start : start + chunk_size + overlap]))),
        )
        for start in starts
    ]
    assert merge_chunk_boundaries(text, chunks, pattern) == list(
        accumulate(map(len, pattern.findall(text)), initial=0)
    )


@settings(deadline=None)
@given(st.lists(st.text("aeinstß字", min_size=1, max_size=12)), st.integers(1, 12))
def test_merges_short_and_long_pieces_by_rank(words, repeats):
    words = words + [word * repeats for word in words]
    merged = MERGER.encode(pa.array([word.encode() for word in words], pa.binary()))
    assert merged.to_pylist() == list(map(REFERENCE_ENCODING.encode_ordinary, words))


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(16_384, 256), (20, 8), (7, 0)])
def test_encoding_is_independent_of_chunking_and_round_trips(
    spark, chunk_chars, overlap
):
    texts = EDGE_CASE_TEXTS + make_tokenizer_edge_cases(80)
    rows = sorted(
        decode(
            encode(make_corpus(spark, texts), VOCABULARY, chunk_chars, overlap),
            VOCABULARY,
        ).collect()
    )
    assert [row.ids for row in rows] == [
        REFERENCE_ENCODING.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_handles_duplicate_rows_null_ids_and_very_long_texts(spark):
    texts = [
        "It's a long text. " * 130_000,
        "x" * 40_000,
        "x" * 40_000,
        "one " * 9000,
        "two " * 9000,
    ]
    doc_ids = [1, 2, 2, None, None]
    rows = encode(
        with_conflicting_columns(
            make_corpus(spark, texts, doc_ids), "ids", "start", "tag"
        ),
        VOCABULARY,
    ).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        zip(doc_ids, map(REFERENCE_ENCODING.encode_ordinary, texts)), key=str
    )


def test_decodes_unknown_ids_to_null_and_partial_characters_to_bytes(spark):
    token_id_lists = [
        None,
        [],
        [-1],
        [50_256],
        [0, None],
        [VOCABULARY.ranks[b"\xc3"], 0],
    ]
    encoded = local_table(
        spark, enumerate(token_id_lists), "doc_id long, ids array<int>"
    )
    assert collect_column(decode(encoded, VOCABULARY), "decoded", by="doc_id") == [
        None,
        b"",
        None,
        None,
        None,
        b"\xc3!",
    ]
    assert (
        decode(encode(make_corpus(spark, []), VOCABULARY), VOCABULARY).collect() == []
    )


def test_job_matches_tiktoken(spark):
    def build_expected_row(doc):
        token_ids = REFERENCE_ENCODING.encode_ordinary(doc["text"])
        contents = (" ".join(map(str, token_ids)), doc["text"])
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(content.encode()).hexdigest() for content in contents),
        )

    rows = queries.token_round_trip(spark, sample_dir("sf0.01")).collect()
    assert sorted(rows) == sorted(
        map(build_expected_row, load_sample_rows("documents"))
    )
