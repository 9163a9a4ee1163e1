"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

Long texts are split at arbitrary character offsets into overlapping chunks, which are pre-tokenized in parallel.
A chunk may start inside a pre-token, so its first boundaries can be wrong. However, the split pattern has no
lookbehind, so all boundaries are correct from the first one shared with the previous chunk. Chunks are
merged at that boundary, and each pre-token is then encoded independently. Texts that fit in one chunk need
no merging and are not shuffled.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from flowloom.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    chunk_bounds,
    list_column,
    list_lengths,
    counts_to_offsets,
    iter_text_chunks,
)
from flowloom.llm.corpus import select_id_and_text
from flowloom.llm.merges import BpeMerger

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A chunk boundary can truncate the last pre-token, which can also change the one before it.
UNSTABLE_PRETOKENS = 2

_CHUNK_KEY_SCHEMA = "doc_id long, tag long, start long"


@dataclass(frozen=True)
class Vocabulary:
    """BPE token IDs, which are also the merge ranks, and a split pattern that must match every character."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @staticmethod
    def load(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its ID per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return Vocabulary(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap: int = 256,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id`` and token ``ids``. Null or empty text produces an empty array.

    No special tokens are used. Document IDs are passed through, so they may be null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    ``chunk_chars`` and ``overlap`` do not affect the result. With ``round_trip``, the same tasks also `decode`
    the token IDs, which avoids a second Python worker.
    """
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    passes = _TokenizerPasses(
        broadcast_ranks, vocabulary.pattern, chunk_chars, overlap, round_trip
    )
    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    texts_df = select_id_and_text(docs_df)
    is_long = octet_length("text") > chunk_chars + overlap
    long_texts_df = texts_df.where(is_long).withColumn("tag", xxhash64("text"))
    chunks_df = long_texts_df.mapInArrow(
        passes.cut, f"{_CHUNK_KEY_SCHEMA}, text string"
    )
    distinct_chunks_df = chunks_df.groupBy(*chunks_df.columns).agg(
        count("*").alias("copies")
    )
    pretokenized_df = distinct_chunks_df.mapInArrow(
        passes.pretokenize,
        f"{_CHUNK_KEY_SCHEMA}, text string, copies long, lengths array<int>",
    )
    sorted_chunks = sort_array(collect_list(struct("start", "text", "lengths")))
    grouped_chunks_df = pretokenized_df.groupBy("doc_id", "tag", "copies").agg(
        sorted_chunks.alias("chunks")
    )
    short_encoded_df = texts_df.where(~is_long).mapInArrow(passes.encode_single, schema)
    return short_encoded_df.union(
        grouped_chunks_df.mapInArrow(passes.encode_stitched, schema)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if ``ids`` is null or contains an unknown ID.

    A token may end inside a multi-byte character, so the raw bytes are concatenated without UTF-8 decoding.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def join_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            partial(_join_tokens, _build_token_table(broadcast_ranks.value)), batches
        )

    return encoded_df.withColumn("decoded", arrow_udf(join_tokens, "binary")("ids"))


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build a lookup table from token ID to bytes, with a trailing null entry for unknown IDs."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )


def _join_tokens(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    decoded_chunks = []
    counts = list_lengths(lists)
    unknown_id = len(tokens) - 1
    for start, length in chunk_bounds(counts, CHUNK_BYTES):
        ids = lists.slice(start, length).flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        decoded_chunks.append(
            pc.binary_join(
                to_list_array(token_bytes, counts[start : start + length]), b""
            )
        )
    return pc.if_else(lists.is_valid(), pa.concat_arrays(decoded_chunks), None)


def merge_chunk_boundaries(
    text: str, chunks: Iterable[tuple[int, list[int]]], pattern: regex.Pattern
) -> list[int]:
    """Compute the pre-token boundaries of ``text`` from each chunk's start offset and pre-token lengths.

    If a pre-token extends past the overlap, the text is rescanned from the last confirmed boundary until
    the scan realigns with one of a chunk's pre-token boundaries.
    """
    confirmed = [0]
    for start, lengths in chunks:
        candidates = list(accumulate(lengths, initial=start))
        if candidates[-1] < len(text):
            del candidates[-UNSTABLE_PRETOKENS:]
        while candidates and confirmed[-1] < candidates[-1]:
            index = bisect_left(candidates, confirmed[-1])
            if candidates[index] == confirmed[-1]:
                confirmed += candidates[index + 1 :]
            else:
                confirmed.append(pattern.match(text, confirmed[-1]).end())
    return confirmed


@dataclass(frozen=True)
class _TokenizerPasses:
    ranks: Broadcast
    pattern: str
    chunk_chars: int
    overlap: int
    round_trip: bool

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            chunks = [
                (
                    row_index,
                    start,
                    text[start : start + self.chunk_chars + self.overlap],
                )
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, len(text), self.chunk_chars)
            ]
            row_indices, starts, texts = map(list, zip(*chunks))
            yield batch.select(["doc_id", "tag"]).take(row_indices).append_column(
                "start", starts
            ).append_column("text", texts)

    def pretokenize(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        find_pretokens = regex.compile(self.pattern).findall
        for batch in iter_text_chunks(batches):
            lengths = [
                np.fromiter(map(len, find_pretokens(text)), np.int32)
                for text in batch["text"].to_pylist()
            ]
            yield batch.append_column("lengths", list_column(lengths))

    def encode_single(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        find_pretokens = regex.compile(self.pattern).findall
        encoder = _Encoder(self.ranks.value, self.round_trip)
        for batch in iter_text_chunks(batches):
            yield encoder.encode(
                batch["doc_id"], map(find_pretokens, batch["text"].to_pylist())
            )

    def encode_stitched(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(self.ranks.value, self.round_trip)
        for input_batch in batches:
            for start, length in chunk_bounds(
                list_lengths(input_batch["chunks"]), CHUNK_BYTES // self.chunk_chars
            ):
                batch = input_batch.slice(start, length)
                encoded = encoder.encode(
                    batch["doc_id"], map(self._stitched_pieces, batch["chunks"])
                )
                copy_counts = batch["copies"].to_numpy()
                for copy_index in range(copy_counts.max()):
                    yield encoded.filter(copy_counts > copy_index)

    def _stitched_pieces(self, chunks: pa.ListScalar) -> list[str]:
        starts, texts, lengths = chunks.values.flatten()
        text = "".join(
            chunk_text[: self.chunk_chars] for chunk_text in texts.to_pylist()
        )
        pretokenized_chunks = zip(
            starts.to_pylist(),
            (
                pretoken_lengths.values.to_numpy().tolist()
                for pretoken_lengths in lengths
            ),
        )
        return [
            text[start:end]
            for start, end in pairwise(
                merge_chunk_boundaries(
                    text, pretokenized_chunks, regex.compile(self.pattern)
                )
            )
        ]


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int], round_trip: bool):
        self._merger = BpeMerger(ranks)
        self._tokens = _build_token_table(ranks) if round_trip else None

    def encode(
        self, doc_ids: pa.Array, pretokens_per_doc: Iterable[list[str]]
    ) -> pa.RecordBatch:
        pretoken_arrays = [
            pa.array(pretokens, pa.string()) for pretokens in pretokens_per_doc
        ]
        merged = self._merger.encode(
            pa.concat_arrays(pretoken_arrays).cast(pa.binary())
        )
        doc_offsets = merged.offsets.take(
            counts_to_offsets(
                np.array([len(pretokens) for pretokens in pretoken_arrays])
            )
        )
        ids = pa.ListArray.from_arrays(doc_offsets, merged.values)
        decoded = (
            {} if self._tokens is None else {"decoded": _join_tokens(self._tokens, ids)}
        )
        return pa.record_batch({"doc_id": doc_ids, "ids": ids, **decoded})
