"""Byte-level BPE: merge adjacent tokens, lowest rank and then leftmost first, until no pair forms a token."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from flowloom.llm.arrays import to_list_array, get_byte_buffers

# Longer pre-tokens are rare, and the vectorized merge would take time quadratic in their length.
SHORT_PRETOKEN_BYTES = 48

_NO_TOKEN = np.iinfo(np.int32).max


class BpeMerger:
    """Encodes batches of pre-tokens using the merge ``ranks`` of a vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array(list(ranks.values()))
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks))
        self._pair_ids = np.array([*pair_ranks.values(), _NO_TOKEN])

    def encode(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode binary ``pretokens`` as token ids. Each distinct one is merged once, unless it is already a token."""
        encoded = pretokens.dictionary_encode()
        data, offsets = get_byte_buffers(encoded.dictionary)
        vocab_indices = (
            pc.index_in(encoded.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        lengths = np.where(vocab_indices < 0, np.diff(offsets), 0)
        in_vocab_rows = np.flatnonzero(vocab_indices >= 0)
        results = [(in_vocab_rows, self._token_ids[vocab_indices[in_vocab_rows], None])]
        for row in np.flatnonzero(lengths > SHORT_PRETOKEN_BYTES):
            results.append(
                (
                    [row],
                    np.array(
                        [
                            self._merge_long(
                                data[offsets[row] : offsets[row + 1]].tobytes()
                            )
                        ]
                    ),
                )
            )

        # Merge all pre-tokens with the same remaining token count in one vectorized step, longest first.
        max_length = lengths[lengths <= SHORT_PRETOKEN_BYTES].max(initial=1)
        rows, ids = np.zeros(0, int), np.zeros((0, max_length), int)
        for width in range(max_length, 1, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(width)]]]
            )
            can_merge, merged_ids = self._merge_once(ids)
            results.append((rows[~can_merge], ids[~can_merge]))
            rows, ids = rows[can_merge], merged_ids
        results.append((rows, ids))

        order = np.concatenate([rows for rows, _ in results])
        flat_ids = np.concatenate([ids.ravel() for _, ids in results], dtype=np.int32)
        counts = np.concatenate([np.full(*ids.shape) for _, ids in results])
        return to_list_array(flat_ids, counts).take(
            np.argsort(order)[encoded.indices.to_numpy()]
        )

    def _merge_once(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with a mergeable pair, and those rows with their lowest-rank pair merged."""
        pair_ranks = self._pair_ids[
            self._pairs.get_indexer((ids[:, :-1] << 32 | ids[:, 1:]).ravel())
        ]
        pair_ranks = pair_ranks.reshape(-1, ids.shape[1] - 1)
        merge_positions = pair_ranks.argmin(axis=1, keepdims=True)
        new_tokens = np.take_along_axis(pair_ranks, merge_positions, axis=1)
        merged_ids = np.where(
            np.arange(pair_ranks.shape[1]) < merge_positions, ids[:, :-1], ids[:, 1:]
        )
        np.put_along_axis(merged_ids, merge_positions, new_tokens, axis=1)
        can_merge = new_tokens[:, 0] != _NO_TOKEN
        return can_merge, merged_ids[can_merge]

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Merge a single pre-token using a linked list of tokens and a min-heap of candidate pairs."""
        size, heap = len(pretoken), []
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))

        def push_candidate(start: int, middle: int, end: int) -> None:
            if (rank := self._ranks.get(pretoken[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for position in range(size - 1):
            push_candidate(position, position + 1, position + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] == middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                if start > 0:
                    push_candidate(start_of[start], start, end)
                if end < size:
                    push_candidate(start, end, end_of[end])
        return [
            self._ranks[pretoken[start:end]] for start, end in enumerate(end_of) if end
        ]
