"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), for one shard of a corpus.

A phrase spans from one trigger string to the end of the next. It has no interior triggers, so no phrase
suffix containing the closing trigger is a proper prefix of another. Text suffixes can therefore be sorted
by the remainder of their phrase (a dictionary suffix), with ties broken by the phrases that follow
(a parse suffix).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flowloom.llm.arrays import (
    GOLDEN_GAMMA,
    get_byte_buffers,
    sliding_reduce,
    expand_run_indices,
)


@dataclass(frozen=True)
class Triggers:
    """Trigger string detection for repeats of at least ``depth`` bytes.

    A window of `width` bytes is a trigger if its minimum rolling hash is at the first or last position.
    Unlike a ``hash % p == 0`` rule, this guarantees a trigger in *every* string of ``depth`` bytes.
    """

    depth: int

    @property
    def gram(self) -> int:
        """Window size of the rolling hash, in bytes."""
        return min(8, max(1, self.depth // 4))

    @property
    def width(self) -> int:
        return (self.depth + self.gram + 1) // 2

    def find(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and position in ``data`` of each trigger that does not cross a text boundary."""
        hashes = self._rolling_hashes(data)
        window_min = sliding_reduce(hashes, self.width - self.gram + 1, np.minimum)
        positions = np.flatnonzero(
            (hashes[: len(window_min)] == window_min)
            | (hashes[self.width - self.gram :] == window_min)
        )
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + self.width <= offsets[row_indices + 1]
        return row_indices[in_bounds], positions[in_bounds]

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        """Read base-256 Karp-Rabin hashes directly from the buffer and mix them down to 32 bits."""
        ngrams = np.ndarray(
            max(0, len(data) - self.gram + 1), "<u8", np.pad(data, (0, 8)), strides=(1,)
        )
        return (
            (ngrams * (GOLDEN_GAMMA << np.uint64(64 - 8 * self.gram))) >> np.uint64(32)
        ).astype(np.uint32)


def find_matching_adjacent_suffixes(
    fragments: pa.Array, triggers: Triggers
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of suffixes that are adjacent in sorted order and share their first ``depth`` bytes.

    Only suffixes of at least ``depth`` bytes are considered, indexed consecutively across all fragments.
    Each must start at or before the first trigger of its fragment.
    """
    data, offsets = get_byte_buffers(fragments)
    row_indices, positions = triggers.find(data, offsets)
    first_trigger = np.flatnonzero(np.diff(row_indices, prepend=-1))
    last_trigger = np.flatnonzero(np.diff(row_indices, append=len(fragments)))
    stops = np.roll(positions, -1) + triggers.width
    stops[last_trigger] = offsets[1:]

    starts = np.r_[offsets[:-1], positions]
    stops = np.r_[positions[first_trigger] + triggers.width, stops]
    dictionary, phrase_ids = _build_phrase_dictionary(data, starts, stops)
    first_phrase_ids, parse = np.split(phrase_ids, [len(fragments)])

    parse_order = np.argsort(
        compute_suffix_ranks(parse, last_trigger[row_indices] + 1)[first_trigger],
        kind="stable",
    )
    parse_rank = np.argsort(parse_order)
    lcp = _common_prefix_lengths(
        data,
        positions[first_trigger][parse_order],
        offsets[1:][parse_order],
        triggers.depth,
    )

    # Skip suffixes that cannot match: their parse suffix's longest common prefix (LCP) with each neighbor is too short.
    fragment_ids, suffix_offsets = expand_run_indices(
        np.diff(offsets) - triggers.depth + 1
    )
    required_lcp = triggers.depth - (
        (positions[first_trigger] - offsets[:-1])[fragment_ids] - suffix_offsets
    )
    suffixes = np.flatnonzero(
        np.maximum(lcp, np.r_[lcp[1:], 0])[parse_rank][fragment_ids] >= required_lcp
    )

    phrase_keys = _rank_phrase_suffixes(
        dictionary,
        first_phrase_ids[fragment_ids[suffixes]],
        suffix_offsets[suffixes],
        triggers.depth,
    )
    parse_keys = parse_rank[fragment_ids[suffixes]]
    order = np.argsort(phrase_keys * len(fragments) + parse_keys)
    suffixes = suffixes[order]
    phrase_keys = phrase_keys[order]
    parse_keys = parse_keys[order]

    pairs = np.flatnonzero(phrase_keys[:-1] == phrase_keys[1:])
    pairs = pairs[
        _range_minima(lcp, parse_keys[pairs] + 1, parse_keys[pairs + 1] + 1)
        >= required_lcp[suffixes[pairs]]
    ]
    return suffixes[pairs], suffixes[pairs + 1]


def compute_suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array by prefix doubling. Suffix ``i`` ends at ``ends[i]``; ties share a rank."""
    positions = np.arange(len(symbols))
    ranks = np.unique(symbols, return_inverse=True)[1]
    max_length = (ends - positions).max(initial=0)
    step = 1
    while step < max_length:
        next_ranks = np.where(positions + step < ends, np.roll(ranks, -step) + 1, 0)
        ranks = np.unique(ranks * (len(symbols) + 1) + next_ranks, return_inverse=True)[
            1
        ]
        step *= 2
    return ranks


def _build_phrase_dictionary(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Return the sorted distinct phrases and the dictionary index of each input phrase."""
    raw_bytes = data.tobytes()
    phrases = [
        raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    ranks = {phrase: rank for rank, phrase in enumerate(sorted(set(phrases)))}
    return list(ranks), np.array([ranks[phrase] for phrase in phrases])


def _rank_phrase_suffixes(
    dictionary: list[bytes],
    phrase_ids: np.ndarray,
    suffix_offsets: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Rank suffixes of dictionary phrases. They are prefix-free, so zero-padding cannot cause collisions."""
    unique_offsets, inverse_indices = np.unique(
        phrase_ids * 2 * depth + suffix_offsets, return_inverse=True
    )
    padded = np.array(dictionary, f"S{2 * depth}").view(np.uint8)
    suffixes = (
        sliding_window_view(padded, depth)[unique_offsets].view(f"V{depth}").ravel()
    )
    return np.unique(suffixes, return_inverse=True)[1][inverse_indices]


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each string's common prefix with the previous string, capped at ``depth`` bytes."""
    prefixes = sliding_window_view(np.pad(data, (0, depth)), depth)[starts]
    mismatches = np.pad(
        prefixes[1:] != prefixes[:-1], ((0, 0), (0, 1)), constant_values=True
    )
    lengths = stops - starts
    return np.r_[
        0, np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    ]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        table[level] = np.minimum(
            table[level - 1], np.roll(table[level - 1], -(1 << (level - 1)))
        )
    levels = np.frexp(stops - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, stops - (1 << levels)])
