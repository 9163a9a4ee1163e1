"""NumPy and Arrow utilities for processing a task's texts in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 1024 * 1024
CACHE_MAX_CHARS = 4_000_000

# Odd multipliers with well-distributed bits: the golden ratio constant and a SplitMix64 constant.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def chunk_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` of chunks whose ``sizes`` total at most ``max_size``. An oversized item gets its own chunk."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop - start
        start = stop


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `CHUNK_BYTES` of ``text`` to bound memory usage."""
    for batch in batches:
        for start, length in chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch.slice(start, length)
        # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and the list lengths in ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_column(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(arrays), np.array([len(array) for array in arrays])
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Several times faster than ``np.unique`` when most values are distinct."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``strings`` and the offsets of each string within it."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `get_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by repeatedly combining two shorter, possibly overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine ordered pairs of 64-bit hashes. Mixing is nonlinear, so hashes of periodic text do not cancel out."""
    mixed = left * GOLDEN_GAMMA + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX_MULTIPLIER
    return mixed


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``counts`` holds each text's word count."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace (space, and tab through carriage return)."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        counts = np.diff(
            counts_to_offsets(is_non_empty)[counts_to_offsets(list_lengths(word_lists))]
        )
        return TokenizedTexts(
            encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string()), counts
        )

    def rewritten(self, replacements: TokenizedTexts) -> TokenizedTexts:
        """Replace every word using ``replacements``, which holds one tokenized text per vocabulary entry."""
        codes = (
            to_list_array(replacements.codes, replacements.counts)
            .take(self.codes)
            .flatten()
            .to_numpy()
        )
        counts = np.diff(
            counts_to_offsets(replacements.counts[self.codes])[
                counts_to_offsets(self.counts)
            ]
        )
        return TokenizedTexts(codes, replacements.vocabulary, counts)

    def translated(self, transform: Callable[[str], str]) -> TokenizedTexts:
        """Replace each word with the tokenized output of ``transform``, which is called once per distinct word."""
        texts = [
            transform(word) for word in self.vocabulary.to_numpy(zero_copy_only=False)
        ]
        return self.rewritten(TokenizedTexts.of(pa.array(texts, pa.string())))

    def where(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.codes[mask],
            self.vocabulary,
            np.diff(counts_to_offsets(mask)[counts_to_offsets(self.counts)]),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hash_fn = xxhash.xxh3_64_intdigest
        return np.array([hash_fn(word, seed) for word in distinct_words], np.uint64)[
            self.codes
        ]

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes), self.counts), " "
        )


class BoundedCache(dict):
    """Memoization cache with string keys, cleared on a miss once the total key length exceeds `CACHE_MAX_CHARS`."""

    def __init__(self, compute: Callable[[str], Any]):
        super().__init__()
        self._compute = compute
        self._characters = 0

    def __missing__(self, key: str) -> Any:
        if self._characters > CACHE_MAX_CHARS:
            self.clear()
            self._characters = 0
        self._characters += len(key)
        value = self[key] = self._compute(key)
        return value
