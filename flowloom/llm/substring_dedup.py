"""Remove duplicate word sequences using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted into the
set by a common offset smaller than the period. Only the short windows at those positions, the anchors, are
hashed. Two equal long windows therefore contain an equal anchor at the same offset, regardless of how they
are aligned in their documents.

Every shared anchor is then extended, left and right, to the long windows that contain it. Extensions are
compared by a 96-bit fingerprint rather than pairwise, so the cost is linear in the number of copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowloom.llm import repeats
from flowloom.llm.arrays import (
    TokenizedTexts,
    mix,
    counts_to_offsets,
    sliding_reduce,
    iter_text_chunks,
    expand_run_indices,
)
from flowloom.llm.corpus import eager_shuffle_cleanup
from flowloom.runtime.staging import materialize

# Shorter anchors would match by chance, and a longer period would make the difference-cover search slow.
MIN_ANCHOR_WORDS = 8
MAX_PERIOD = 31


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace. Duplicates are detected on the original input, and all occurrences
    are removed. Returns one row per input row: ``doc_id``, ``n_words``, the ``removed`` spans in word offsets,
    and ``text``, the remaining words joined by spaces. Nothing is removed from null, empty or short texts.
    Ids are passed through and may be null; duplicate rows are treated like any other duplicate content.

    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    passes = AnchorPasses.for_window(window)
    keyed_docs = repeats.with_doc_key(docs)
    position_schema = f"{repeats.DOC_KEY_SCHEMA}, place int, key long"
    with eager_shuffle_cleanup(docs.sparkSession):
        anchors = keyed_docs.mapInArrow(passes.hash_anchors, position_schema)
        unique_anchors = materialize(
            repeats.mark_unique_keys(
                repeats.count_by_key(anchors, ["key"]), "lone_anchors"
            )
        )
        extensions = repeats.join_marks(keyed_docs, unique_anchors).mapInArrow(
            passes.extend, f"{position_schema}, check int"
        )
        unique_windows = materialize(
            repeats.mark_unique_keys(
                repeats.count_by_key(extensions, ["key", "check"]), "lone_windows"
            )
        )
    return repeats.join_marks(keyed_docs, unique_anchors, unique_windows).mapInArrow(
        passes.cut,
        f"doc_id long, n_words long, removed {repeats.SPANS_TYPE}, text string",
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period``."""
    if period == 1:
        return (0,)
    candidates = (
        (0, 1, *rest)
        for size in range(period)
        for rest in combinations(range(2, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


@dataclass(frozen=True)
class AnchorPasses:
    """Anchor parameters for one window length, and the three passes over the documents that use them."""

    window: int
    period: int
    residues: tuple[int, ...]

    @staticmethod
    def for_window(window: int) -> AnchorPasses:
        if window < 1:
            raise ValueError("A window needs at least one word")
        period = min(MAX_PERIOD, max(1, window - MIN_ANCHOR_WORDS + 1))
        return AnchorPasses(window, period, difference_cover(period))

    @property
    def anchor_words(self) -> int:
        """The maximum anchor length, in words, that fits in a window at each of its first ``period`` positions."""
        return self.window - self.period + 1

    def hash_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            rows, positions = expand_run_indices(words.counts)
            starts = np.flatnonzero(self._is_anchor(positions, words.counts[rows]))
            keys = sliding_reduce(words.hashes(), self.anchor_words, mix)[starts]
            yield repeats.build_position_batch(
                chunk, rows[starts], positions[starts], key=keys.view(np.int64)
            )

    def extend(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            rows, positions = expand_run_indices(words.counts)
            starts = np.flatnonzero(self._holds_shared_anchor(chunk, words))
            key, checksum = (
                sliding_reduce(words.hashes(seed), self.window, mix)[starts].view(
                    np.int64
                )
                for seed in (1, 2)
            )
            yield repeats.build_position_batch(
                chunk,
                rows[starts],
                positions[starts],
                key=key,
                check=(checksum >> 32).astype(np.int32),
            )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            is_unique = repeats.marks_to_mask(chunk["lone_windows"], words.counts)
            duplicate_starts = np.flatnonzero(
                self._holds_shared_anchor(chunk, words) & ~is_unique
            )
            keep_mask, spans = repeats.compute_covered_spans(
                duplicate_starts, self.window, counts_to_offsets(words.counts)
            )
            text = words.where(keep_mask).joined()
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "removed": spans,
                    "text": text,
                }
            )

    def _is_anchor(self, positions: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), self.residues)
        return in_cover[positions % self.period] & (
            positions + self.anchor_words <= n_words
        )

    def _holds_shared_anchor(
        self, chunk: pa.RecordBatch, words: TokenizedTexts
    ) -> np.ndarray:
        """Return a mask of the words that start a full window containing a non-unique anchor."""
        rows, positions = expand_run_indices(words.counts)
        n_words = words.counts[rows]
        is_shared = self._is_anchor(positions, n_words) & ~repeats.marks_to_mask(
            chunk["lone_anchors"], words.counts
        )
        has_shared_anchor = sliding_reduce(
            np.pad(is_shared, (0, self.period - 1)), self.period, np.logical_or
        )
        return has_shared_anchor & (positions + self.window <= n_words)
