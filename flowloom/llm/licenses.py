"""Licence notice detection using MinHash LSH over overlapping windows, verified by shingle containment.

A notice is a tiny part of its document, so whole documents would never be similar to a template. With windows
only slightly longer than the template, the Jaccard similarity of the best window has a known lower bound,
which determines the number of bands needed for a collision with high probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowloom.llm.arrays import (
    BoundedCache,
    TokenizedTexts,
    mix,
    counts_to_offsets,
    sliding_reduce,
    iter_text_chunks,
)
from flowloom.llm.corpus import select_id_and_text
from flowloom.llm.license_templates import TEMPLATES, LicenseTemplate

SHINGLE_WORDS = 2
BAND_ROWS = 2

# Allow inserted words to make a notice up to this many times as long as its template.
WINDOW_LENGTH_FACTOR = 1.25
# Templates whose lengths are within this factor share a window width.
LENGTH_BUCKET_RATIO = 1.5

MATCHES_TYPE = "array<struct<start: long, length: long, license: string, terms: string, containment: double>>"
_ARROW_MATCHES = pa.list_(
    pa.struct(
        {
            "start": "int64",
            "length": "int64",
            "license": "string",
            "terms": "string",
            "containment": "double",
        }
    )
)
_WORD_RE = re.compile(r"[^\W_]+")


class Match(NamedTuple):
    start: int
    length: int
    license: str
    terms: str
    containment: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = 0.85,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches`` for each input row, with matches sorted by ``start``.

    Words are case-insensitive runs of letters and digits; ``start`` and ``length`` are measured in words. A
    template matches when a window contains at least the fraction ``containment`` of its word bigrams; LSH
    misses such a match with probability at most ``miss_probability``. Overlapping matches are resolved by
    highest containment, then longest template, then shortest span, then earliest start. A null or empty text
    has no matches. Rows are processed independently, so ids may be null or duplicated.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    scanner = LicenseScanner(templates, containment, miss_probability)
    return select_id_and_text(docs).mapInArrow(
        scanner.scan, f"doc_id long, matches {MATCHES_TYPE}"
    )


def compute_num_bands(similarity: float, miss_probability: float) -> int:
    """Return the number of bands that limits the miss rate to ``miss_probability`` at this Jaccard ``similarity``."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


class BandIndex:
    """MinHash LSH index over templates of similar length, queried with windows of text."""

    def __init__(
        self,
        shingles: dict[int, np.ndarray],
        containment: float,
        miss_probability: float,
    ):
        sizes = [len(set(hashes)) for hashes in shingles.values()]
        max_notice_length = math.ceil(
            WINDOW_LENGTH_FACTOR * max(map(len, shingles.values()))
        )
        self.stride = math.ceil(max_notice_length / 2)
        self.width = max_notice_length + self.stride
        self.min_shared = containment * min(sizes)
        self.vocabulary = np.unique(np.concatenate(list(shingles.values())))
        self.least_similarity = self.min_shared / (
            self.width + min(sizes) - self.min_shared
        )
        n_bands = compute_num_bands(self.least_similarity, miss_probability)
        self._seeds = np.random.default_rng(0).integers(
            2**64, size=(BAND_ROWS * n_bands, 1), dtype=np.uint64
        )
        self._templates: dict[int, list[int]] = {}
        for template_id, hashes in shingles.items():
            for key in self._band_keys(hashes):
                self._templates.setdefault(key, []).append(template_id)

    def windows(self, hit_positions: np.ndarray, shingles: np.ndarray) -> list[int]:
        """Return the start offsets of candidate windows, given the positions of template shingles in a text.

        Windows with fewer template shingles than any match requires are skipped, as they would fail verification.
        """
        if len(hit_positions) < self.min_shared:
            return []
        index_hits = hit_positions[np.isin(shingles[hit_positions], self.vocabulary)]
        starts = (
            np.unique(
                index_hits[:, None] // self.stride
                - np.arange(self.width // self.stride + 1)
            )
            * self.stride
        )
        hit_counts = np.searchsorted(index_hits, starts + self.width) - np.searchsorted(
            index_hits, starts
        )
        return starts[(starts >= 0) & (hit_counts >= self.min_shared)].tolist()

    def retrieve(self, window: np.ndarray) -> set[int]:
        """Return the ids of the templates that collide with ``window`` in at least one band."""
        return {
            template_id
            for key in self._band_keys(window)
            for template_id in self._templates.get(key, ())
        }

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        signature = mix(shingles ^ self._seeds, self._seeds).min(axis=1)
        return sliding_reduce(signature, BAND_ROWS, mix)[::BAND_ROWS].tolist()


class LicenseScanner:
    """Matches texts against indexed templates. Small enough to be serialized with every task."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        containment: float,
        miss_probability: float,
    ):
        words = TokenizedTexts.of(
            pa.array(
                [_normalize_text(template.text) for template in templates], pa.string()
            )
        )
        if not templates or words.counts.min() < SHINGLE_WORDS:
            raise ValueError(f"Need templates of at least {SHINGLE_WORDS} words")
        word_hashes = np.split(words.hashes(), counts_to_offsets(words.counts)[1:-1])
        shingles = sorted(
            enumerate(
                sliding_reduce(hashes, SHINGLE_WORDS, mix) for hashes in word_hashes
            ),
            key=lambda item: len(item[1]),
        )
        length_buckets = groupby(
            shingles, lambda item: int(math.log(len(item[1]), LENGTH_BUCKET_RATIO))
        )
        self.indexes = [
            BandIndex(dict(bucket), containment, miss_probability)
            for _, bucket in length_buckets
        ]
        self._sets = {
            template_id: set(hashes.tolist()) for template_id, hashes in shingles
        }
        self._templates = templates
        self._containment = containment

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalization_cache = BoundedCache(_normalize_text)
        vocabulary = pa.array(
            np.concatenate([index.vocabulary for index in self.indexes])
        )
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"]).translated(
                normalization_cache.__getitem__
            )
            shingles = sliding_reduce(words.hashes(), SHINGLE_WORDS, mix)
            offsets = counts_to_offsets(words.counts)
            hit_positions = np.flatnonzero(pc.is_in(shingles, vocabulary))
            rows = np.searchsorted(offsets, hit_positions, "right") - 1
            within_doc = hit_positions + SHINGLE_WORDS <= offsets[rows + 1]
            matches: list[list[Match]] = [[]] * len(chunk)
            candidate_rows, first_hits = np.unique(rows[within_doc], return_index=True)
            for row, positions in zip(
                candidate_rows, np.split(hit_positions[within_doc], first_hits[1:])
            ):
                doc_shingles = shingles[
                    offsets[row] : offsets[row + 1] - SHINGLE_WORDS + 1
                ]
                matches[row] = _select_best_matches(
                    self._matches(doc_shingles, positions - offsets[row])
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "matches": pa.array(matches, _ARROW_MATCHES),
                }
            )

    def _matches(
        self, shingles: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[tuple[int, Match]]:
        """Yield a (template size, match) pair for each verified match."""
        for index in self.indexes:
            for start in index.windows(hit_positions, shingles):
                window = shingles[start : start + index.width]
                for template_id in index.retrieve(window):
                    template_shingles, (spdx_id, terms, _) = (
                        self._sets[template_id],
                        self._templates[template_id],
                    )
                    shared = template_shingles.intersection(window.tolist())
                    if (
                        containment := len(shared) / len(template_shingles)
                    ) >= self._containment:
                        length, offset = _min_covering_window(window.tolist(), shared)
                        yield len(template_shingles), Match(
                            start + offset,
                            length + SHINGLE_WORDS - 1,
                            spdx_id,
                            terms,
                            containment,
                        )


def _min_covering_window(values: list[int], required: set[int]) -> tuple[int, int]:
    """Return the length and start of the shortest window of ``values`` that contains all of ``required``."""
    last_seen, windows = {}, []
    for position, value in enumerate(values):
        if value in required:
            last_seen[value] = position
            if len(last_seen) == len(required):
                start = min(last_seen.values())
                windows.append((position - start + 1, start))
    return min(windows)


def _normalize_text(text: str) -> str:
    return " ".join(_WORD_RE.findall(text.lower()))


def _select_best_matches(matches: Iterable[tuple[int, Match]]) -> list[Match]:
    selected, covered_positions = [], set()
    for *_, match in sorted(
        {(-match.containment, -size, match.length, match) for size, match in matches}
    ):
        span = range(match.start, match.start + match.length)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected.append(match)
    return sorted(selected)
