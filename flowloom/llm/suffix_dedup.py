"""Remove duplicate byte strings using a suffix array built by prefix-free parsing.

Suffixes that share their first ``min_bytes`` bytes have the same first trigger. The suffix array is therefore
partitioned into one bucket per trigger string, and only sorted to a depth of ``min_bytes``:

1. Triggers are counted. Suffixes whose first trigger is unique are also unique and are never shuffled.
2. The text around each remaining trigger, a fragment, is shuffled to its bucket's shard. There the suffix arrays
   of the dictionary and the parse give the suffix order, and matching adjacent suffixes are duplicates.
3. Skewed buckets are salted across multiple shards. Each shard emits a 128-bit fingerprint per distinct string,
   and the fingerprints are counted across shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, lit, pmod, when, xxhash64

from flowloom.llm import repeats
from flowloom.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    counts_to_offsets,
    iter_text_chunks,
    expand_run_indices,
)
from flowloom.llm.corpus import eager_shuffle_cleanup
from flowloom.llm.prefix_free import Triggers, find_matching_adjacent_suffixes
from flowloom.operators.joins import lookup_join
from flowloom.runtime.limits import shuffle_partitions
from flowloom.runtime.staging import materialize, stage

FRAGMENT_SCHEMA = (
    f"{repeats.DOC_KEY_SCHEMA}, place int, key long, fragment binary, copies long"
)
MARK_SCHEMA = f"{repeats.DOC_KEY_SCHEMA}, word int, bits long, fingerprint binary"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_fragments: int = 2000
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Sequences never cross document boundaries, but occurrences may overlap within a document. Duplicates are
    detected on the original input, and all occurrences are removed. Returns one row per input row: ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans, and the ``kept`` bytes, which may begin or end mid-character.
    Nothing is removed from null, empty or short texts. Ids are passed through and may be null; duplicate rows
    are treated like any other duplicate content.

    Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    ``shard_fragments`` is the target number of fragments sorted per shard and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte")
    passes = _SuffixDedupPasses(Triggers(min_bytes))
    keyed_docs = repeats.with_doc_key(docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        triggers = keyed_docs.mapInArrow(
            passes.hash_triggers, f"{repeats.DOC_KEY_SCHEMA}, place int, key long"
        )
        buckets = stage(
            _clear_unused_fields(repeats.count_by_key(triggers, ["key"])),
            "trigger-buckets",
        )
        unique_triggers = materialize(
            repeats.mark_unique_keys(buckets, "lone_triggers")
        )
        fragments = repeats.join_marks(keyed_docs, unique_triggers).mapInArrow(
            passes.cut_fragments, FRAGMENT_SCHEMA
        )
        shards = _assign_shards(
            fragments, buckets.where("copies > 1"), shard_fragments
        ).groupBy("shard")
        marks = stage(
            shards.applyInArrow(lambda shard: passes.sort_shard(shard), MARK_SCHEMA),
            "lone-suffixes",
        )
        unique_across_shards = repeats.count_by_key(
            marks.where("fingerprint IS NOT NULL"), ["fingerprint"]
        ).where("copies = 1")
        unique_marks = marks.where("fingerprint IS NULL").unionByName(
            unique_across_shards.drop("copies")
        )
        unique_suffixes = materialize(
            repeats.aggregate_marks(
                unique_marks.repartition(*repeats.DOC_KEY), "lone_suffixes"
            )
        )
    return repeats.join_marks(keyed_docs, unique_triggers, unique_suffixes).mapInArrow(
        passes.cut,
        f"doc_id long, n_bytes long, removed {repeats.SPANS_TYPE}, kept binary",
    )


def _clear_unused_fields(buckets: DataFrame) -> DataFrame:
    """Null out unused columns: unique triggers only need their location, and shared triggers only their key."""
    is_unique = col("copies") == 1
    location_cols = {
        name: when(is_unique, col(name)) for name in (*repeats.DOC_KEY, "place")
    }
    return buckets.withColumns({**location_cols, "key": when(~is_unique, col("key"))})


def _assign_shards(
    fragments: DataFrame, buckets: DataFrame, shard_fragments: int
) -> DataFrame:
    """Assign each fragment a ``shard``. Skewed buckets are salted across shards and flagged as ``crowded``."""
    n_fragments = buckets.agg(F.sum("copies")).first()[0] or 0
    n_shards = max(
        shuffle_partitions(fragments.sparkSession),
        math.ceil(n_fragments / shard_fragments),
    )
    skewed_buckets = buckets.where(col("copies") > shard_fragments).select(
        "key", col("copies").alias("size")
    )
    joined = lookup_join(fragments, skewed_buckets, ["key"], ["size"], usage="size")
    salt = pmod(
        xxhash64(*repeats.DOC_KEY, "place"), ceil(col("size") / shard_fragments)
    )
    shard = pmod(xxhash64("key", salt), lit(n_shards))
    return joined.withColumns({"shard": shard, "crowded": isnotnull("size")}).drop(
        "key", "size"
    )


class _TriggerRuns(NamedTuple):
    """Triggers, each with the run of suffixes that have it as their first trigger. Positions are chunk-relative."""

    rows: np.ndarray
    at: np.ndarray
    first: np.ndarray
    n_suffixes: np.ndarray

    def where(self, selection: np.ndarray) -> _TriggerRuns:
        return _TriggerRuns(*(column[selection] for column in self))


@dataclass(frozen=True)
class _SuffixDedupPasses:
    triggers: Triggers

    def hash_triggers(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            data, offsets = get_byte_buffers(chunk["text"])
            runs = self._leads(data, offsets)
            _, trigger_indices = expand_run_indices(np.bincount(runs.rows))
            yield repeats.build_position_batch(
                chunk, runs.rows, trigger_indices, key=self._keys(data, runs)
            )

    def cut_fragments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the distinct fragments around each chunk's shared triggers, with their counts in that chunk."""
        for chunk in iter_text_chunks(batches):
            data, offsets = get_byte_buffers(chunk["text"])
            runs = self._shared_leads(chunk, data, offsets)
            stops = runs.first + runs.n_suffixes + self.triggers.depth - 1
            raw, fragment_to_code = data.tobytes(), {}
            bounds = zip(runs.first.tolist(), stops.tolist())
            codes = [
                fragment_to_code.setdefault(raw[start:stop], len(fragment_to_code))
                for start, stop in bounds
            ]
            _, first_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            runs = runs.where(first_indices)
            columns = {
                "key": self._keys(data, runs),
                "fragment": pa.array(list(fragment_to_code), pa.binary()),
            }
            yield repeats.build_position_batch(
                chunk,
                runs.rows,
                runs.first - offsets[runs.rows],
                **columns,
                copies=counts,
            )

    def sort_shard(self, table: pa.Table) -> pa.Table:
        """Mark a shard's unique suffixes. A mark with a fingerprint is valid only if no other shard emits it."""
        (shard,) = table.combine_chunks().to_batches()
        codes = shard["fragment"].dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes, shard["copies"].to_numpy())
        shard = shard.take(np.unique(codes, return_index=True)[1])
        data, offsets = get_byte_buffers(shard["fragment"])
        depth = self.triggers.depth
        rows, local_offsets = expand_run_indices(np.diff(offsets) - depth + 1)
        positions = shard["place"].to_numpy()[rows] + local_offsets

        earlier, later = find_matching_adjacent_suffixes(
            shard["fragment"], self.triggers
        )
        bits = (counts == 1)[rows].astype(np.int64) << (positions & 63)
        bits[earlier] = bits[later] = 0

        is_skewed = shard["crowded"].to_numpy(zero_copy_only=False)[rows]
        word_starts = np.flatnonzero((local_offsets == 0) | (positions & 63 == 0))
        word_bits = np.bitwise_or.reduceat(np.where(is_skewed, 0, bits), word_starts)
        resolved = word_starts[word_bits != 0]
        is_skewed[later] = False
        pending = np.flatnonzero(is_skewed)
        raw = data.tobytes()
        starts = (offsets[rows[pending]] + local_offsets[pending]).tolist()
        fingerprints = [
            xxhash.xxh3_128_digest(raw[start : start + depth]) for start in starts
        ]

        output_indices = np.r_[resolved, pending]
        return pa.table(
            {
                **{
                    name: shard[name].take(rows[output_indices])
                    for name in repeats.DOC_KEY
                },
                "word": (positions[output_indices] >> 6).astype(np.int32),
                "bits": np.r_[word_bits[word_bits != 0], bits[pending]],
                "fingerprint": pa.array(
                    [None] * len(resolved) + fingerprints, pa.binary()
                ),
            }
        )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            data, offsets = get_byte_buffers(chunk["text"])
            n_bytes = np.diff(offsets)
            runs = self._shared_leads(chunk, data, offsets)
            run_indices, local_offsets = expand_run_indices(runs.n_suffixes)
            suffixes = runs.first[run_indices] + local_offsets
            duplicate_starts = suffixes[
                ~repeats.marks_to_mask(chunk["lone_suffixes"], n_bytes)[suffixes]
            ]
            keep_mask, spans = repeats.compute_covered_spans(
                duplicate_starts, self.triggers.depth, offsets
            )
            removed_before = counts_to_offsets(spans.values.field("length").to_numpy())[
                spans.offsets.to_numpy()
            ]
            kept_bytes = to_binary_array(data[keep_mask], offsets - removed_before)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": n_bytes,
                    "removed": spans,
                    "kept": kept_bytes,
                }
            )

    def _leads(self, data: np.ndarray, offsets: np.ndarray) -> _TriggerRuns:
        rows, positions = self.triggers.find(data, offsets)
        first = np.maximum(offsets[rows], np.r_[0, positions + 1][:-1])
        last = np.minimum(positions, offsets[rows + 1] - self.triggers.depth)
        return _TriggerRuns(rows, positions, first, last - first + 1).where(
            first <= last
        )

    def _shared_leads(
        self, chunk: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
    ) -> _TriggerRuns:
        runs = self._leads(data, offsets)
        n_triggers = np.bincount(runs.rows, minlength=len(chunk))
        return runs.where(~repeats.marks_to_mask(chunk["lone_triggers"], n_triggers))

    def _keys(self, data: np.ndarray, runs: _TriggerRuns) -> np.ndarray:
        raw = data.tobytes()
        width = self.triggers.width
        digest = xxhash.xxh3_64_intdigest
        return np.array(
            [digest(raw[start : start + width]) for start in runs.at.tolist()],
            np.uint64,
        ).view(np.int64)
