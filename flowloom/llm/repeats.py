"""Shared helpers for the two span deduplicators: finding positions whose content is unique in the corpus.

Both look for *unique* positions rather than duplicated ones. A unique key has a single position, which a
regular aggregation can carry through. Counts therefore never need to be joined back, and a passage with a
billion copies is reduced to one row per task before the shuffle.

Marked positions are stored as bitmaps: bit ``b`` in the ``bits`` of ``word`` ``w`` marks position ``64 * w + b``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, collect_list, count, lit, struct

from flowloom.llm.arrays import to_list_array, list_lengths, counts_to_offsets
from flowloom.llm.corpus import select_id_and_text

DOC_KEY = ("owner", "tag")
DOC_KEY_SCHEMA = "owner long, tag int"
SPANS_TYPE = "array<struct<start: long, length: long>>"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select the id and text, and add the key used to join marks back to their document.

    The ``tag`` column distinguishes different texts that share a null or duplicate id.
    """
    return select_id_and_text(docs).withColumns(
        {"owner": coalesce("doc_id", lit(0)), "tag": F.hash("text")}
    )


def build_position_batch(
    chunk: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray, **columns: object
) -> pa.RecordBatch:
    """Build a batch with the document key, position (``place``) and extra ``columns`` for each of ``rows``."""
    doc_keys = {name: chunk[name].take(rows) for name in DOC_KEY}
    return pa.record_batch({**doc_keys, "place": positions.astype(np.int32), **columns})


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key as ``copies``. For keys that occur once, the other columns keep that row's values."""
    passthrough_aggs = [
        F.min(name).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(count("*").alias("copies"), *passthrough_aggs)


def mark_unique_keys(key_counts: DataFrame, output_col: str) -> DataFrame:
    """Build a per-document bitmap marking the position of every key that occurs exactly once."""
    unique_positions = (
        key_counts.where("copies = 1").select(*DOC_KEY, "place").repartition(*DOC_KEY)
    )
    return aggregate_marks(
        unique_positions.selectExpr(
            *DOC_KEY, "place >> 6 AS word", "1L << (place & 63) AS bits"
        ),
        output_col,
    )


def aggregate_marks(marks: DataFrame, output_col: str) -> DataFrame:
    """Aggregate each document's marks into a single bitmap, whose size is bounded by the document length."""
    bitmap_words = marks.groupBy(*DOC_KEY, "word").agg(bit_or("bits").alias("bits"))
    return bitmap_words.groupBy(*DOC_KEY).agg(
        collect_list(struct("word", "bits")).alias(output_col)
    )


def join_marks(docs: DataFrame, *mark_dfs: DataFrame) -> DataFrame:
    """Left-join aggregated marks to the documents. Marks grow with the corpus, so they are never broadcast."""
    for marks in mark_dfs:
        docs = docs.join(marks.hint("merge"), list(DOC_KEY), "left")
    return docs


def marks_to_mask(marks: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Expand bitmaps into one boolean mask over concatenated documents with ``counts`` positions each."""
    bitmap_words = marks.flatten()
    starts = (
        np.repeat(counts_to_offsets(counts)[:-1], list_lengths(marks))
        + 64 * bitmap_words.field("word").to_numpy()
    )
    set_bits = np.flatnonzero(
        np.unpackbits(
            bitmap_words.field("bits").to_numpy().view(np.uint8), bitorder="little"
        )
    )
    mask = np.zeros(counts.sum(), bool)
    mask[starts[set_bits >> 6] + (set_bits & 63)] = True
    return mask


def compute_covered_spans(
    starts: np.ndarray, width: int, offsets: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge windows at ascending ``starts``; return a mask of uncovered positions and each document's merged spans."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) > width
    is_boundary[np.searchsorted(starts, offsets)] = True
    span_starts = starts[is_boundary[:-1]]
    span_ends = starts[is_boundary[1:]] + width
    edges = np.concatenate(
        [[0], np.column_stack([span_starts, span_ends]).ravel(), offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    rows = np.searchsorted(offsets, span_starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[rows], span_ends - span_starts], ["start", "length"]
    )
    return keep_mask, to_list_array(
        spans, np.bincount(rows, minlength=len(offsets) - 1)
    )
