"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. Packing patterns are planned from a histogram of
piece lengths (`flowloom.llm.bin_slack`), and each piece is assigned a slot by its row number among pieces
of the same length.

Token ids are stored as little-endian uint32 values in a binary column, the format data loaders memory-map.
"""

from __future__ import annotations

import json
import string
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    when,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.models import Model

from flowloom.errors import InputError
from flowloom.llm.arrays import (
    BoundedCache,
    to_binary_array,
    get_byte_buffers,
    counts_to_offsets,
    iter_text_chunks,
    expand_run_indices,
)
from flowloom.llm.bin_slack import plan_sequences
from flowloom.llm.corpus import select_id_and_text
from flowloom.operators.numbering import number_large_groups
from flowloom.runtime.staging import local_table, materialize

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

# Byte lookup tables: bytes that cannot start UTF-8 whitespace, ASCII letters, and ASCII punctuation.
_IS_NON_SPACE_START = ~np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_SIGN = np.isin(np.arange(256), list(string.punctuation.encode()))

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_BYTE_ESCAPES = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BYTE_TO_CODEPOINT = [_BYTE_ESCAPES.get(byte, byte) for byte in range(256)]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``start`` (the token offset in the document), ``length``, ``ids`` and ``doc_tokens``.
    A null or empty text yields only ``end_id``, and special token strings are encoded as plain text. Rows are
    independent, so ``doc_id`` may be null or duplicated. The file must define a byte-level BPE tokenizer.
    """
    broadcast_config = docs.sparkSession.sparkContext.broadcast(
        _load_byte_level_config(tokenizer_path)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_config.value)
        tokenizer.encode_special_tokens = True
        segment_cache = BoundedCache(
            partial(_encode_segment, tokenizer, tokenizer.model)
        )
        for chunk in iter_text_chunks(batches):
            ids, offsets = _tokenize(chunk["text"], segment_cache)
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            row_indices, piece_indices = expand_run_indices(-(-doc_tokens // capacity))
            lengths = np.minimum(
                capacity, doc_tokens[row_indices] - piece_indices * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids, counts_to_offsets(lengths) * ID_TYPE.itemsize
                    ),
                    "doc_tokens": doc_tokens[row_indices],
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Raises `InputError` unless every ``length`` is between 1 and ``capacity``. Input columns are preserved,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are assigned in
    row hash order, which shuffles the documents deterministically.
    """
    row = F.struct("*").alias("row")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(row, col("length").cast("long"))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}"
        )
    slots = local_table(
        pieces.sparkSession,
        _plan_slots(histogram, capacity),
        "size long, first_number long, n_pieces long, per_sequence long, first_sequence long, first_offset long",
    )
    numbered = number_large_groups(rows, "number", [xxhash64("row")], ["length"])
    join_condition = expr(
        "length = size AND number >= first_number AND number < first_number + n_pieces"
    )
    return numbered.join(broadcast(slots), join_condition).selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * size AS `offset`",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and the piece ``lengths`` in order."""
    pieces = sort_array(collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and piece length. There are only a few patterns per length at any corpus size."""
    assigned_counts, n_sequences = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], per_sequence * repeats, per_sequence, n_sequences, offset
            assigned_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        n_sequences += repeats


def _load_byte_level_config(path: str) -> str:
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = {"use_regex": True, **(config.get("pre_tokenizer") or {})}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config.get("normalizer")
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
    return config_json


def _encode_segment(tokenizer: Tokenizer, model: Model, segment: str) -> bytes:
    """Encode ``segment`` as packed token ids.

    An alphabetic word is a single pre-token, so it is passed directly to the model, which is four times as fast.
    """
    if segment.removeprefix(" ").isalpha():
        ids = [
            token.id
            for token in model.tokenize(
                segment.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
        ]
    else:
        ids = tokenizer.encode(segment, add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    These occur at text boundaries, before a space followed by a non-whitespace character, between a letter
    and following punctuation, and on both sides of a single newline after a letter or punctuation.
    """
    is_letter = _IS_LETTER[data]
    is_punctuation = _IS_SIGN[data]
    is_non_space = _IS_NON_SPACE_START[data]
    is_non_space[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    line_breaks = np.flatnonzero(
        (is_letter | is_punctuation)[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[line_breaks + 1] = is_boundary[line_breaks + 2] = is_boundary[
        offsets
    ] = True
    return np.flatnonzero(is_boundary)


def _tokenize(
    texts: pa.Array, segment_cache: Mapping[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and each text's offset. Each distinct segment is tokenized once."""
    data, offsets = get_byte_buffers(texts)
    boundaries = _find_safe_boundaries(data, offsets)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    unique_segments = segments.dictionary.cast(pa.string()).to_numpy(
        zero_copy_only=False
    )
    ids, starts = get_byte_buffers(
        pa.array(
            [segment_cache[text] for text in unique_segments], pa.large_binary()
        ).take(segments.indices)
    )
    return (
        ids.view(ID_TYPE),
        starts[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
    )
