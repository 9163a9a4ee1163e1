"""Noisy-channel decoding of obfuscated words, such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Each text segment defines a lattice of candidate decodings: a look-alike may replace a letter, a separator may
have been inserted into a word, and a character may have been repeated. The Viterbi algorithm finds the decoding
that minimizes these channel costs plus its cost under a character n-gram model fitted on the corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowloom.llm.arrays import BoundedCache, TokenizedTexts, iter_text_chunks
from flowloom.llm.corpus import select_id_and_text

# The model predicts a symbol from the previous three. Symbol 0 is the word boundary, 1 to 26 are a-z, and all
# other letters share the last five. This fixes the size of the cost table at 4 MB.
NGRAM_ORDER = 4
ALPHABET_SIZE = 32

# Leetspeak and Cyrillic homoglyphs, mapped to the Latin letters that each may represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "()": "o",
    "/\\": "a",
    "\\/": "v",
    "|)": "d",
    "|<": "k",
    "|_": "l",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "і": "i",
}

# Channel costs in nats.
LOOKALIKE_COST = 2.0
LITERAL_PUNCTUATION_COST = 6.0
INSERTED_PUNCTUATION_COST = 4.5
INSERTED_SPACE_COST = 1.0
DOUBLED_LETTER_COST = 7.0
ELONGATION_COST = 0.5

# Punctuation that may be inserted into words (the last four are invisible), and that which only surrounds them.
INSERTED_PUNCTUATION = ".,-_*~/\u00ad\u200b\u200c\u200d"
OUTER_PUNCTUATION = ".,;:?\"'«»“”‘’"
MIN_SPACED_LETTERS = 3

# A lattice splits into independent regions wherever enough unambiguous letters determine the model's context.
_AMBIGUOUS_CHAR_PATTERN = rf"[\W\d_{''.join(filter(str.isalpha, LOOKALIKES))}]"
_AMBIGUOUS_RE = re.compile(rf"{_AMBIGUOUS_CHAR_PATTERN}|(.)\1")
_AMBIGUOUS_REGION_RE = re.compile(
    rf"(?:{_AMBIGUOUS_CHAR_PATTERN}|(?<=(.))\1)(?:.{{0,{NGRAM_ORDER - 2}}}?(?:{_AMBIGUOUS_CHAR_PATTERN}|(?<=(.))\2))*"
)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Return the cost in nats of every symbol in every context, fitted on the alphabetic words in ``docs``.

    N-gram orders are combined with Witten-Bell interpolation. If there are no words, all symbols cost the same.
    """
    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(_count_ngrams, "gram int, n long")
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    probabilities = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[ALPHABET_SIZE] * order).sum(axis=0)
        n_distinct = np.maximum(1, (order_counts > 0).sum(axis=-1, keepdims=True))
        probabilities = (order_counts + n_distinct * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def deobfuscate_texts(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` of each input row, as lowercase words joined by spaces.

    Numbers and punctuation are dropped. A null text or one without letters becomes an empty string.
    """
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(character_costs)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(broadcast_costs.value)
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": decoder.restore(chunk["text"]).joined(),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        decode_partition, "doc_id long, text string"
    )


class Decoder:
    """Deobfuscates the texts of one task, caching the result for each distinct segment and lattice region."""

    def __init__(self, character_costs: np.ndarray):
        paths = BoundedCache(partial(_viterbi, memoryview(character_costs)))
        self._readings = BoundedCache(partial(_decode_segment, paths))

    def restore(self, texts: pa.Array) -> TokenizedTexts:
        return _join_spaced_letters(_tokens(texts)).translated(
            self._readings.__getitem__
        )


def _decode_segment(paths: Mapping[str, str], stretch: str) -> str:
    if not unicodedata.is_normalized("NFKC", stretch):
        stretch = unicodedata.normalize("NFKC", stretch).lower()
    if not _AMBIGUOUS_RE.search(stretch):
        return stretch
    if not any(map(str.isalpha, stretch)):
        return ""
    return _AMBIGUOUS_REGION_RE.sub(partial(_decode_region, paths), stretch)


def _decode_region(paths: Mapping[str, str], region: re.Match) -> str:
    left_context = region.string[
        max(0, region.start() - NGRAM_ORDER + 1) : region.start()
    ]
    right_context = region.string[region.end() : region.end() + NGRAM_ORDER - 1]
    return paths[left_context + region[0] + right_context][
        len(left_context) : -len(right_context) - 1
    ]


def _viterbi(costs: memoryview, stretch: str) -> str:
    """Decode the minimum-cost path through the lattice of ``stretch``. States are character model contexts."""
    n_contexts = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
    trellis = defaultdict(dict, {0: {0: (0.0, None)}})
    for position, arcs in enumerate(_build_lattice(stretch)):
        states = trellis.pop(position).items()
        for length, output, channel_cost in arcs:
            next_states = trellis[position + length]
            symbol = output and _symbol_id(output)
            for context, (cost, backpointer) in states:
                cost += channel_cost
                if output:
                    ngram = context * ALPHABET_SIZE + symbol
                    cost += costs[ngram] if ngram else 0
                    context = ngram % n_contexts if symbol else 0
                if context not in next_states or cost < next_states[context][0]:
                    next_states[context] = cost, (backpointer, output)
    outputs, (_, backpointer) = [], trellis[len(stretch) + 1][0]
    while backpointer:
        backpointer, output = backpointer
        outputs.append(output)
    return "".join(reversed(outputs))


def _build_lattice(stretch: str) -> Iterator[list[tuple[int, str, float]]]:
    """Yield the outgoing arcs of each position as (characters consumed, output, channel cost) tuples."""
    position = 0
    for character, run in groupby(stretch):
        if character.isalpha():
            arcs = [(1, character, 0.0)]
        elif unicodedata.category(character).startswith("M"):
            arcs = [(1, character, 0.0), (1, "", INSERTED_PUNCTUATION_COST)]
        elif character == " ":
            arcs = [(1, " ", 0.0), (1, "", INSERTED_SPACE_COST)]
        else:
            arcs = [(1, " ", LITERAL_PUNCTUATION_COST)] + [
                (1, "", INSERTED_PUNCTUATION_COST)
            ] * (character in INSERTED_PUNCTUATION)
        arcs += [
            (1, letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")
        ]
        run_length = len(list(run))
        for run_offset in range(run_length):
            repeat_arcs = (
                [(1, "", DOUBLED_LETTER_COST if run_length == 2 else ELONGATION_COST)]
                if run_offset
                else []
            )
            pair_letters = (
                LOOKALIKES.get(stretch[position : position + 2], "")
                if position + 1 < len(stretch)
                else ""
            )
            yield arcs + repeat_arcs + [
                (2, letter, LOOKALIKE_COST) for letter in pair_letters
            ]
            position += 1
    yield [(1, " ", 0.0)]


def _symbol_id(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - ord("a") + 1
    return 0 if letter == " " else 27 + ord(letter) % (ALPHABET_SIZE - 27)


def _tokens(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    return words.rewritten(
        TokenizedTexts.of(
            pc.utf8_trim(pc.utf8_lower(words.vocabulary), OUTER_PUNCTUATION)
        )
    )


def _join_spaced_letters(words: TokenizedTexts) -> TokenizedTexts:
    """Merge each run of `MIN_SPACED_LETTERS` or more single characters in a text into one segment, keeping spaces."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    positions = np.flatnonzero(is_single_char)
    run_starts = np.flatnonzero(np.diff(positions + rows[positions], prepend=-2) > 1)
    run_lengths = np.diff(run_starts, append=len(positions))
    is_long = run_lengths >= MIN_SPACED_LETTERS
    run_positions = positions[np.repeat(is_long, run_lengths)]
    start_positions = positions[run_starts[is_long]]
    segments = TokenizedTexts(
        words.codes[run_positions], words.vocabulary, run_lengths[is_long]
    ).joined()
    codes = words.codes.copy()
    keep_mask = np.ones(len(is_single_char), bool)
    codes[start_positions] = len(words.vocabulary) + np.arange(len(start_positions))
    keep_mask[run_positions], keep_mask[start_positions] = False, True
    return TokenizedTexts(
        codes, pa.concat_arrays([words.vocabulary, segments]), words.counts
    ).where(keep_mask)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for chunk in iter_text_chunks(batches):
        words = _tokens(chunk["text"])
        is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
        word_counts = np.bincount(words.codes, minlength=len(is_alpha)) * is_alpha
        padding = " " * (NGRAM_ORDER - 1)
        code_points = np.frombuffer(
            padding.join(["", *words.vocabulary.to_numpy(False), ""]).encode(
                "utf-32-le"
            ),
            np.int32,
        )
        symbols = np.zeros(code_points.max() + 1, np.int32)
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        symbols[distinct_code_points] = [
            _symbol_id(chr(code_point)) for code_point in distinct_code_points.tolist()
        ]
        ngrams = np.convolve(
            symbols[code_points], ALPHABET_SIZE ** np.arange(NGRAM_ORDER)
        )[NGRAM_ORDER - 1 : len(code_points)]
        weights = np.repeat(
            word_counts, pc.utf8_length(words.vocabulary).to_numpy() + NGRAM_ORDER - 1
        )
        np.add.at(counts, ngrams, weights * (ngrams % ALPHABET_SIZE**2 > 0))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed_ngrams.astype(np.int32), "n": counts[observed_ngrams]}
    )
