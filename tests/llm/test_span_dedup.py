"""Tests for deduplication of repeated byte substrings and word sequences."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowloom.llm import queries
from flowloom.llm.definitions import get_reference_sql
from flowloom.llm.prefix_free import Triggers, compute_suffix_ranks
from flowloom.llm.substring_dedup import (
    MAX_PERIOD,
    difference_cover,
    remove_repeated_windows,
)
from flowloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_repeats,
    make_corpus,
    make_overlapping_texts,
    make_random_words,
    load_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, run_sql, sample_dir


def get_removed_spans(row):
    return [tuple(span) for span in row.removed]


def generate_two_char_texts(separator):
    rng = random.Random(5)
    return [separator.join(rng.choices("\0b", k=rng.randint(0, 90))) for _ in range(20)]


@given(st.integers(1, 40), st.lists(st.sampled_from([0, 1, 255]), max_size=150))
def test_every_substring_of_depth_bytes_contains_a_trigger(depth, values):
    triggers = Triggers(depth)
    _, positions = triggers.find(np.array(values, np.uint8), np.array([0, len(values)]))
    for start in range(len(values) - depth + 1):
        assert any(start <= pos <= start + depth - triggers.width for pos in positions)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_prefix_doubling_sorts_suffixes(symbols):
    ranks = compute_suffix_ranks(np.array(symbols), np.full(len(symbols), len(symbols)))
    assert np.argsort(ranks).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_difference_cover_covers_every_offset():
    for period in range(1, MAX_PERIOD + 1):
        cover = difference_cover(period)
        assert all(
            any((residue + offset) % period in cover for residue in cover)
            for offset in range(period)
        )
    assert len(difference_cover(28)) == 6


@pytest.mark.parametrize(
    ("min_bytes", "shard_fragments"),
    [(200, 2000), (200, 4), (11, 2000), (11, 20), (1, 2000)],
)
def test_repeated_bytes_match_brute_force(spark, min_bytes, shard_fragments):
    texts = (
        make_overlapping_texts(min_bytes)
        + EDGE_CASE_TEXTS
        + generate_two_char_texts("")
    )
    encoded = [(text or "").encode() for text in texts]
    rows = sorted(
        remove_repeated_bytes(
            make_corpus(spark, texts), min_bytes, shard_fragments
        ).collect()
    )
    assert [row.n_bytes for row in rows] == list(map(len, encoded))
    assert [
        (get_removed_spans(row), list(row.kept)) for row in rows
    ] == brute_force_repeats(encoded, min_bytes)


@pytest.mark.parametrize("window", [35, 50, 11, 1])
def test_repeated_windows_match_brute_force(spark, window):
    texts = (
        make_overlapping_texts(window)
        + EDGE_CASE_TEXTS
        + generate_two_char_texts(" \n")
    )
    words = [split_words(text) for text in texts]
    rows = sorted(remove_repeated_windows(make_corpus(spark, texts), window).collect())
    assert [row.n_words for row in rows] == list(map(len, words))
    expected = [
        (spans, " ".join(kept_words))
        for spans, kept_words in brute_force_repeats(words, window)
    ]
    assert [(get_removed_spans(row), row.text) for row in rows] == expected


def test_detects_full_windows_at_every_offset_and_ignores_shorter_runs(spark):
    def make_text(name, offset, run):
        return " ".join([f"{name}-{i}" for i in range(offset)] + run + [name])

    runs = {
        (offset, n): [f"w{offset}.{n}.{i}" for i in range(n)]
        for offset in range(30)
        for n in (34, 35)
    }
    texts = [
        make_text(f"{side}{key}".replace(" ", ""), key[0] * side, run)
        for key, run in runs.items()
        for side in (0, 1)
    ]
    expected = [
        [(offset * side, 35)] * (n == 35) for offset, n in runs for side in (0, 1)
    ]
    assert [
        get_removed_spans(row)
        for row in sorted(remove_repeated_windows(make_corpus(spark, texts)).collect())
    ] == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(
    spark, crowded, remove
):
    rng = random.Random(1)
    duplicate, first, second, long_text = (
        " ".join(make_random_words(rng, n_words)) for n_words in (80, 70, 300, 500_000)
    )
    docs = make_corpus(
        spark,
        [duplicate, duplicate, first, second, long_text],
        ids=[1, 1, None, None, 1],
    )
    rows = remove(
        with_conflicting_columns(docs, "owner", "tag", "key", "removed")
    ).collect()
    actual = [
        (
            row.doc_id,
            len(row[3]) if remove is remove_repeated_windows else len(row[3].decode()),
        )
        for row in rows
    ]
    expected = [
        (1, 0),
        (1, 0),
        (None, len(first)),
        (None, len(second)),
        (1, len(long_text)),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_windows])
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_null_or_empty_texts(spark, remove, texts):
    assert [row.removed for row in remove(make_corpus(spark, texts)).collect()] == [
        [] for _ in texts
    ]


def test_repeated_bytes_job_matches_brute_force(spark):
    docs = load_sample_rows("documents", "sf0.001")
    encoded = [doc["text"].encode() for doc in docs]
    expected = [
        (
            doc["doc_id"],
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc, text, (spans, kept_bytes) in zip(
            docs, encoded, brute_force_repeats(encoded, 200)
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, sample_dir("sf0.001")).collect())
    ) == sorted(expected)


def test_repeated_windows_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_table(
        queries.repeated_windows(spark, data_dir),
        run_sql(get_reference_sql("repeated_windows"), data_dir),
    )
