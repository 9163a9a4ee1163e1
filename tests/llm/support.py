"""Synthetic test corpora and brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flowloom.runtime.staging import local_table
from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\0",
    "Ünï çödé\u00a0字 🙂",
    "a" * 700,
    "ab " * 300,
]
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a three-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    return local_table(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b c")))


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_tokenizer_edge_cases(n_texts: int) -> list[str]:
    """Generate texts that stress pre-tokenization: contractions, whitespace runs, digits and non-Latin scripts."""
    rng = random.Random(8)
    parts = [
        *"  '!1\n\t\xa0\x1c\x85\u2003\u3000é字🙂a",
        "'ll",
        "'s",
        "the",
        "ing",
        "2024",
        "<|endoftext|>",
    ]
    return [
        "".join(rng.choice(parts) * rng.choice([1, 1, 1, 2, 9]) for _ in range(60))
        for _ in range(n_texts)
    ]


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n_words)]


def make_overlapping_texts(seed: int, n_texts: int = 60) -> list[str]:
    """Generate texts that share excerpts of a few passages at random offsets, and often one fixed 60-word excerpt."""
    rng = random.Random(seed)
    passages = [make_random_words(rng, 120) for _ in range(4)]
    texts = []
    for _ in range(n_texts):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, 80)
            words += (
                make_random_words(rng, rng.randint(0, 40))
                + rng.choice(passages)[start : start + rng.randint(25, 50)]
            )
        texts.append(
            " ".join(
                words
                + passages[0][:60] * rng.randint(0, 1)
                + make_random_words(rng, rng.randint(0, 9))
            )
        )
    return texts + texts[:3]


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def brute_force_repeats(
    sequences: Sequence[Sequence], width: int
) -> list[tuple[list[tuple[int, int]], list]]:
    """For each sequence, return the (start, length) spans covered by repeated n-grams and the remaining items."""
    ngram_counts = Counter(
        items[i : i + width]
        for items in sequences
        for i in range(len(items) - width + 1)
    )
    results = []
    for items in sequences:
        repeat_mask, span_end = [], 0
        for i in range(len(items)):
            span_end = i + width if ngram_counts[items[i : i + width]] > 1 else span_end
            repeat_mask.append(i < span_end)
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(items)), repeat_mask.__getitem__)
            if is_repeat
        ]
        results.append(
            (
                [(run[0], len(run)) for run in runs],
                [x for x, is_repeat in zip(items, repeat_mask) if not is_repeat],
            )
        )
    return results


def brute_force_clusters(
    texts: dict[int, str | None], threshold_pct: int = 75
) -> set[tuple[int, int, int, bool]]:
    """Cluster texts by all-pairs Jaccard similarity.

    Return (document ID, shingle count, cluster ID, is representative) for each document.
    """
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(LOWER_ASCII))
        shingles[doc_id] = {
            words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            n_shared
            and 100 * n_shared
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n_shared)
            and clusters[a] != clusters[b]
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return {
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    }
