"""Tests for near-duplicate clustering."""

import random

import pytest

from flowloom.llm import near_dedup, queries
from flowloom.llm.components import Components
from flowloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from flowloom.runtime.staging import local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    make_corpus,
    make_random_words,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        (words[i],) = make_random_words(rng, 1)
    return words


def make_near_duplicate_texts():
    """Generate near-duplicates above and below the threshold, a chain of edits, and short texts sharing a passage."""
    rng = random.Random(3)
    original = make_random_words(rng, 100)
    passage = make_random_words(rng, 70)
    chain = [make_random_words(rng, 120)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(50)]
    padded = [
        make_random_words(rng, rng.randint(0, 25))
        + passage
        + make_random_words(rng, rng.randint(3, 12))
        for _ in range(60)
    ]
    texts = (
        [" ".join(words) for words in chain + variants + padded]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a  B", "É b", "é b"]
    )
    rng.shuffle(texts)
    return texts


def collect_clusters(df):
    return set(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(short_list=500),
        SimilarityConfig(percent=60, short_list=6),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    texts = make_near_duplicate_texts()
    marked = mark_near_duplicates(make_corpus(spark, texts), similarity)
    assert collect_clusters(marked) == brute_force_clusters(
        dict(enumerate(texts)), similarity.percent
    )


def test_similarity_threshold_is_inclusive(spark, either_plan):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs = make_corpus(
        spark,
        [
            make_text("a", 400),
            make_text("a", 300),
            make_text("b", 400),
            make_text("b", 299),
        ],
    )
    expected = {
        (0, 400, 0, True),
        (1, 300, 0, False),
        (2, 400, 2, True),
        (3, 299, 3, True),
    }
    assert collect_clusters(mark_near_duplicates(docs)) == expected


def test_large_clusters_and_boilerplate_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(4)
    original = make_random_words(rng, 200)
    passage = make_random_words(rng, 80)
    texts = [apply_random_edits(rng, original, 1) for _ in range(500)] + [
        passage + make_random_words(rng, 20) for _ in range(500)
    ]
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    marked = mark_near_duplicates(
        make_corpus(spark, [" ".join(words) for words in texts])
    )
    assert sorted(row.doc_id for row in marked.where("kept").collect()) == [
        0,
        *range(500, 1000),
    ]
    assert sum(pair_counts) < 5 * len(texts)


def test_connected_components_merge_incrementally(spark):
    nodes = list(range(60))
    random.Random(2).shuffle(nodes)
    path = list(zip(nodes, nodes[1:]))
    components = Components()
    for edges in (path[:25] + path[30:], path[25:29]):
        components = components.joined_by(
            local_table(spark, edges, "left long, right long")
        )
    expected = {
        node: min(component)
        for component in (nodes[:30], nodes[30:])
        for node in component
    }
    assert (
        dict(components.label(spark.range(60), "id", "component").collect()) == expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = make_corpus(
        spark, ["a b c", "a b c", "A B C", "a b c", None], ids=[3, 3, 4, None, 5]
    )
    docs = with_conflicting_columns(docs, "kept", "row", "row_id", "tag", "n")
    assert collect_clusters(mark_near_duplicates(docs)) == {
        (3, 1, 3, True),
        (4, 1, 3, False),
        (5, 0, 5, True),
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        3,
        3,
        5,
        None,
    ]


def test_handles_very_long_texts(spark):
    rng = random.Random(6)
    words = make_random_words(rng, 450_000)
    docs = make_corpus(
        spark,
        [
            " ".join(words),
            " ".join(apply_random_edits(rng, words, 100)),
            " ".join(words[:300_000]),
        ],
    )
    assert [
        row.component_id for row in sorted(mark_near_duplicates(docs).collect())
    ] == [0, 0, 2]


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0


def test_rejects_insufficient_sketch_size():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)


def test_job_matches_brute_force(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in load_sample_rows("documents")}
    assert collect_clusters(
        queries.near_duplicates(spark, sample_dir("sf0.01"))
    ) == brute_force_clusters(texts)
