"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql.functions import col, when

from flowloom.llm import queries
from flowloom.llm.definitions import get_reference_sql
from flowloom.llm.exact_dedup import (
    drop_exact_duplicates,
    aggregate_frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.support import make_corpus, with_conflicting_columns
from tests.support import assert_same_table, get_physical_plan, run_sql, sample_dir


def test_lowercases_only_ascii_and_keeps_largest_id(spark):
    docs = make_corpus(
        spark, ["Ab É", "aB É", "ab é", None, "", "AB", "ab", "x" * 2_000_000]
    )
    rows = sorted(mark_exact_duplicates(docs).collect())
    assert [row.keep_id for row in rows] == [1, 1, 2, 4, 4, 6, 6, 7]
    assert [row.group_size for row in rows] == [2, 2, 1, 2, 2, 2, 2, 1]
    assert [row.doc_id for row in rows if row.kept] == [1, 2, 4, 6, 7]
    assert rows[0].text_sha256 == hashlib.sha256("ab É".encode()).hexdigest()


def test_finds_frequent_digest_when_digests_outnumber_counters(spark):
    digest = (
        when(col("id") % 3 == 0, -1).otherwise(col("id")).cast("string").cast("binary")
    )
    digests = spark.range(0, 3000, numPartitions=4).select(
        col("id").alias("doc_id"), digest.alias("digest")
    )
    assert [
        tuple(row) for row in aggregate_frequent_digests(digests, counters=20).collect()
    ] == [(b"-1", 2997, 1000)]


@pytest.mark.parametrize("counters", [1, 20, 10_000])
def test_result_is_independent_of_broadcast_shuffle_split(spark, counters):
    texts = [
        "hot" if doc_id % 3 == 0 else f"text {doc_id // 4}" for doc_id in range(600)
    ]
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    docs = make_corpus(spark, texts)
    marked = sorted(mark_exact_duplicates(docs, counters).collect())
    assert [(row.keep_id, row.group_size) for row in marked] == [
        (keep_ids[text], texts.count(text)) for text in texts
    ]
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs, counters).collect()
    ) == sorted(keep_ids.values())


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = make_corpus(spark, ["a", "a", "a", "b", None], ids=[None, 5, 5, None, 6])
    docs = with_conflicting_columns(docs, "digest", "keep_id", "row", "place")
    marked = [tuple(row)[:4] for row in mark_exact_duplicates(docs).collect()]
    expected = [
        (None, 5, 3, False),
        (5, 5, 3, True),
        (5, 5, 3, True),
        (None, None, 1, True),
        (6, 6, 1, True),
    ]
    assert sorted(marked, key=str) == sorted(expected, key=str)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((tuple(row)[:3] for row in deduplicated.collect()), key=str) == [
        (5, "a", "mine"),
        (6, None, "mine"),
        (None, "b", "mine"),
    ]


def test_handles_empty_corpus(spark):
    assert (
        mark_exact_duplicates(make_corpus(spark, [])).count()
        == drop_exact_duplicates(make_corpus(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql_without_python_udfs(spark):
    result = queries.exact_duplicates(spark, sample_dir("sf0.01"))
    assert_same_table(
        result, run_sql(get_reference_sql("exact_duplicates"), sample_dir("sf0.01"))
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
