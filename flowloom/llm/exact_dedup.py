"""Exact deduplication with separate handling of heavy hitters, using only built-in functions.

Texts are duplicates if they are identical after lowercasing A-Z. A Misra-Gries sketch identifies the frequent
digests. These are counted exactly and broadcast with the id to keep, so their duplicates are resolved
map-side. Only the remaining, infrequent digests are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    length,
    lower,
    octet_length,
    row_number,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from flowloom.llm.corpus import valid_utf8_text
from flowloom.runtime.staging import materialize

MAX_TRACKED_DIGESTS = 10_000


def mark_exact_duplicates(
    docs: DataFrame, counters: int = MAX_TRACKED_DIGESTS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The largest id in each duplicate group is kept; null and empty texts are equal. A null id is kept only if its
    group has no other id. Repeated rows count towards ``group_size`` and get the same result.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    ``counters`` sets the sketch size and bounds the broadcast; it does not affect the result.
    """
    digests = materialize(_hash_texts(docs))
    joined = digests.join(
        broadcast(aggregate_frequent_digests(digests, counters)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    group_columns = {
        "keep_id": F.max("doc_id").over(window),
        "group_size": count("*").over(window),
    }
    frequent_rows = joined.where("group_size IS NOT NULL")
    infrequent_rows = joined.where("group_size IS NULL").withColumns(group_columns)
    return frequent_rows.unionByName(infrequent_rows).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = MAX_TRACKED_DIGESTS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and leaving all its columns unchanged.

    Equality and edge cases follow `mark_exact_duplicates`; only one copy of a repeated row is kept. Duplicates
    of a frequent text are filtered out before the shuffle.
    """
    frequent_digests = aggregate_frequent_digests(
        materialize(_hash_texts(docs)), counters
    )
    joined = _hash_texts(docs, struct("*").alias("row")).join(
        broadcast(frequent_digests), "digest", "left"
    )
    candidates = joined.where("group_size IS NULL OR doc_id <=> keep_id")
    window = Window.partitionBy("digest").orderBy(desc("doc_id"), F.hash("row.text"))
    return (
        candidates.withColumn("place", row_number().over(window))
        .where("place = 1")
        .select("row.*")
    )


def aggregate_frequent_digests(
    digests: DataFrame, counters: int = MAX_TRACKED_DIGESTS
) -> DataFrame:
    """Compute the exact ``keep_id`` and ``group_size`` for at most ``counters`` frequent digests.

    ``approx_top_k`` is Spark's mergeable Misra-Gries sketch: each task keeps a fixed number of counters
    and decrements them all on overflow. It undercounts by less than 3 / ``counters`` of the rows and
    reports every digest with twice that frequency. The exact count then drops digests without duplicates.
    """
    top_k = digests.agg(
        expr(f"approx_top_k(hex(digest), {counters:d}, {counters:d})").alias("counters")
    )
    candidates = top_k.select(inline("counters")).select(unhex("item").alias("digest"))
    candidate_rows = digests.join(
        broadcast(materialize(candidates)), "digest", "left_semi"
    )
    group_stats = candidate_rows.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return materialize(group_stats.where("group_size > 1"))


def _hash_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        valid_utf8_text().alias("text"),
        *extra_columns,
    )
    return texts.withColumn("digest", unhex(sha2(_lower_ascii(col("text")), 256))).drop(
        "text"
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. For all-ASCII text, ``lower`` is equivalent to ``translate`` and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
