"""Near-duplicate clustering with bottom-k MinHash sketches.

Each text's word shingles are hashed with a single hash function, and the k smallest hashes form its sketch.
Candidate pairs come from an inverted index on those hashes. The k smallest hashes across two sketches sample
their union and give a Jaccard estimate; pairs that pass are verified against their full shingle sets.

Posting lists are never expanded into all pairs and never truncated:

- Texts with identical shingle sets are first deduplicated into a single node.
- Each posting list is compared against a few pivots at a time, until its members are in one component.
- Boilerplate produces long posting lists of dissimilar texts. Texts whose sketches consist largely of such
  hashes are also indexed by the rarest shingles of their full sets (exact prefix filtering).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flowloom.llm.arrays import (
    TokenizedTexts,
    list_column,
    mix,
    counts_to_offsets,
    sliding_reduce,
    sorted_distinct,
    iter_text_chunks,
)
from flowloom.llm.components import Components
from flowloom.llm.corpus import select_id_and_text, eager_shuffle_cleanup
from flowloom.operators.joins import lookup_join
from flowloom.runtime.staging import materialize, with_measured_size, get_size, stage

# Approximate cap on pivots per posting list per iteration. The rest are deferred to later iterations.
MAX_PIVOTS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``percent`` / 100. Sketches of ``sketch_size`` hashes miss such a pair with probability at most
    ``miss_probability``. Posting lists with more than ``short_list`` texts count as long, which only
    affects the execution plan.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-9
    short_list: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.short_list < 2:
            raise ValueError(
                "Need shingle_words >= 1, 0 < percent <= 100 and short_list >= 2"
            )
        if self.min_agreement < 1:
            raise ValueError(
                f"Sketches of {self.sketch_size} values are too small for that miss probability"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of hashes a matching pair shares in a full union sketch, up to ``miss_probability``."""
        k, p = self.sketch_size, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    def enough(self, shared: Column, size: Column) -> Column:
        """Check whether ``shared`` sketch hashes allow a match for a set of ``size``. Small sets are sketched in full."""
        return (shared >= self.min_agreement) | (100 * shared >= self.percent * size)


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per id with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    cluster) and ``kept``.

    Texts are split on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle yields one
    shingle; a null or blank text yields none and matches nothing. Rows with a null id are excluded. Rows
    with the same id count as one document, and if their texts differ, one is selected by hash. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("tag", xxhash64("text"))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        sketches = stage(_compute_sketches(texts, similarity), "sketches")
        nodes = with_measured_size(
            stage(_deduplicate_sketches(sketches), "distinct-sets")
        )
        candidates = stage(_find_candidates(nodes, similarity), "overlaps")
        sets = with_measured_size(
            stage(_compute_shingle_sets(texts, candidates, similarity), "shingle-sets")
        )
        postings = _build_sketch_postings(candidates, similarity).unionByName(
            _build_prefix_postings(sets.where("crowded"), similarity)
        )
        components = _cluster_postings(materialize(postings), sets, similarity)
    clusters = components.label(
        nodes.select("fingerprint", "node", "copies"), "node", "component_id"
    )
    labeled_docs = lookup_join(
        sketches.drop("sketch"),
        clusters,
        ["fingerprint"],
        ["component_id"],
        usage="copies",
        broadcast=False,
    )
    component_id = when(col("n") > 0, col("component_id")).otherwise(col("doc_id"))
    is_canonical = col("doc_id") == component_id
    return labeled_docs.select(
        "doc_id",
        col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster and rows with a null id, preserving all columns."""
    duplicates = (
        mark_near_duplicates(docs, similarity)
        .where("NOT kept")
        .select("doc_id", "kept")
    )
    rows = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        xxhash64("text").alias("row_id"),
    )
    return (
        lookup_join(rows, duplicates, ["doc_id"], ["kept"])
        .where("kept IS NULL")
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text in ascending order."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Pad each text so that one shorter than the shingle width still yields a shingle.
    padded = np.insert(
        words.hashes(), np.repeat(counts_to_offsets(words.counts)[1:], width - 1), 0
    )
    hashes = sliding_reduce(padded, width, mix).view(np.int64)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = counts_to_offsets(words.counts + width - 1)
    return [
        sorted_distinct(hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the shingle count ``n``, the set ``fingerprint`` and the ``sketch`` for each document id."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "tag": chunk["tag"],
                    "n": [len(hashes) for hashes in sets],
                    "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "sketch": list_column(
                        [hashes[: similarity.sketch_size] for hashes in sets]
                    ),
                }
            )

    sketches = texts.mapInArrow(
        sketch_batches,
        "doc_id long, tag long, n long, fingerprint binary, sketch array<long>",
    )
    return sketches.groupBy("doc_id").agg(
        *(min_by(name, "tag").alias(name) for name in sketches.columns[1:])
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    canonical_cols = (
        min_by(name, "doc_id").alias(name) for name in ("tag", "n", "sketch")
    )
    return sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), *canonical_cols
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``value`` occurs more than once, and add the posting list's ``length``."""
    return _join_posting_lists(
        postings,
        postings.groupBy("value").agg(F.count("*").alias("length")).where("length > 1"),
    )


def _join_posting_lists(postings: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Inner-join the ``posting_lists`` columns onto ``postings``, salting lists with a large ``length``."""
    columns = posting_lists.drop("value").columns
    return lookup_join(
        postings.drop(*columns),
        posting_lists,
        ["value"],
        columns,
        how="inner",
        usage="length",
        broadcast=False,
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share enough sketch hashes for a possible match, with their ``short_lists``.

    A node is flagged ``crowded`` if its hashes in long posting lists meet that threshold on their own.
    """
    postings = _filter_shared_postings(
        nodes.select("node", explode("sketch").alias("value"))
    )
    is_short = col("length") <= similarity.short_list
    overlap_stats = postings.groupBy("node").agg(
        F.count("*").alias("n_shared"),
        count_if(~is_short).alias("n_long"),
        collect_list(when(is_short, col("value"))).alias("short_lists"),
    )
    node_stats = overlap_stats.join(nodes.select("node", "tag", "n"), "node")
    candidates = node_stats.where(similarity.enough(col("n_shared"), col("n")))
    return candidates.withColumn(
        "crowded", similarity.enough(col("n_long"), col("n"))
    ).drop("n_shared", "n_long")


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the full ``shingles`` set and the ``sketch`` for each candidate node."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list_column(shingle_sets(chunk["text"], similarity.shingle_words))
            yield pa.record_batch(
                {"node": chunk["doc_id"], "crowded": chunk["crowded"], "shingles": sets}
            )

    candidate_texts = texts.join(
        candidates.selectExpr("node AS doc_id", "tag", "crowded").hint("merge"),
        ["doc_id", "tag"],
    )
    is_first = (
        row_number().over(Window.partitionBy("doc_id", "tag").orderBy("doc_id")) == 1
    )
    deduplicated = candidate_texts.withColumn("first", is_first).where("first")
    sets = deduplicated.mapInArrow(
        shingle_batches, "node long, crowded boolean, shingles array<long>"
    )
    return sets.withColumn("sketch", F.slice("shingles", 1, similarity.sketch_size))


def _build_sketch_postings(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build postings with ``value``, ``node``, set size ``n`` and ``reach``, the maximum size of a matching set."""
    max_match_size = expr(f"100 * n div {similarity.percent:d}")
    return candidates.select(
        explode("short_lists").alias("value"),
        "node",
        "n",
        max_match_size.alias("reach"),
    )


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build exact prefix-filter postings for ``sets``, with the same schema as `_build_sketch_postings`.

    With shingles ordered by ascending frequency, two sets become a candidate pair on their first shared
    shingle. Their overlap is bounded by the shingles remaining from there, which limits the size of a match.
    """
    shingles = sets.select(
        "node",
        F.size("shingles").cast("long").alias("n"),
        explode("shingles").alias("value"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("length"), "value")
    ranked = _filter_shared_postings(shingles).withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )
    percent = similarity.percent
    prefix = ranked.where(100 * col("remaining") >= percent * col("n"))
    max_match_size = expr(f"{100 + percent:d} * remaining div {percent:d} - n")
    return prefix.select(
        xxhash64("value").alias("value"), "node", "n", max_match_size.alias("reach")
    )


def _cluster_postings(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> Components:
    """Merge the matching members of each posting list into connected components.

    A pivot is removed from its list once it has been compared with all members in other components.
    """
    components = Components()
    for iteration in count():
        postings = materialize(
            _select_active_members(
                components.label(postings, "node", "component"), iteration, similarity
            )
        )
        if not get_size(postings).rows:
            return components
        components = components.joined_by(
            _verified(materialize(_generate_pivot_pairs(postings)), sets, similarity)
        )
        postings = postings.where("NOT is_pivot").select("value", "node", "n", "reach")


def _select_active_members(
    postings: DataFrame, iteration: int, similarity: SimilarityConfig
) -> DataFrame:
    """Select the members that could still find a new match in their posting list, and set ``is_pivot``.

    The first pivot is the most central member, which usually connects a whole group of near duplicates.
    Later iterations sample a growing number of pivots from outside the list's largest component.
    """
    component_stats = postings.groupBy("value", "component").agg(
        F.count("*").alias("size"),
        F.min("n").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.max(col("reach") - col("n")).alias("slack"),
    )
    list_stats = component_stats.groupBy("value").agg(
        F.sum("size").alias("length"),
        (F.sum("size") - F.max("size")).alias("n_strays"),
        max_by("component", struct("size", "slack", bitwise_not("component"))).alias(
            "main"
        ),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    )
    unresolved = _join_posting_lists(postings, list_stats.where("n_strays > 0"))
    in_main_component = col("component") == col("main")
    sampling_modulus = ceil(
        col("n_strays") / min(similarity.short_list**iteration, MAX_PIVOTS)
    )
    is_pivot = (
        ~in_main_component
        & (pmod(xxhash64("node", lit(iteration)), sampling_modulus) == 0)
        if iteration
        else in_main_component
    )
    active = unresolved.where("reach >= smallest AND n <= farthest")
    return active.select(
        "value", "node", "n", "reach", "component", "length", is_pivot.alias("is_pivot")
    )


def _generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each pivot (``left``) with the size-compatible members of its lists (``right``) in other components."""
    pivot = struct("node", "n", "reach", "component")
    pivots = (
        postings.where("is_pivot")
        .groupBy("value", "length")
        .agg(collect_list(pivot).alias("pivots"))
    )

    def is_candidate_pair(other: Column) -> Column:
        sizes_compatible = (other["n"] <= col("reach")) & (col("n") <= other["reach"])
        in_canonical_order = ~col("is_pivot") | (other["node"] < col("node"))
        return (
            sizes_compatible
            & in_canonical_order
            & (other["component"] != col("component"))
        )

    with_pivots = _join_posting_lists(postings, pivots)
    pivot_node = explode(F.filter("pivots", is_candidate_pair)["node"])
    return with_pivots.select(
        pivot_node.alias("left"), col("node").alias("right")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter ``pairs`` by the union sketch estimate, then by exact Jaccard similarity on the full sets."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        with_left = lookup_join(
            df, sets, {"left": "node"}, {"a": column}, broadcast=False
        )
        return lookup_join(
            with_left, sets, {"right": "node"}, {"b": column}, broadcast=False
        )

    intersection = array_intersect("a", "b")
    union_sketch = F.slice(sort_array(array_union("a", "b")), 1, similarity.sketch_size)
    passes_estimate = similarity.enough(
        F.size(array_intersect(union_sketch, intersection)), F.size(union_sketch)
    )
    candidate_pairs = materialize(
        join_both_sides(pairs, "sketch").where(passes_estimate).select("left", "right")
    )
    intersection_size = F.size(intersection).cast("long")
    total_size = F.size("a").cast("long") + F.size("b")
    is_match = (
        100 + similarity.percent
    ) * intersection_size >= similarity.percent * total_size
    return (
        join_both_sides(candidate_pairs, "shingles")
        .where(is_match)
        .select("left", "right")
    )
