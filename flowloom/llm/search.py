"""Exact top-k search by inner product.

The top level of a cover tree partitions the data into cells, and oversized cells are hash-partitioned into
blocks of bounded size. A search has two steps:

1. Each query probes one block of its best cell. The k-th score there is a lower bound (``floor``) for its result.
2. The query is routed only to the cells whose covering radius still allows a score above that bound.

Both steps search a query block against a data block using two cover trees (`flowloom.llm.cover_tree`). Only
rows above the lower bound, at most k per query and block, are shuffled to the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from flowloom.llm.arrays import to_list_array, list_lengths, expand_run_indices
from flowloom.llm.cover_tree import ROUNDING_TOLERANCE, DualTreeSearch, greedy_cover
from flowloom.runtime.staging import materialize, stage

BLOCK_ROWS = 16_384
MAX_CELLS = 2048
SAMPLED_ROWS_PER_CELL = 4

# Number of rows compared against all centres at once.
ROUTING_BATCH_SIZE = 1024

_VECTOR_SCHEMA = "vec_id long, vector array<double>"
_TILE_KEY = ("cell", "query_block", "data_block")


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and a numeric array ``vector``; other columns are ignored. A query
    never matches its own id, ties go to the smaller id, and all rows are returned if there are fewer than ``k``.
    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate data rows each count as a separate match, and queries with the same id share one
    ranking. If either input is empty, the result is empty. ``block_rows`` bounds the rows a task holds from
    each input and does not affect the result.
    """
    return VectorIndex.build(data, block_rows).search(queries, k)


@dataclass(frozen=True)
class Cells:
    """The centre, the covering radius and the number of distinct rows of each cell."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def most_promising(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the cell with the best-scoring centre for each query, preferring cells with more than ``k`` rows."""
        return np.where(
            self.sizes > k, _inner_products(queries, self.centres), -np.inf
        ).argmax(axis=1)

    def above(self, queries: np.ndarray, lower_bounds: np.ndarray) -> pa.ListArray:
        """Return the cells that may contain a score above each query's lower bound."""
        cell_lists = []
        for start in range(0, len(queries), ROUTING_BATCH_SIZE):
            batch = slice(start, start + ROUTING_BATCH_SIZE)
            upper_bounds = _inner_products(queries[batch], self.centres) + np.outer(
                _norms(queries[batch]), self.radii
            )
            is_candidate = (upper_bounds >= lower_bounds[batch, None]) & (
                self.sizes > 0
            )
            cell_lists.append(
                to_list_array(np.nonzero(is_candidate)[1], is_candidate.sum(axis=1))
            )
        return pa.concat_arrays(cell_lists)

    def safely_below(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Lower the scores by a margin that exceeds the rounding error of any score or bound."""
        max_norm = (_norms(self.centres) + self.radii).max()
        return np.nextafter(
            scores - ROUNDING_TOLERANCE * max_norm * _norms(queries), -np.inf
        )


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index of deduplicated data ``rows``, each with its count (``copies``) and assigned ``cell``."""

    rows: DataFrame
    cells: Cells
    block_rows: int

    @staticmethod
    def build(
        data: DataFrame, block_rows: int = BLOCK_ROWS, max_cells: int = MAX_CELLS
    ) -> VectorIndex:
        """Build an index by assigning every valid row to the nearest of at most ``max_cells`` centres.

        Centres are chosen from a sample of `SAMPLED_ROWS_PER_CELL` rows per cell, but radii are computed over
        all rows. The sample therefore affects pruning efficiency, never the search results.
        """
        data = _filter_valid_vectors(data)
        sc = data.sparkSession.sparkContext
        n_cells = min(
            max_cells,
            max(sc.defaultParallelism, math.ceil(2 * data.count() / block_rows)),
        )
        centres_bc = sc.broadcast(_choose_centres(data, n_cells))

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                points, centres = _pad_to_same_width(
                    _to_matrix(batch["vector"]), centres_bc.value
                )
                nearest = (_norms(centres) ** 2 - 2 * points @ centres.T).argmin(axis=1)
                yield batch.append_column("cell", nearest).append_column(
                    "gap", _norms(points - centres[nearest])
                )

        deduplicated = data.groupBy("vec_id", "vector").agg(count("*").alias("copies"))
        rows = stage(
            deduplicated.mapInArrow(
                assign_cells, f"{_VECTOR_SCHEMA}, copies long, cell long, gap double"
            ),
            "vectors",
        )
        radii = np.zeros(len(centres_bc.value))
        sizes = np.zeros(len(centres_bc.value), int)
        for cell, radius, size in (
            rows.groupBy("cell").agg(F.max("gap"), count("*")).collect()
        ):
            radii[cell], sizes[cell] = radius, size
        return VectorIndex(
            rows.drop("gap"), Cells(centres_bc.value, radii, sizes), block_rows
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows for each query. See `top_inner_products` for details."""

        def search_tile(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
            scores, ids = _search_block(query_block, data_block, k)
            hits = np.nonzero(scores > query_block["floor"].to_numpy()[:, None])
            return pa.table(
                {
                    "query_id": query_block["vec_id"].take(hits[0]),
                    "vec_id": ids[hits],
                    "score": scores[hits],
                }
            )

        tiles = self._tiles(self.visits(queries, k))
        candidates = tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    def visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and candidate ``cell``, with a lower bound (``floor``) on the query's k-th score."""
        if k < 1:
            raise ValueError("k must be at least 1")
        cells_bc = queries.sparkSession.sparkContext.broadcast(self.cells)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                yield batch.append_column(
                    "cell",
                    cells_bc.value.most_promising(_to_matrix(batch["vector"]), k),
                )

        def probe_tile(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
            points = _to_matrix(query_block["vector"].combine_chunks())
            lower_bounds = cells_bc.value.safely_below(
                points, _search_block(query_block, data_block, k)[0][:, -1]
            )
            candidate_cells = (
                cells_bc.value.above(points, lower_bounds)
                if len(points)
                else pa.array([], pa.list_(pa.int64()))
            )
            return pa.table(
                {
                    "vec_id": query_block["vec_id"],
                    "vector": query_block["vector"],
                    "floor": lower_bounds,
                    "cells": candidate_cells,
                }
            )

        routed = materialize(
            _filter_valid_vectors(queries)
            .distinct()
            .mapInArrow(route_queries, f"{_VECTOR_SCHEMA}, cell long")
        )
        tiles = self._tiles(
            routed.withColumn("floor", lit(-math.inf)), only="data_block = 0"
        )
        probed = stage(
            tiles.applyInArrow(
                probe_tile, f"{_VECTOR_SCHEMA}, floor double, cells array<long>"
            ),
            "floors",
        )
        return probed.select(
            "vec_id", "vector", "floor", explode("cells").alias("cell")
        )

    def _tiles(self, queries: DataFrame, only: str = "true") -> PandasCogroupedOps:
        """Cogroup every query block with every data block in the same cell. The broadcast has one row per cell."""

        def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(count("*") / self.block_rows).alias(count_col)
            )

        def hash_to_block(count_col: str) -> Column:
            return pmod(xxhash64("vec_id", "vector"), count_col)

        def explode_blocks(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        block_counts = broadcast(
            materialize(
                count_blocks(queries, "n_ours").join(
                    count_blocks(self.rows, "n_theirs"), "cell"
                )
            )
        )
        query_df = queries.join(block_counts, "cell")
        data_df = self.rows.join(block_counts, "cell")
        query_df = query_df.withColumns(
            {
                "query_block": hash_to_block("n_ours"),
                "data_block": explode_blocks("n_theirs"),
            }
        )
        data_df = data_df.withColumns(
            {
                "query_block": explode_blocks("n_ours"),
                "data_block": hash_to_block("n_theirs"),
            }
        )
        return (
            query_df.where(only)
            .groupBy(*_TILE_KEY)
            .cogroup(data_df.where(only).groupBy(*_TILE_KEY))
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<double>")
    )
    return typed_df.where(
        isnotnull("vec_id") & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _choose_centres(data: DataFrame, n_cells: int) -> np.ndarray:
    """Choose well-separated centres from a sample, or return the origin if the data is empty."""
    sample = (
        data.orderBy(xxhash64("vec_id", "vector"))
        .limit(SAMPLED_ROWS_PER_CELL * n_cells)
        .toArrow()
    )
    if not sample.num_rows:
        return np.zeros((1, 0))
    points = _to_matrix(sample["vector"].combine_chunks())
    centre_indices, _, _ = greedy_cover(points, points[0], max_centres=n_cells)
    return points[[0, *centre_indices]]


def _search_block(
    queries: pa.Table, data: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and ids in a block. Unfilled slots hold the query's lower bound."""
    lower_bounds = queries["floor"].to_numpy()
    if not queries.num_rows or not data.num_rows:
        return np.repeat(lower_bounds[:, None], k, axis=1), np.zeros(
            (len(lower_bounds), k), np.int64
        )
    # A top-k result can contain at most k copies of a row.
    data = data.take(expand_run_indices(np.minimum(data["copies"].to_numpy(), k))[0])
    query_matrix, data_matrix = _pad_to_same_width(
        *(_to_matrix(table["vector"].combine_chunks()) for table in (queries, data))
    )
    result = DualTreeSearch(
        queries["vec_id"].to_numpy(),
        query_matrix,
        data["vec_id"].to_numpy(),
        data_matrix,
        k,
        floors=lower_bounds,
    )
    return result.scores, result.ids


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROUTING_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), ROUTING_BATCH_SIZE)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[expand_run_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, : right.shape[1]] @ right[:, : left.shape[1]].T


def _norms(points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points, axis=1)
