"""Exact maximum inner product search over integer vectors, using pivot-based pruning.

The distances from every vector to a few dozen pivots are precomputed. By the triangle inequality,
the largest difference between two rows of that table is a lower bound on the distance between their
vectors (Micó, Oncina and Vidal, 1994), which gives an upper bound on the inner product:

    dot(q, x) = (|q|^2 + |x|^2 - distance^2) / 2

Candidates are scored in descending order of upper bound until no bound reaches the k-th best score.
Queries and candidates are compared in blocks, so task memory is independent of either input's size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillworks.functions import ColumnOrName
from tillworks.scratch import materialize_to_parquet

# Inner products of vectors whose squared norm is below this limit fit in a signed 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62
# Relative margin that widens the bounds; several times the worst-case float32 rounding error.
_ROUNDING_MARGIN = 1e-6
_INITIAL_STEP_SIZE = 32


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x), or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """A materialized `table` of `vec_id`, `vector` and its `distances` to the `pivots`."""

    table: DataFrame
    pivots: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, sample_size: int = 4096
    ) -> "PivotIndex":
        """Index all (`vec_id`, `vector`) rows, selecting pivots by farthest-first traversal of `sample_size` rows.

        Rows are dropped if the id, the vector or any component is null, or if the norm is large enough
        for scores to overflow. Vectors with fewer dimensions, including empty ones, are zero-padded.
        Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        valid_vectors = materialize_to_parquet(_clean_vectors(vectors), "vectors")
        sample = valid_vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()
        pivot_vectors = _farthest_first_traversal(
            _to_padded_matrix(sample["vector"]), pivots
        )
        return cls(_build_pivot_table(valid_vectors, pivot_vectors), pivot_vectors)

    def search(
        self, queries: DataFrame, count: int, block_rows: int = 8192
    ) -> DataFrame:
        """Return the top `count` matches per query as `query_id`, one-based `rank`, `vec_id` and `score`.

        Queries use the same schema and validation rules as indexed rows. The row with the query's own
        id is excluded. Ties are broken by ascending `vec_id`. A query with fewer than `count` candidates
        returns all of them. The result is empty if there are no queries or no candidates.
        """
        if count < 1:
            raise ValueError("count must be at least 1")
        query_df = _build_pivot_table(_clean_vectors(queries), self.pivots)
        n_query_blocks, n_index_blocks = (
            max(math.ceil(df.count() / block_rows), 1) for df in (query_df, self.table)
        )
        query_df = query_df.withColumns(
            {
                "query_block": _block(n_query_blocks),
                "block": _explode_block_ids(n_index_blocks),
            }
        )
        index_df = self.table.withColumns(
            {
                "query_block": _explode_block_ids(n_query_blocks),
                "block": _block(n_index_blocks),
            }
        )

        def search_block(block_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            matches = np.concatenate(
                [
                    np.empty((0, 3), np.int64),
                    *_search_block(block_queries, candidates, count),
                ]
            )
            return pa.table(list(matches.T.copy()), ["query_id", "vec_id", "score"])

        block_pairs = query_df.groupBy("query_block", "block").cogroup(
            index_df.groupBy("query_block", "block")
        )
        block_top_k = block_pairs.applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score bigint"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return block_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= count)


class CandidateBlock:
    """A block of pivot table rows, held as NumPy arrays and reused across queries."""

    def __init__(self, rows: pa.Table, min_width: int = 0):
        self.ids = rows["vec_id"].to_numpy()
        vectors = _to_padded_matrix(rows["vector"], min_width)
        self.squares = np.einsum("ij,ij->i", vectors, vectors).astype(float)
        self.largest_square = self.squares.max()
        self.vectors = vectors.astype(_select_exact_dtype(self.largest_square))
        self.distances = np.ascontiguousarray(
            _to_padded_matrix(rows["distances"]).T, np.float32
        )
        self.farthest = self.distances.max()
        self._gaps = np.empty_like(self.distances)

    def best(
        self, query_id: int, vector: np.ndarray, distances: np.ndarray, count: int
    ) -> tuple[np.ndarray, int]:
        """Return the top `count` (id, score) pairs in rank order, and the number of candidates scored."""
        squared_norm = vector @ vector
        vector = vector.astype(
            _select_exact_dtype(max(squared_norm, self.largest_square))
        )
        upper_bounds = self._score_bounds(squared_norm, distances.astype(np.float32))
        order = np.argsort(-upper_bounds)
        order = order[self.ids[order] != query_id]

        top_k = np.empty((0, 2), np.int64)
        n_scored = 0
        threshold = np.iinfo(np.int64).min
        while True:
            # Double the batch size each iteration so NumPy gets large batches when the bounds prune little.
            batch = order[n_scored : 2 * n_scored + _INITIAL_STEP_SIZE]
            batch = batch[upper_bounds[batch] >= threshold]
            if not len(batch):
                return top_k, n_scored
            scores = (
                self.vectors.take(batch, axis=0).astype(vector.dtype, copy=False)
                @ vector
            ).astype(np.int64)
            meets_threshold = scores >= threshold
            top_k = np.concatenate(
                [
                    top_k,
                    np.column_stack(
                        [self.ids[batch[meets_threshold]], scores[meets_threshold]]
                    ),
                ]
            )
            top_k = top_k[np.lexsort([top_k[:, 0], -top_k[:, 1]])[:count]]
            n_scored += len(batch)
            if len(top_k) == count:
                threshold = top_k[-1, 1]

    def _score_bounds(self, squared_norm: int, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score, given the query's squared norm and pivot distances."""
        diffs = np.subtract(self.distances, distances[:, None], out=self._gaps)
        min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        min_distances = np.maximum(
            min_distances - _ROUNDING_MARGIN * (self.farthest + distances.max()), 0
        )
        return (
            (self.squares + squared_norm) * (1 + _ROUNDING_MARGIN) - min_distances**2
        ) / 2


def _select_exact_dtype(max_squared_norm: float) -> type:
    """Return the fastest dtype that keeps inner products exact. No partial sum exceeds `max_squared_norm`."""
    if max_squared_norm < 2**24:
        return np.float32
    return np.float64 if max_squared_norm < 2**53 else np.int64


def _search_block(
    queries: pa.Table, candidates: pa.Table, count: int
) -> Iterator[np.ndarray]:
    if not len(queries) or not len(candidates):
        return
    block = CandidateBlock(
        candidates, pc.max(pc.list_value_length(queries["vector"])).as_py()
    )
    vectors = _to_padded_matrix(queries["vector"], block.vectors.shape[1])
    for query_id, vector, distances in zip(
        queries["vec_id"].to_pylist(), vectors, _to_padded_matrix(queries["distances"])
    ):
        top_k, _ = block.best(query_id, vector, distances, count)
        yield np.column_stack([np.full(len(top_k), query_id, np.int64), top_k])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<bigint>")
    squared_norm = aggregate(
        vector,
        lit(0.0),
        lambda acc, component: acc + component.cast("double") * component,
    )
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def _build_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(column: pa.Array) -> pa.Array:
        points = _to_padded_matrix(column, pivots.shape[1])
        padded_pivots = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        distance_matrix = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
        )
        return pa.FixedSizeListArray.from_arrays(
            distance_matrix.ravel(), len(pivots)
        ).cast(pa.list_(pa.float64()))

    return materialize_to_parquet(
        vectors.withColumn(
            "distances", arrow_udf(compute_distances, "array<double>")("vector")
        ),
        "pivot-table",
    )


def _farthest_first_traversal(points: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by starting at the origin and repeatedly adding the point farthest from its nearest pivot."""
    pivots = [np.zeros(points.shape[1], points.dtype)]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.stack(pivots)


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix with at least `min_width` columns."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))
