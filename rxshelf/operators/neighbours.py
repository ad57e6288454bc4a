"""Approximate nearest neighbours by cosine similarity, scaling linearly with the number of points.

Nested hash samples of the points serve as cell centres, each level `cell_size` times denser than
the one above. Every point finds its closest centres on one level by probing only the cells of
its closest centres on the level above; the last level is the points themselves. Because centres
follow the data distribution, cells stay near `cell_size` however the points are clustered, and
nothing is broadcast or collected.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rxshelf.operators.ordered import get_shuffle_partitions
from rxshelf.scratch import materialize

_TOP_LEVEL_CELLS = 8
_QUERIES_PER_GROUP = 16_384
_QUERIES_PER_PRODUCT = 128


def nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = 512, probes: int = 24
) -> DataFrame:
    """Return each point's `k` nearest neighbours, itself included, as (`id`, `similarity`, `neighbour`).

    `points` has a long `id` and a unit-norm `vector`; vectors must be distinct. Similarities
    are exact. More `probes` improve recall: the default gives about 98% in 12 dimensions.
    Cells hold about `cell_size` points, or the square root of the point count if that is smaller.
    """
    points = materialize(points)
    count, min_id = points.agg(F.count("*"), F.min("id")).first()
    cell_size = min(cell_size, math.isqrt(count) + 2)
    strides = [cell_size, 1]
    while count > strides[0] * cell_size * _TOP_LEVEL_CELLS:
        strides.insert(0, strides[0] * cell_size)

    queries = points.withColumns({"probe": F.lit(0), "cell": F.lit(0).cast("long")})
    for stride in strides:
        # Always sample the point with the lowest id so that no level is empty.
        is_sampled = (F.pmod(F.xxhash64("id"), F.lit(stride)) == 0) | (
            F.col("id") == min_id
        )
        targets = queries.where((F.col("probe") == 0) & is_sampled)
        num_chunks = math.ceil(
            min(count, probes * cell_size * stride) / _QUERIES_PER_GROUP
        )
        # All points query the same few top-level centres, so spread that search across all tasks.
        num_chunks = max(
            num_chunks, get_shuffle_partitions(points) if stride == strides[0] else 1
        )
        top_k = k if stride == 1 else max(probes, k)
        nearest = _search_cells(queries, targets, num_chunks, top_k)
        if stride > 1:
            assignments = materialize(
                nearest.select("id", "nearest.neighbour").join(points, "id")
            )
            cells = F.posexplode("neighbour").alias("probe", "cell")
            queries = assignments.select("id", "vector", cells)
    neighbours = nearest.select("id", F.inline("nearest"))
    return neighbours.withColumn("similarity", F.least("similarity", F.lit(1.0)))


def _search_cells(
    queries: DataFrame, targets: DataFrame, num_chunks: int, top_k: int
) -> DataFrame:
    """Find each query's `nearest` targets in its probed cells, processing a cell's queries in chunks."""

    def group_by_cell_and_chunk(df: DataFrame, chunk: Column) -> GroupedData:
        df = df.select("cell", chunk.alias("chunk"), "id", "vector")
        return df.repartition(get_shuffle_partitions(df), "cell", "chunk").groupBy(
            "cell", "chunk"
        )

    per_cell = (
        group_by_cell_and_chunk(queries, F.pmod(F.hash("id"), F.lit(num_chunks)))
        .cogroup(
            group_by_cell_and_chunk(
                targets, F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
            )
        )
        .applyInArrow(
            _make_cell_search(top_k),
            "id long, nearest array<struct<similarity: double, neighbour: long>>",
        )
    )
    sorted_candidates = F.sort_array(F.flatten(F.collect_list("nearest")), asc=False)
    return per_cell.groupBy("id").agg(
        F.slice(sorted_candidates, 1, top_k).alias("nearest")
    )


def _make_cell_search(top_k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-cell search as a closure, so executors can run it without this package."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return flat.reshape(len(table), -1 if len(table) else 0)

    def search(queries: pa.Table, targets: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        query_vectors = to_matrix(queries)
        target_ids = targets["id"].to_numpy()
        target_vectors = to_matrix(targets)
        shape = (len(queries), min(top_k, len(targets)))
        similarities = np.empty(shape)
        neighbours = np.empty(shape, np.int64)
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            batch = slice(start, start + _QUERIES_PER_PRODUCT)
            scores = query_vectors[batch] @ target_vectors.T
            # Rank each point as its own nearest neighbour, regardless of floating-point error.
            scores[query_ids[batch, None] == target_ids] = 2.0
            for rank in range(shape[1]):
                best_idx = (np.arange(len(scores)), scores.argmax(axis=1))
                similarities[batch, rank] = scores[best_idx]
                neighbours[batch, rank] = target_ids[best_idx[1]]
                scores[best_idx] = -np.inf
        pairs = pa.StructArray.from_arrays(
            [similarities.ravel(), neighbours.ravel()], ["similarity", "neighbour"]
        )
        offsets = np.arange(len(queries) + 1) * shape[1]
        return pa.table(
            {"id": query_ids, "nearest": pa.ListArray.from_arrays(offsets, pairs)}
        )

    return search
