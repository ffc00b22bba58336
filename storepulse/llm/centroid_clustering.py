"""K-means on whole numbers, with the nearest centroid found by a tournament of bisectors.

The points as near to one centroid as to another lie on a plane, so one inner product with the plane's
normal tells which of the two is nearer. A vector meets the centroids in turn and keeps the winner, which
takes k - 1 such tests. All numbers are integers, so results do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.text import stored

#: Larger components count as this much, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Vectors that a task compares at once.
BLOCK_ROWS = 4096


def whole_components(
    table: DataFrame,
    size: int,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``id`` and ``vector``, every component x as the integer floor(scale * x).

    Vectors that are NULL, have another number of components than ``size``, or have one that is NULL or
    not finite, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )

    def whole(x):
        scaled = F.least(F.greatest(x * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))
        return F.floor(scaled).cast("int")

    return table.filter(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(vector, whole).alias("vector")
    )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors (all, if fewer) whose seeded id has the smallest SHA-256."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(key.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([row[0] for row in chosen], dtype=np.int64)


class Bisectors:
    """Planes between all pairs of centroids: the second of a pair is nearer to x where
    ``normals[first, second] @ x > limits[first, second]``."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        squares = (centroids**2).sum(axis=1)
        self.limits = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid; of equally near ones the smaller number."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            sides = np.einsum("nd,nd->n", self.normals[winner, rival], vectors)
            winner[sides > self.limits[winner, rival]] = rival
        return winner


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1).astype(np.int64)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it, if it has any.

    Every task adds up its vectors, so that only sums are shuffled; the driver gets k rows of them.
    """
    k, size = centroids.shape
    names = [f"sum{d}" for d in range(size)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, size), dtype=np.int64)
        for _, block in _blocks(batches):
            cluster = planes.nearest(block)
            np.add.at(sums, cluster, block)
            counts += np.bincount(cluster, minlength=k)
        found = np.flatnonzero(counts)
        columns = [found, counts[found], *sums[found].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "n", *names])

    schema = "cluster long, n long, " + ", ".join(f"{name} long" for name in names)
    sums = vectors.select("vector").mapInArrow(add_up, schema).groupBy("cluster")
    moved = centroids.copy()
    for row in sums.agg(F.sum("n"), *map(F.sum, names)).collect():
        moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved


def nearest_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` (number of the nearest centroid) and ``distance`` (squared, exact)."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for part, block in _blocks(batches):
            cluster = planes.nearest(block)
            distance = ((block - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"],
            )

    return vectors.mapInArrow(assign, f"id {id_type}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the vectors of ``whole_components``, and the final centroids.

    Each round assigns every vector to its nearest centroid and moves the centroids to the means of
    theirs; then all are assigned once more. Repeated vectors and ids count as often as they occur.
    Fewer than k vectors make as many clusters; an empty table gives no rows.
    """
    vectors = stored(vectors, "whole-vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance"), centroids
    for _ in range(rounds):
        centroids = next_centroids(vectors, centroids)
    return stored(nearest_centroids(vectors, centroids), "vector-clusters"), centroids
