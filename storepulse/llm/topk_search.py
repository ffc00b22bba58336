"""Exact search for the vectors of highest inner product, with a KD-tree on each shard.

Vectors are dealt to shards by id. A shard's tree is split at medians down to small leaves with
tight bounding boxes. A query visits leaves from the best bound down and stops when no box can reach
its k-th score so far. Each shard's tree is split once and answers the shard's own queries. Their
k-th scores then travel with them to all other shards. Vectors stay in their shard: whatever the
number of queries, they are sent twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.text import stored

LEAF = 512
SHARD_ROWS = 50_000
# A table of few shards is dealt to more of them, up to one for each core, of this size at least.
LEAST_SHARD_ROWS = 4_000
QUERY_ROWS = 4_000
LOWEST = np.iinfo(np.int64).min


def leaf_numbers(vectors: np.ndarray) -> np.ndarray:
    """Each vector's leaf: groups are halved at the median of their widest axis."""
    leaves = np.zeros(len(vectors), np.int32)
    waiting, n_leaves = [np.arange(len(vectors))], 0
    while waiting:
        rows = waiting.pop()
        if rows.size <= LEAF:
            leaves[rows] = n_leaves
            n_leaves += 1
            continue
        half = rows.size // 2
        axis = np.ptp(vectors[rows], axis=0).argmax()
        order = np.argpartition(vectors[rows, axis], half)
        waiting += [rows[order[:half]], rows[order[half:]]]
    return leaves


class Tree:
    """Vectors in the order of their leaves, with the corners of each leaf's box."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaves: np.ndarray):
        order = np.argsort(leaves, kind="stable")
        self.vectors, self.ids = vectors[order], ids[order]
        starts = np.flatnonzero(np.diff(leaves[order], prepend=-1))
        self.leaves = [slice(a, b) for a, b in pairwise([*starts, len(ids)])]
        self.low = np.minimum.reduceat(self.vectors, starts, axis=0)
        self.high = np.maximum.reduceat(self.vectors, starts, axis=0)
        self.largest = float(np.abs(self.vectors).max())

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's ``k`` best rows with another id; equal scores go to smaller
        ids. Rows below the query's floor may be missing; free places have the score ``LOWEST``."""
        best = np.full((len(queries), k), LOWEST)
        best_ids = np.zeros((len(queries), k), np.int64)
        for at in range(0, len(queries), QUERY_ROWS):
            some = slice(at, at + QUERY_ROWS)
            self._visit(queries[some], query_ids[some], floors[some].copy(), best[some], best_ids[some])
        return best_ids, best

    def _visit(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        least: np.ndarray,
        best: np.ndarray,
        best_ids: np.ndarray,
    ) -> None:
        # doubles hold such sums exactly and multiply faster
        exact = float(np.abs(queries).max()) * self.largest * queries.shape[1] < 2**52
        kind = np.float64 if exact else np.int64
        queries, low, high = (x.astype(kind) for x in (queries, self.low, self.high))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        bounds = bounds.astype(np.int64)
        visits = np.argsort(-bounds, axis=1, kind="stable")
        for leaf in visits.T:
            active = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= least)
            if not active.size:
                break
            active = active[np.argsort(leaf[active], kind="stable")]
            for group in np.split(active, np.flatnonzero(np.diff(leaf[active])) + 1):
                rows = self.leaves[leaf[group[0]]]
                ids = self.ids[rows]
                scores = (queries[group] @ self.vectors[rows].astype(kind).T).astype(np.int64)
                scores[ids == query_ids[group, None]] = LOWEST
                better = scores.max(axis=1) >= np.maximum(least[group], LOWEST + 1)
                group, scores = group[better], scores[better]
                scores = np.concatenate([best[group], scores], axis=1)
                owners = np.broadcast_to(ids, (group.size, ids.size))
                owners = np.concatenate([best_ids[group], owners], axis=1)
                order = np.lexsort((owners, -(scores + 1)), axis=1)[:, : best.shape[1]]
                best[group] = np.take_along_axis(scores, order, axis=1)
                best_ids[group] = np.take_along_axis(owners, order, axis=1)
                least[group] = np.maximum(least[group], best[group, -1])


def whole_vectors(
    vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out, as are rows
    without an id. Of rows with the same id, the one with the smallest vector stays.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x * scale))
    rows = vectors.filter(F.col(id_col).isNotNull() & usable & (F.size(v) > 0))
    return rows.groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(F.min(whole).alias("v"))


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The vectors of ``rows``, which are of equal length."""
    return pc.list_flatten(rows["v"]).to_numpy().reshape(rows.num_rows, -1)


def _found(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    row, place = np.nonzero(scores > LOWEST)
    columns = [query_ids[row], ids[row, place], scores[row, place]]
    return pa.record_batch(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])


def split_shards(vectors: DataFrame, k: int) -> DataFrame:
    """``vectors`` (one partition for each shard) with their ``leaf`` and, for those that ask, the ids
    and scores of their best in the shard: ``near`` and ``scores``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        shard = pa.Table.from_batches(held) if held else None
        for size in pc.unique(shard["n"]) if held else ():
            rows = shard.filter(pc.equal(shard["n"], size))
            found, ids = _matrix(rows), rows["vec_id"].to_numpy()
            leaves = leaf_numbers(found)
            asks = np.flatnonzero(rows["asks"].to_numpy())
            near = scores = np.zeros((0, k), np.int64)
            if asks.size:
                lowest = np.full(asks.size, LOWEST)
                near, scores = Tree(found, ids, leaves).search(found[asks], ids[asks], lowest, k)
            ends = np.zeros(len(ids) + 1, np.int32)
            ends[asks + 1] = (scores > LOWEST).sum(axis=1)
            ends = pa.array(ends.cumsum(dtype=np.int32))
            rows = rows.append_column("leaf", pa.array(leaves))
            for name, values in (("near", near), ("scores", scores)):
                lists = pa.ListArray.from_arrays(ends, pa.array(values[scores > LOWEST]))
                rows = rows.append_column(name, lists)
            yield from rows.to_batches(max_chunksize=10_000)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, leaf int, near array<bigint>, scores array<bigint>")


def ask_shards(rows: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of what queries find in the shards that they visit.

    ``rows`` has one partition for each shard, sorted by vector length ``n``: first the shard's vectors
    with their ``leaf``, then its visitors, without a leaf. Only the former are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, tree, held = None, None, []
        for batch in batches:
            sizes = batch["n"].to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]):
                part = batch.slice(a, b - a)
                if part.num_rows and sizes[a] != size:
                    size, tree, held = sizes[a], None, []
                own = part.num_rows - part["leaf"].null_count
                if own:
                    kept = part.slice(0, own)
                    held.append((_matrix(kept), kept["vec_id"].to_numpy(), kept["leaf"].to_numpy()))
                if own == part.num_rows or not (tree or held):
                    continue
                if tree is None:
                    tree, held = Tree(*map(np.concatenate, zip(*held, strict=True))), []
                asked = part.slice(own)
                ids = asked["vec_id"].to_numpy()
                yield _found(ids, *tree.search(_matrix(asked), ids, asked["floor"].to_numpy(), k))

    return rows.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")


def top_k(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best others.

    ``vectors`` has ``vec_id`` and ``v`` (whole numbers); rows for which the SQL condition
    ``is_query`` holds are queries. A task holds one shard, whatever the table's size, and queries
    pass through it. Vectors are compared with those of equal length. Fewer than ``k`` others give
    fewer rows, an empty table none. Scores must fit 64 bits.
    """
    asks = F.coalesce(F.expr(is_query), F.lit(False)).cast("int").alias("asks")
    vectors = stored(vectors.select("vec_id", "v", F.size("v").alias("n"), asks), "vectors")
    n_rows = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(1, -(-n_rows // SHARD_ROWS), min(cores, n_rows // LEAST_SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    dealt = vectors.withColumn("shard", shard).repartitionById(n_shards, "shard")
    split = stored(split_shards(dealt, k), "shards")

    queries = split.filter("asks = 1")
    best = F.explode(F.arrays_zip("near", "scores")).alias("best")
    found = queries.select(F.col("vec_id").alias("query_id"), best).select(
        "query_id", F.col("best.near").alias("vec_id"), F.col("best.scores").alias("score")
    )
    if n_shards > 1:
        others = F.filter(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda x: x != F.col("shard"))
        floor = F.coalesce(F.get("scores", F.lit(k - 1)), F.lit(int(LOWEST))).alias("floor")
        visitors = queries.select(
            F.explode(others).alias("shard"), "n", F.lit(None).cast("int").alias("leaf"), "vec_id", "v", floor
        )
        own = split.select("shard", "n", "leaf", "vec_id", "v", F.lit(int(LOWEST)).alias("floor"))
        rows = own.union(visitors).repartitionById(n_shards, "shard")
        found = found.union(ask_shards(rows.sortWithinPartitions("n", F.asc_nulls_last("leaf")), k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
