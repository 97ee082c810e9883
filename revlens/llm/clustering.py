"""Centroid clustering that rescans only vectors whose bounds have expired.

For every vector, the distance to its own centroid and to the second nearest one
leave a gap. While the centroids together have drifted less than that gap, the
vector cannot have changed sides. Each cluster keeps its vectors in a heap ordered
by gap plus the drift at the time of the scan, so one comparison with the drift
since then tells whether any vector of the heap is due. Vectors that are due are
popped and compared with all centroids; all others are not touched.

Vectors lie in cached blocks. The heaps, a tenth of their size, are written after
each round, and blocks without a due vector skip the round.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored, work_folder
from revlens.llm.vector_blocks import integers, matrix, usable_vectors, vector_blocks

_STATE = "block long, sizes array<int>, gaps binary, members binary, tops array<double>, moved array<long>"
#: Share by which gaps are taken smaller, far above the rounding error of square roots and sums.
_ROUNDING = 1e-9


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column per centroid."""
    return np.stack([np.einsum("ij,ij->i", d, d) for d in (x - c for c in centroids)], axis=1)


def scan(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (ties: the smaller number) and the gap to the second nearest."""
    near = squared_distances(x, centroids)
    own = near.argmin(1)
    if len(centroids) == 1:
        return own, np.full(len(x), np.inf)
    two = np.sqrt(np.partition(near, 1, axis=1)[:, :2].astype(float))
    return own, two[:, 1] - two[:, 0] - _ROUNDING * (two[:, 1] + 1)


class GapHeaps:
    """The heaps of one block: per cluster (gap plus drift at the scan, row), unpacked only when they change."""

    def __init__(self, clusters: int, sizes: list[int] | None = None, gaps: bytes = b"", members: bytes = b""):
        bounds = np.cumsum([0, *(sizes or [0] * clusters)])
        keys, rows = np.frombuffer(gaps), np.frombuffer(members, np.int32)
        self._packed = [(keys[a:b], rows[a:b]) for a, b in zip(bounds, bounds[1:])]
        self._open: dict[int, list[tuple[float, int]]] = {}

    def _heap(self, cluster: int) -> list[tuple[float, int]]:
        if cluster not in self._open:
            keys, rows = self._packed[cluster]
            self._open[cluster] = list(zip(keys.tolist(), rows.tolist()))
        return self._open[cluster]

    def pop_due(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take out the rows whose gap the drift has used up, with the clusters they were in."""
        due, source = [], []
        for cluster, limit in enumerate(drift):
            keys, _ = self._packed[cluster]
            if len(keys) and keys[0] <= limit:
                heap, before = self._heap(cluster), len(due)
                while heap and heap[0][0] <= limit:
                    due.append(heapq.heappop(heap)[1])
                source += [cluster] * (len(due) - before)
        return np.array(due, np.int64), np.array(source, np.int64)

    def push(self, rows: np.ndarray, clusters: np.ndarray, keys: np.ndarray) -> None:
        for cluster in np.unique(clusters):
            heap, new = self._heap(int(cluster)), clusters == cluster
            pairs = list(zip(keys[new].tolist(), rows[new].tolist()))
            if len(pairs) > len(heap) // 8:
                heap += pairs
                heapq.heapify(heap)
            else:
                for pair in pairs:
                    heapq.heappush(heap, pair)

    def packed(self) -> tuple[list[int], bytes, bytes, list[float | None]]:
        """Sizes, keys and rows of all heaps in heap order, and the least key of each."""
        for cluster, heap in self._open.items():
            keys, rows = zip(*heap) if heap else ((), ())
            self._packed[cluster] = np.array(keys, float), np.array(rows, np.int32)
        keys, rows = zip(*self._packed)
        return ([len(k) for k in keys], np.concatenate(keys).tobytes(), np.concatenate(rows).tobytes(),
                [float(k[0]) if len(k) else None for k in keys])

    def clusters(self, rows: int) -> np.ndarray:
        """The cluster of every row."""
        own = np.empty(rows, np.int64)
        for cluster, (_, members) in enumerate(self._packed):
            own[members] = cluster
        return own


def _assign(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Rescan the due vectors of ``blocks`` (with their heaps, or without in the first round).

    Gives the new heaps and what the moves change in the clusters' counts and sums.
    """
    k, length = centroids.shape
    first = "gaps" not in blocks.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                x, moved = matrix(one["cells"], length), np.zeros((k, length + 1), np.int64)
                if first:
                    heaps, due, source = GapHeaps(k), np.arange(len(x)), np.full(len(x), -1)
                else:
                    heaps = GapHeaps(k, one["sizes"].as_py(), one["gaps"].as_py(), one["members"].as_py())
                    due, source = heaps.pop_due(drift)
                if len(due):
                    own, gaps = scan(x[due], centroids)
                    heaps.push(due, own, gaps + drift[own])
                    for cluster in np.unique(np.concatenate([own, source])[np.tile(own != source, 2)]):
                        joined, left = (own == cluster) & (source != cluster), (source == cluster) & (own != cluster)
                        if cluster >= 0:
                            moved[cluster, 0] = joined.sum() - left.sum()
                            moved[cluster, 1:] = x[due[joined]].sum(0) - x[due[left]].sum(0)
                sizes, keys, members, tops = heaps.packed()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["block"].as_py()], pa.int64()), pa.array([sizes], pa.list_(pa.int32())),
                     pa.array([keys], pa.binary()), pa.array([members], pa.binary()),
                     pa.array([tops], pa.list_(pa.float64())), pa.array([moved.ravel()], pa.list_(pa.int64()))],
                    names=["block", "sizes", "gaps", "members", "tops", "moved"])

    return blocks.mapInArrow(run, _STATE)


def _distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector with its cluster and exact squared distance."""
    k, length = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cells, sizes, gaps, members in zip(*(batch.column(c) for c in range(5))):
                x = matrix(cells, length)
                own = GapHeaps(k, sizes.as_py(), gaps.as_py(), members.as_py()).clusters(len(x))
                off = x - centroids[own]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(own, pa.int32()), pa.array(np.einsum("ij,ij->i", off, off), pa.int64())],
                    names=["vec_id", "cluster", "distance"])

    return blocks.select("ids", "cells", "sizes", "gaps", "members").mapInArrow(
        run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64,
                    seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``vectors`` (vec_id, embedding) around centroids, in exact integer arithmetic.

    Components x count as floor(1024 * x). The vectors whose id, hashed with
    ``seed``, is smallest are the first centroids. Each of ``rounds`` rounds assigns
    all vectors to their nearest centroid (ties: the smaller number) and moves each
    centroid to the floored mean of its vectors; one without vectors stays. A last
    assignment follows. Returns vec_id, cluster, distance (squared), cluster_inertia,
    inertia and centroid_sha256, a digest of the final centroid.

    Vectors of another length than ``length``, null ones and those with a null,
    non-finite or oversized component (131,072 or more) take no part. Repeated rows
    count as often as they occur, rows with a null id become first centroids last,
    other columns are ignored. With fewer vectors than ``clusters`` each is a
    centroid; an empty table gives no rows. A sum beyond 64 bits is null.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "clustering")
    usable = usable_vectors(vectors, length)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    seeds = usable.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    if not seeds:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    centroids = integers(np.array([row["v"] for row in seeds]))
    k = len(centroids)
    # Cached by block, the vectors meet the heaps of every round without being shuffled again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(vector_blocks(usable), f"{folder}/blocks").repartition(parts, "block").persist(
        StorageLevel.MEMORY_AND_DISK)
    drift, totals = np.zeros(k), np.zeros((k, length + 1), np.int64)
    heaps = stored(_assign(blocks, centroids, drift), f"{folder}/heaps-0")
    for number in range(1, rounds + 1):
        changes = (heaps.select(F.posexplode("moved").alias("cell", "value")).groupBy("cell")
                   .agg(F.sum("value").alias("value")).toPandas())
        totals.ravel()[changes["cell"]] += changes["value"].to_numpy()
        filled, before = totals[:, 0] > 0, centroids.copy()
        centroids[filled] = totals[filled, 1:] // totals[filled, :1]
        steps = np.sqrt(((centroids - before).astype(float) ** 2).sum(1))
        if k > 1:  # a gap shrinks by the step of its own centroid and the largest step of another one
            others = np.array([np.delete(steps, i).max() for i in range(k)])
            drift = drift + (steps + others) * (1 + _ROUNDING)
        if not steps.any():
            break
        due = F.coalesce(reduce(lambda a, b: a | b, (
            F.coalesce(F.col("tops")[i] <= float(drift[i]), F.lit(False)) for i in range(k))), F.lit(False))
        rescanned = _assign(blocks.join(heaps.filter(due).drop("moved", "tops"), "block"), centroids, drift)
        at_rest = heaps.filter(~due).withColumn("moved", F.array().cast("array<long>"))
        heaps = stored(rescanned.union(at_rest), f"{folder}/heaps-{number}")

    placed = stored(_distances(blocks.join(heaps, "block"), centroids), f"{folder}/placed")
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("s")).collect()
    inertia = sum(row["s"] for row in sums) if all(row["s"] is not None for row in sums) else None
    if inertia is not None and inertia >= 1 << 63:
        inertia = None
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals_by_cluster = spark.createDataFrame(
        [(row["cluster"], row["s"], inertia, digests[row["cluster"]]) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks.unpersist()
    return placed.join(F.broadcast(totals_by_cluster), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
