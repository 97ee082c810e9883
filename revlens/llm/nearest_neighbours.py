"""Nearest neighbours by inner product over learned partitions.

A bounded sample of vectors is joined to its own nearest neighbours, and that
graph is cut into equal parts with few edges between them. A small network
learns which parts hold a vector's neighbours. It places every vector of the
table in its most probable part and sends each query to its most probable ones,
where all vectors are compared exactly.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PartitionModel:
    """One hidden layer from a vector to the log-odds of the parts."""

    weights: tuple[np.ndarray, ...]

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(vectors @ w1 + b1, 0) @ w2 + b2


def neighbour_graph(vectors: np.ndarray, k: int = 10, rows: int = 200) -> np.ndarray:
    """The ``k`` nearest others of every vector, by blocks of ``rows``."""
    k, found = min(k, len(vectors) - 1), []
    for at in range(0, len(vectors), rows):
        near = vectors[at:at + rows] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(near), 0), int))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, neighbours: np.ndarray, parts: int, passes: int = 12) -> np.ndarray:
    """Cut the neighbour graph into ``parts`` of nearly equal size.

    It starts from equal slices along the widest directions. Each pass moves
    vertices to the part that most of their neighbours are in, those with the
    most to gain first, as far as the part has room.
    """
    n = len(vectors)
    part, groups = np.zeros(n, int), [(np.arange(n), parts)]
    count = 0
    while groups:
        rows, into = groups.pop()
        if into == 1:
            part[rows] = count
            count += 1
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        cut = len(rows) * (into // 2) // into
        groups += [(order[:cut], into // 2), (order[cut:], into - into // 2)]
    most = int(np.ceil(1.1 * n / parts))
    for _ in range(passes):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(np.arange(n), neighbours.shape[1]), part[neighbours].ravel()), 1)
        np.add.at(votes, (neighbours.ravel(), np.repeat(part, neighbours.shape[1])), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable"):
            if gain[i] <= 0:
                break
            if sizes[best[i]] < most:
                sizes[part[i]] -= 1
                sizes[best[i]] += 1
                part[i] = best[i]
                moved += 1
        if not moved:
            break
    return part


def learn_partitions(vectors: np.ndarray, parts: int, hidden: int = 128, epochs: int = 30,
                     seed: int = 7) -> PartitionModel:
    """Fit the network on the parts of each sampled vector's neighbourhood (Adam, cross-entropy)."""
    neighbours = neighbour_graph(vectors)
    part = balanced_parts(vectors, neighbours, parts)
    wanted = np.eye(parts)[part]
    for column in neighbours.T:
        wanted[np.arange(len(part)), part[column]] += 1
    wanted /= wanted.sum(1, keepdims=True)
    rng, size = np.random.default_rng(seed), vectors.shape[1]
    scale = np.sqrt((vectors ** 2).mean()) or 1.0
    weights = [rng.normal(0, np.sqrt(2 / size) / scale, (size, hidden)), np.zeros(hidden),
               rng.normal(0, np.sqrt(1 / hidden), (hidden, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            x = vectors[rows]
            inner = np.maximum(x @ weights[0] + weights[1], 0)
            logits = inner @ weights[2] + weights[3]
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (inner > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                rate = 0.003 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                weights[i] = weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return PartitionModel(tuple(weights))


def probes_for(model: PartitionModel, vectors: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """How many of their most probable parts ``queries`` must search to find ``recall`` of their ``k`` nearest."""
    part = model.scores(vectors).argmax(1)
    near = np.argpartition(-(queries @ vectors.T), min(k, len(vectors)) - 1, axis=1)[:, :k]
    place = np.argsort(np.argsort(-model.scores(queries), axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(place, part[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def nearest_in(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, products: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids and scores for one query, ties to the smaller id.

    ``products`` only preselects: matrix products may round equal vectors differently.
    """
    if len(ids) > k:
        least = np.partition(products, len(ids) - k)[len(ids) - k]
        near = np.flatnonzero(products >= least - 1e-9 * max(1.0, abs(least)))
    else:
        near = np.arange(len(ids))
    scores = (vectors[near] * query).sum(1)
    order = np.lexsort((ids[near], -scores))[:k]
    return ids[near][order], scores[order]


def nearest_neighbours(vectors: DataFrame, query_every: int = 20, k: int = 20, parts: int = 32, recall: float = 0.95,
                       sample_rows: int = 10_000, block_rows: int = 20_000) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) whose id is divisible by ``query_every``, its ``k`` nearest others.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller id. Vectors that are null, zero, or
    hold a null or non-finite component take no part, nor do those of another
    length than the most frequent one (of equally frequent ones the greatest). The network is fitted on at most
    ``sample_rows`` vectors, chosen by a hash of their id; every vector is
    indexed. 200 sampled vectors are held out from fitting and decide how
    many parts a query searches to find ``recall`` of its neighbours. A sample of
    under 1,000 vectors is the whole table, which then is one part. Rows with a
    null id are ignored, repeated rows count once, other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("v"))
              .filter("vec_id is not null and v is not null and exists(v, x -> x <> 0)"
                      " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))

    lengths = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = lengths["length"]
    usable = usable.filter(F.size("v") == length)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [v.values.to_numpy() for batch in batches for v in batch.column(0)]
        if sample:
            fitted, probes = np.stack(sample), 1
            if len(fitted) < 1000:
                found = PartitionModel((np.zeros((length, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)))
            else:
                asked, fitted = np.split(fitted, [200])
                found = learn_partitions(fitted, parts)
                probes = probes_for(found, fitted, asked, k, recall)
            yield pa.RecordBatch.from_pydict({"probes": pa.array([probes], pa.int32()),
                                              "model": pa.array([pickle.dumps(found)], pa.binary())})

    # The bounded sample is fitted in one task; the network alone comes back.
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").coalesce(1)
    probes, packed = sample.mapInArrow(fit, "probes int, model binary").collect()[0]
    model = spark.sparkContext.broadcast(pickle.loads(packed))

    @F.pandas_udf("array<int>")
    def probable_parts(column: pd.Series, n: pd.Series) -> pd.Series:
        ranked = np.argsort(-model.value.scores(_matrix(column)), axis=1, kind="stable").astype(np.int32)
        return pd.Series([row[:m] for row, m in zip(ranked, n)])

    usable = usable.distinct()
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest others.
    alike = Window.partitionBy("v").orderBy("vec_id")
    candidates = (usable.withColumn("nth", F.row_number().over(alike)).filter(F.col("nth") <= k + 1)
                  .select("vec_id", "v", F.element_at(probable_parts("v", F.lit(1)), 1).alias("part")))
    asked = usable.filter(F.col("vec_id") % query_every == 0)
    queries = asked.select("v").distinct().select("v", F.explode(probable_parts("v", F.lit(probes))).alias("part"))

    # Large parts are split on both sides, so that every group fits a task.
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    sizes = blocks(candidates, "c_blocks").join(blocks(queries, "q_blocks"), "part")

    def every(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    left = (candidates.join(sizes, "part").withColumn("c", F.pmod(F.xxhash64("vec_id"), "c_blocks").cast("int"))
            .select("part", "c", every("q_blocks").alias("q"), "vec_id", "v"))
    right = queries.join(sizes, "part").withColumn("q", F.pmod(F.xxhash64("v"), "q_blocks").cast("int")).select(
        "part", every("c_blocks").alias("c"), "q", F.col("v").alias("query"))

    def search(near: pd.DataFrame, query: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(near) and len(query):
            ids, matrix, wanted = near["vec_id"].to_numpy(), _matrix(near["v"]), _matrix(query["query"])
            for at in range(0, len(wanted), 256):
                for one, products in zip(wanted[at:at + 256], wanted[at:at + 256] @ matrix.T):
                    found, scores = nearest_in(ids, matrix, one, products, k + 1)
                    out.append(pd.DataFrame({"v": [one] * len(found), "vec_id": found, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"v": [], "vec_id": [], "score": []})

    keys = ["part", "c", "q"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "v array<double>, vec_id long, score double")
    best = Window.partitionBy("v").orderBy(F.desc("score"), "vec_id")
    nearest = (found.withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1)
               .groupBy("v").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), "v").join(nearest, "v")
            .select("query_id", F.posexplode(others).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", "near.score"))
