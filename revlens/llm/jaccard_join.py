"""Exact similarity join of texts by their word shingles, over count vectors in R-trees.

1. Each text becomes the set of its hashed shingles; texts with equal sets are one
   class from here on.
2. Hashed into 32 groups, a set becomes a point: its number of shingles per group.
   Two sets share at most the sum of their smaller counts, so points whose sum is
   too small for the wanted similarity can't be linked.
3. Sets at least 90 % alike differ in few shingles. Cut into one part more than
   these, they have a part in common, so linked sets always meet in the bucket of
   such a part. Sets close in size are cut alike; those near a limit of sizes are
   cut in both ways. An empty part says nothing, so it is replaced by the parts of
   a second cut.
4. In each bucket an R-tree over the points finds what the bound can't rule out. A
   box bounds all points in it by its greatest counts.
5. The full sets of what is tied together are compared exactly.

No step relies on chance, so no link is lost. Equal buckets are searched once, and
large ones in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.near_duplicates import ShingleHasher, block_pairs, family_links
from revlens.llm.storage import stored, work_folder

SHINGLE_WORDS = 3
GROUPS = 32
#: Classes in a block of a large bucket, about 4 MB of points.
BUCKET_CLASSES = 20_000
#: Points in a leaf of a tree and children of an inner node.
FANOUT = 32

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, in a way of its own for each ``salt``."""
    x = x + np.uint64((salt + 1) * _ODD & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def size_limits() -> np.ndarray:
    """The greatest set size of each range that is cut alike; each is 30 % above the last."""
    limits = [8]
    while limits[-1] < 1 << 40:
        limits.append(int(limits[-1] * 1.3) + 1)
    return np.array(limits)


def _cut(values: np.ndarray, parts: int, salt: int, again: bool = True) -> np.ndarray:
    """One key for each of ``parts`` hashed parts of a set; equal keys mean equal parts."""
    part = (_mix(values, salt) % np.uint64(parts)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, part, _mix(values, salt + 1))
    keys = _mix(sums + _mix(np.arange(parts, dtype=np.uint64), salt + 2))
    empty = np.flatnonzero(np.bincount(part, minlength=parts) == 0)
    if again and len(empty):
        second = _cut(values, parts, salt + 3, again=False)
        keys = np.concatenate([np.delete(keys, empty), *(_mix(second, salt + 6 + int(i)) for i in empty)])
    return keys


def meeting_keys(values: np.ndarray, similarity: int, limits: np.ndarray) -> np.ndarray:
    """Keys of which any two different sets that are ``similarity`` percent alike have one in common."""
    most = len(values) * 100 // similarity  # the largest set this one can be linked to
    if most == len(values):  # any link is to an equal set
        return np.empty(0, np.int64)
    keys = []
    for size_range in range(*np.searchsorted(limits, [len(values), most]) + [0, 1]):
        differing = 2 * int(limits[size_range]) * (100 - similarity) // (100 + similarity)
        keys.append(_cut(values, differing + 1, int(size_range) << 40))
    return np.concatenate(keys).view(np.int64)


def shingle_points(docs: DataFrame, similarity: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, its keys and its counts per group."""
    limits = size_limits()

    def point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = ShingleHasher(SHINGLE_WORDS)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = [shingles(text.as_py()) for text in batch.column(1)]
                spread = [_mix(s) for s in sets]
                counts = [np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32).tobytes()
                          for s in spread]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in spread], np.uint64).view(np.int64)),
                    pa.array([meeting_keys(s, similarity, limits) for s in sets], pa.list_(pa.int64())),
                    pa.array(counts, pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        point, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, counts binary")


class CountTree:
    """An R-tree over count vectors, loaded at once: every node covers ``FANOUT`` neighbours of the level below."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, similarity: int):
        self._similarity = similarity
        self.rows = self._in_space(points, rows)
        self._points = points[self.rows]
        self._sizes = self._points.sum(1)
        self._levels = []  # from the leaves up: greatest counts, least and greatest size of each node
        high, least, most = self._points, self._sizes, self._sizes
        while len(high) > FANOUT:
            starts = np.arange(0, len(high), FANOUT)
            high, least, most = (np.maximum.reduceat(high, starts), np.minimum.reduceat(least, starts),
                                 np.maximum.reduceat(most, starts))
            self._levels.append((high, least, most))

    @staticmethod
    def _in_space(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """``rows`` in an order that keeps near points together: halves along the widest coordinate, again and again."""
        done, open_parts = [], [rows]
        while open_parts:
            part = open_parts.pop()
            if len(part) <= FANOUT:
                done.append(part)
                continue
            here = points[part]
            axis = np.argmax(here.var(0))
            half = max(1, len(part) // 2 // FANOUT) * FANOUT  # full leaves on the left
            order = part[np.argsort(here[:, axis], kind="stable")]
            open_parts += [order[half:], order[:half]]
        return np.concatenate(done)

    def _possible(self, point: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether a set under the bounds of a node can be linked to the set behind ``point``."""
        s, size = self._similarity, point.sum()
        shared = np.minimum(high, point).sum(1)
        return (((100 + s) * shared >= s * (size + least)) & (100 * most >= s * size) & (s * least <= 100 * size))

    def near(self, point: np.ndarray) -> np.ndarray:
        """Positions (in ``rows``) of all points that the bound can't rule out."""
        counts = [len(self._points), *(len(high) for high, _, _ in self._levels)]
        at = np.arange(counts[-1])
        for below, level in zip(counts[-2::-1], reversed(self._levels)):
            at = at[self._possible(point, *(bound[at] for bound in level))]
            at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            at = at[at < below]
        return at[self._possible(point, self._points[at], self._sizes[at], self._sizes[at])]


def possible_ties(ids: np.ndarray, points: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Ties that connect all sets between which the bound allows a link, one per set joined."""
    ties, tree, queue = [], CountTree(points, np.arange(len(ids)), similarity), []
    free = np.ones(len(ids), bool)
    left, start = len(ids), 0
    while left:
        if not queue:
            start += int(np.argmax(free[start:]))
            queue, free[start], left = [start], False, left - 1
        i = queue.pop()
        if 2 * left < len(tree.rows) and left:  # most have found their place: search the others only
            tree = CountTree(points, np.flatnonzero(free), similarity)
        found = tree.rows[tree.near(points[i])]
        found = found[free[found]]
        free[found], left = False, left - len(found)
        ties += [(int(ids[i]), j) for j in ids[found].tolist()]
        queue += found.tolist()
    return ties


def _bucket_ties(heads: DataFrame, similarity: int) -> DataFrame:
    """Ties (a, b) of all classes of ``heads`` (id, keys, counts) that may be linked."""
    members = heads.select("id", F.explode("keys").alias("key"))
    hashed = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"h{i}") for i in range(2)]
    # Near copies meet in many buckets; those with the same members are searched once.
    buckets = (members.groupBy("key").agg(F.count("*").alias("n"), *hashed).filter("n > 1")
               .groupBy("n", "h0", "h1").agg(F.min("key").alias("key"))
               .select("key", F.ceil(F.col("n") / BUCKET_CLASSES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    groups = (members.join(buckets, "key").select("key", "id", F.explode(block_pairs(F.col("blocks"), block)).alias("p"))
              .select(F.xxhash64("key", "p.i", "p.j").alias("group"), "id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            groups = table.column("group").to_numpy()
            end = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0  # the last group may go on
            rest = table.slice(end)
            if end:
                yield ties(table.slice(0, end))
        if rest is not None and rest.num_rows:
            yield ties(rest)

    def ties(table: pa.Table) -> pa.RecordBatch:
        groups, ids = table.column("group").to_numpy(), table.column("id").to_numpy()
        points = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32).reshape(-1, GROUPS).astype(np.int64)
        bounds, found = np.flatnonzero(np.diff(groups, prepend=groups[0] ^ 1, append=groups[-1] ^ 1)), set()
        for low, high in zip(bounds, bounds[1:]):
            if high - low > 1:
                found.update(possible_ties(ids[low:high], points[low:high], similarity))
        columns = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    rows = groups.join(heads.select("id", "counts"), "id").select("group", "id", "counts")
    return rows.repartition("group").sortWithinPartitions("group", "id").mapInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, similarity: int = 90) -> DataFrame:
    """Link the texts of ``docs`` (doc_id, text) whose sets of three-word shingles are alike.

    Two documents are linked if their sets share at least ``similarity`` percent of
    their union (80 or more, so that few keys are needed). Words are runs of visible
    characters with A to Z in lower case; fewer than three words count as one
    shingle. Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.

    Null, empty and blank texts are linked with nothing, as are rows with a null
    doc_id, whose component is null. Rows of a repeated doc_id count as one text
    each. Texts of any length are read whole, other columns are ignored, and an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "jaccard-join")
    sets = stored(shingle_points(docs, similarity), f"{folder}/sets")
    same = ["n_shingles", "set_a", "set_b"]
    full = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy(*same).agg(F.min("doc_id").alias("id"))
    heads = stored(full.join(classes, same).filter("doc_id = id").dropDuplicates(["id", *same])
                   .select("id", "n_shingles", "keys", "counts"), f"{folder}/classes")
    families = connected_components(_bucket_ties(heads, similarity))
    links = family_links(docs, heads, families, similarity, SHINGLE_WORDS)
    joined = connected_components(stored(links, f"{folder}/links")).withColumnRenamed("component", "linked")
    members = classes.join(joined, "id", "left").select(*same, F.coalesce("linked", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (sets.select("doc_id", *same).join(members, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(component, "doc_id"))
                    .alias("component_id")))
