"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

1. Each text becomes the set of its hashed five-word shingles. Texts with equal
   sets are one class from here on.
2. A sketch of 128 coordinates is filled in rounds: each round throws every
   shingle into a hashed bin, and a coordinate keeps the smallest value of the
   first round that reached it. Later rounds fill chosen bins, so none stays
   empty. Two sketches agree in each coordinate with the chance of their sets'
   Jaccard similarity, as concentrated as with 128 independent permutations.
3. Sketches that agree in one of 32 bands of four coordinates meet in a bucket;
   a pair at 0.75 misses all of them with a chance of five in a million. In a
   bucket, leaders are chosen so that each class is close to one, and every class
   is tied to all leaders in reach. Sketches only estimate similarity, so the reach
   has room for their error: all but about one in a million linked pairs share a
   leader, and few ties hold families together without listing their pairs. Large
   buckets are dealt into blocks that choose leaders of their own; then the
   leaders of all blocks of a bucket are tied to those in reach.
4. The full sets of each family are compared exactly. Large families are split
   into blocks, and each pair of blocks is one task-sized group, so that no link
   is lost and no group outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import stored, work_folder

SHINGLE_WORDS = 5
COORDINATES = 128
BAND_ROWS = 4
#: Agreement of sketches from which a class belongs to a leader, and from which it is tied to one.
#: A tie must reach as far as a belonging class (0.15 away) and a link together. The sketches of linked sets (0.75)
#: agree in under 0.55 of their coordinates about once in a million pairs.
BELONGS, TIED = 0.85, 0.4
#: Agreement from which leaders of two blocks are tied: each may be 0.15 away from its side of a link.
LEADERS_TIED = 0.25
#: Classes in a block of a large bucket, about 3 MB of sketches.
BUCKET_CLASSES = 20_000
#: Shingles in a block of a large family, about 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """Texts to sorted sets of 64-bit hashes of ``width`` words each, remembering the hashes of words."""

    def __init__(self, width: int = SHINGLE_WORDS, remembered: int = 500_000):
        self._width = width
        self._words: dict[bytes, int] = {}
        self._remembered = remembered

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct shingles of the whole text; with fewer words than a shingle has, all words are one."""
        words = (text or "").encode().translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        known = self._words
        if len(known) > self._remembered:
            known.clear()
        hashes = list(map(known.get, words))
        if None in hashes:
            for i, h in enumerate(hashes):
                if h is None:
                    hashes[i] = known[words[i]] = xxhash.xxh3_64_intdigest(words[i])
        values = np.array(hashes, np.uint64)
        width = min(self._width, len(values))
        total = np.full(len(values) - width + 1, width, np.uint64)
        for k in range(width):
            total = _mix(total * _ODD + values[k:len(values) - width + 1 + k])
        return np.unique(total)


def similarity_sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One sketch of ``size`` coordinates per non-empty set of hashes."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketches = np.full(len(sets) * size, empty, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    for step in range(2 * size):
        hashed = _mix(values + np.uint64((step + 1) * int(_ODD) & _MASK))
        # The round leads each value, so an earlier round always wins a coordinate.
        value = (hashed >> np.uint64(16)) | np.uint64(step) << np.uint64(48)
        bins = (hashed & np.uint64(size - 1)).astype(np.int64) if step < size else step - size
        free = sketches[at := owner * size + bins] > value
        np.minimum.at(sketches, at[free], value[free])
        open_sets = (sketches.reshape(-1, size) == empty).any(1)
        if not open_sets.any():
            break
        if step < 8 or step % 16 == 0 or step >= size:
            keep = open_sets[owner]
            values, owner = values[keep], owner[keep]
    return _mix(sketches).reshape(-1, size)


def _band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    bands = sketches.reshape(len(sketches), sketches.shape[1] // BAND_ROWS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_ROWS):
        keys = _mix(keys * _ODD + bands[:, :, k])
    return keys.view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, two hashes of the whole set, band keys and one byte of each coordinate."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = ShingleHasher()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = [shingles(text.as_py()) for text in batch.column(1)]
                full = np.flatnonzero([len(s) > 0 for s in sets])
                sketches = similarity_sketches([sets[i] for i in full])
                bands, tokens = [None] * len(sets), [None] * len(sets)
                for i, keys, row in zip(full, _band_keys(sketches), sketches.astype(np.uint8)):
                    bands[i], tokens[i] = keys, row.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([_mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(tokens, pa.binary())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def _leader_ties(ids: np.ndarray, sketches: np.ndarray) -> tuple[list[tuple[int, int]], list[int]]:
    """The classes of one block that leaders tie together, each tied once to the first of them, and the leaders."""
    family, free, leaders = np.arange(len(ids)), np.ones(len(ids), bool), []
    while free.any():
        leader = int(np.argmax(free))
        leaders.append(int(ids[leader]))
        alike = (sketches == sketches[leader]).mean(1)
        free &= alike < BELONGS
        free[leader] = False
        joined = np.zeros(len(ids), bool)
        joined[family[alike >= TIED]] = True
        family[joined[family]] = np.argmax(joined)
    tied = np.flatnonzero((family != np.arange(len(ids))) & (ids != ids[family]))
    return list(zip(ids[family[tied]].tolist(), ids[tied].tolist())), leaders


def _ties_of_leaders(ids: np.ndarray, sketches: np.ndarray) -> tuple[list[tuple[int, int]], list[int]]:
    """Ties that connect all leaders in reach of each other, one per leader joined."""
    rest, ties = np.arange(len(ids)), []
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = (sketches[rest] == sketches[i]).mean(1) >= LEADERS_TIED
            queue += rest[near].tolist()
            ties += [(int(ids[i]), j) for j in ids[rest[near]].tolist()]
            rest = rest[~near]
    return ties, []


def _tied_by(tie: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``tie`` to each group of a partition whose rows (group, bucket, id, sketch) come sorted by group.

    Gives the ties (a, b) and, for groups that name their bucket, each leader as a tie to itself with the bucket.
    """

    def ties(table: pa.Table) -> pa.RecordBatch:
        groups, ids = (table.column(c).to_numpy() for c in ("group", "id"))
        buckets = table.column("bucket")
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        bounds = np.flatnonzero(np.diff(groups, prepend=groups[0] ^ 1, append=groups[-1] ^ 1))
        found = set()
        for low, high in zip(bounds, bounds[1:]):
            bucket = buckets[int(low)].as_py()
            if high - low > 1 or bucket is not None:
                tied, leaders = tie(ids[low:high], sketches[low:high])
                found.update((a, b, None) for a, b in tied)
                if bucket is not None:
                    found.update((i, i, bucket) for i in leaders)
        columns = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "bucket"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            groups = batch.column(0).to_numpy()
            start = int(np.searchsorted(groups, groups[-1]))  # the last group may go on in the next batch
            if start or groups[0] != held[0].column(0)[-1].as_py():
                whole = [*held[:-1], *([batch.slice(0, start)] if start else [])]
                held = [batch.slice(start)]
                yield ties(pa.Table.from_batches(whole))
        if held:
            yield ties(pa.Table.from_batches(held))

    return run


def block_pairs(blocks: Column, block: Column) -> Column:
    """The groups (i, j) of two blocks that name ``block``, so that it meets every other one of ``blocks``."""
    return F.transform(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0))),
                       lambda o: F.struct(F.least(o, block).alias("i"), F.greatest(o, block).alias("j")))


def _blocks_of(members: DataFrame) -> DataFrame:
    """``members`` (key, id) of buckets with at least two, with the number of blocks of the bucket and their own."""
    blocks = F.ceil(F.count("*") / BUCKET_CLASSES).cast("int").alias("blocks")
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), blocks).filter("n > 1").drop("n")
    return members.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def bucket_groups(keys: DataFrame) -> DataFrame:
    """Deal the classes (id, key) that share a key into groups of a block: group, bucket (null if not split) and id."""
    split = F.col("blocks") > 1
    return _blocks_of(keys).select(F.when(split, F.xxhash64("key", "block")).otherwise(F.col("key")).alias("group"),
                                   F.when(split, F.col("key")).alias("bucket"), "id")


def _bucket_ties(heads: DataFrame, folder: str) -> DataFrame:
    """Ties (a, b) that connect all classes of ``heads`` which share a band and may be linked."""
    sketches = heads.select("id", "sketch")

    def tied(groups: DataFrame, tie: Callable) -> DataFrame:
        rows = groups.join(sketches, "id").select("group", "bucket", "id", "sketch")
        return rows.repartition("group").sortWithinPartitions("group", "id").mapInArrow(
            _tied_by(tie), "a long, b long, bucket long")

    ties = stored(tied(bucket_groups(heads.select("id", F.explode("bands").alias("key"))), _leader_ties),
                  f"{folder}/ties")
    leaders = ties.filter("bucket is not null").select(F.col("bucket").alias("key"), F.col("a").alias("id"))
    pairs = _blocks_of(leaders).select("key", "id", F.explode(block_pairs(F.col("blocks"), F.col("block"))).alias("p"))
    groups = pairs.select(F.xxhash64("key", "p.i", "p.j").alias("group"), F.lit(None).cast("long").alias("bucket"), "id")
    return ties.union(tied(groups, _ties_of_leaders)).select("a", "b")


class _RareFirst:
    """Finds which of the sets ``rows`` may be linked to a set, by its rarest values.

    Ordered from rare to frequent, two linked sets have a value in common among the
    first quarter (at 75 %) of each. Texts that merely share a common passage have rare
    values of their own there and never meet.
    """

    def __init__(self, own: list[np.ndarray], rows: np.ndarray, values: int, similarity: int):
        self.size = len(rows)
        counts = np.bincount(np.concatenate([own[i] for i in rows]), minlength=values)
        order = np.lexsort((np.arange(values), counts))
        self._place = np.empty(values, np.int64)
        self._place[order] = np.arange(values)
        self._similarity = similarity
        firsts = [self._first(own[i]) for i in rows]
        keys = np.concatenate(firsts)
        by_key = np.argsort(keys, kind="stable")
        self._rows = np.repeat(rows, [len(f) for f in firsts])[by_key]
        self._bounds = np.searchsorted(keys[by_key], np.arange(values + 1))

    def _first(self, codes: np.ndarray) -> np.ndarray:
        wanted = len(codes) - -(-self._similarity * len(codes) // 100) + 1
        return np.sort(self._place[codes])[:wanted]

    def near(self, codes: np.ndarray) -> np.ndarray:
        """The sets, in order, that share one of the rarest values of ``codes``."""
        places = self._first(codes)
        return np.unique(np.concatenate([self._rows[self._bounds[p]:self._bounds[p + 1]] for p in places]))


def linked_trees(ids: np.ndarray, sets: list[np.ndarray], similarity: int = 75) -> list[tuple[int, int]]:
    """Links that join all sets connected by 100 x intersection >= ``similarity`` x union, one per joined set."""
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    own = [codes[a:b] for a, b in zip(starts, starts[1:])]
    free, left, start, links, queue = np.ones(len(ids), bool), len(ids), 0, [], []
    marked, index = np.zeros(len(values), np.int32), _RareFirst(own, np.arange(len(ids)), len(values), similarity)
    while left:
        if not queue:
            start += int(np.argmax(free[start:]))
            queue, free[start], left = [start], False, left - 1
            continue
        i = queue.pop()
        if 2 * left < index.size:  # most have found their place: look among the others only
            index = _RareFirst(own, np.flatnonzero(free), len(values), similarity)
        near = index.near(own[i])
        near = near[free[near]]
        if not len(near):
            continue
        marked[own[i]] = 1
        shared = np.add.reduceat(marked[np.concatenate([own[j] for j in near])],
                                 np.concatenate([[0], np.cumsum(sizes[near])[:-1]]))
        marked[own[i]] = 0
        found = near[100 * shared >= similarity * (sizes[i] + sizes[near] - shared)]
        free[found], left = False, left - len(found)
        links += [(ids[i], ids[j]) for j in found]
        queue += found.tolist()
    return links


def near_duplicates(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that are linked by near-equal shingle sets.

    Two documents are linked if their sets of five-word shingles share at least
    ``similarity`` percent of their union. Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id reachable) and kept (whether
    that is the document itself). Null, empty and blank texts are linked with
    nothing; rows of a repeated doc_id count as one text each and are linked as
    such; rows with a null doc_id stay unlinked and kept. Other columns are
    ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    sketches = stored(sketch_documents(docs), f"{folder}/sketches")
    full = sketches.filter("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    classes = full.groupBy(*same).agg(F.min("doc_id").alias("id"))
    heads = (full.join(classes, same).filter("doc_id = id").dropDuplicates(["id", *same])
             .select("id", "n_shingles", "bands", "sketch"))
    heads = stored(heads, f"{folder}/classes")

    families = connected_components(_bucket_ties(heads, folder))
    links = stored(family_links(docs, heads, families, similarity), f"{folder}/links")
    joined = connected_components(links).withColumnRenamed("component", "linked")
    members = classes.join(joined, "id", "left").select(*same, F.coalesce("linked", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return (sketches.select("doc_id", *same).join(members, same, "left")
            .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def family_links(docs: DataFrame, heads: DataFrame, families: DataFrame, similarity: int,
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """Exact links (a, b) inside families, enough of them to connect all that are linked.

    ``heads`` (id, n_shingles) are the texts to compare and ``families`` (id, component)
    says which of them may be linked.
    """
    sized = heads.join(families, "id").select("id", "n_shingles", F.col("component").alias("family"))
    blocks = sized.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # A block meets every other one: its texts go to the groups (i, j) that name it.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (sized.join(blocks, "family").withColumn("block", block)
              .select("id", "family", F.explode(block_pairs(F.col("blocks"), F.col("block"))).alias("pair"))
              .select("id", "family", "pair.i", "pair.j"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(placed, "id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, group, ids, sets = ShingleHasher(width), None, [], []
        for batch in batches:
            found = []
            for key, i, text in zip(zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j"))),
                                    batch.column("id").to_pylist(), batch.column("text")):
                if key != group:
                    found += linked_trees(np.array(ids), sets, similarity) if len(ids) > 1 else []
                    group, ids, sets = key, [], []
                ids.append(i)
                sets.append(shingles(text.as_py()))
            yield _edges(found)
        if len(ids) > 1:
            yield _edges(linked_trees(np.array(ids), sets, similarity))

    grouped = texts.select("family", "i", "j", "id", "text").repartition("family", "i", "j")
    return grouped.sortWithinPartitions("family", "i", "j", "id").mapInArrow(link, "a long, b long")


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(pd.DataFrame(pairs, columns=["a", "b"]).astype("int64"), preserve_index=False)
