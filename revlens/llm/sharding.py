"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of places. Each shard owns the places that precede
its virtual nodes, and a document belongs to the place its id hashes to. A shard
takes at most its share of the documents; what exceeds it continues clockwise
to the next shard with room. The shares differ by at most one document and add
up to all documents, so the counts end at most one apart. With many virtual
nodes the ring is nearly even before that, so few documents move on, and a
further shard mostly takes documents into itself.

Only one count per place reaches the driver, which is the same number at every
size. The documents are then numbered within their places, and the number
decides the shard and the slot in it without another shuffle.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places on the ring; each holds a 65,536th of the documents.
RING_PLACES = 1 << 16
VIRTUAL_NODES = 512


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, places: int = RING_PLACES) -> list[int]:
    """The shard that owns each place: that of the next virtual node clockwise.

    A shard's virtual nodes depend on its number alone, so further shards leave them where they are.
    """
    nodes = sorted((zlib.crc32(b"%d/%d" % (shard, node)) * places >> 32, shard)
                   for shard in range(shards) for node in range(virtual_nodes))
    at = [place for place, _ in nodes]
    return [nodes[bisect.bisect_left(at, place) % len(nodes)][1] for place in range(places)]


def bounded_loads(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int]]:
    """Who takes which documents: (place, from its k-th document on, shard, slot of that document).

    First every shard takes from its own places until its share is full. The
    overflow of each place then goes on clockwise to the next owner with room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    taken: list[tuple[int, int, int, int]] = []
    over: list[tuple[int, int]] = []

    def take(place: int, since: int, shard: int) -> int:
        n = min(counts[place] - since, room[shard] - filled[shard])
        if n:
            taken.append((place, since, shard, filled[shard]))
            filled[shard] += n
        return since + n

    for place in sorted(counts):
        since = take(place, 0, owners[place])
        if since < counts[place]:
            over.append((place, since))
    for place, since in over:
        step = place
        while since < counts[place]:
            step = (step + 1) % len(owners)
            since = take(place, since, owners[step])
    return taken


def assign_shards(docs: DataFrame, shards: int = 24, virtual_nodes: int = VIRTUAL_NODES,
                  places: int = RING_PLACES) -> DataFrame:
    """Put every document of ``docs`` (doc_id, text) into one of ``shards`` shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; null text: 8),
    text_crc32, shard and slot (gapless from 0 within the shard). Rows with null
    or repeated ids share a place and overflow from it like any others. Other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    place = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(places)).cast("int")
    counts = {r["place"]: r["count"] for r in docs.groupBy(place.alias("place")).count().collect()}
    taken = bounded_loads(counts, ring_owners(shards, virtual_nodes, places), shards)
    by_place: dict[int, list[tuple[int, int, int]]] = {}
    for at, since, shard, slot in taken:
        by_place.setdefault(at, []).append((since, shard, slot))
    runs = spark.createDataFrame(list(by_place.items()),
                                 "place int, runs array<struct<since: long, shard: int, slot: long>>")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), place.alias("place"))
    order = Window.partitionBy("place").orderBy("doc_id", "text_crc32", "size")
    nth = (F.row_number().over(order) - 1).cast("long")
    run = F.element_at(F.filter("runs", lambda r: r["since"] <= F.col("nth")), -1)
    return (rows.withColumn("nth", nth).join(F.broadcast(runs), "place").withColumn("run", run)  # one row a place
            .select("doc_id", "size", "text_crc32", "run.shard",
                    (F.col("run.slot") + F.col("nth") - F.col("run.since")).alias("slot")))
