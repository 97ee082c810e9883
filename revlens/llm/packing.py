"""Packing documents into training sequences by non-negative least squares.

Every document's ids are cut into pieces of at most one window. Only the
histogram of piece lengths, one number per length, decides the plan:

1. list every combination of up to three lengths that fills a window exactly;
2. solve for how often to repeat each one, as non-negative least squares of the
   lengths they use against the histogram;
3. round down, and pack what is left greedily, longest piece first.

The plan maps the k-th piece of a length to a sequence and a place in it. Pieces
are numbered within (task, length), and per-task counts give the offsets, so no
length is ever gathered in one task however many documents share it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored, work_folder
from revlens.llm.tokenizing import encoder

WINDOW = 1024
_PIECES = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "task": pa.int32(), "nth": pa.int64()}
_PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, nth long"


def exact_fills(lengths: np.ndarray, window: int) -> np.ndarray:
    """All combinations (rows of three, padded with 0) of up to three of ``lengths`` that add up to ``window``."""
    have = np.zeros(window + 1, bool)
    have[lengths] = True
    have[0] = True
    a, b = np.meshgrid(np.flatnonzero(have), np.flatnonzero(have), indexing="ij")
    c = window - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    keep[keep] = have[c[keep]]
    return np.stack([a[keep], b[keep], c[keep]], 1)


def repeat_counts(fills: np.ndarray, histogram: np.ndarray, steps: int = 1500) -> np.ndarray:
    """Non-negative least squares: repeats of each fill whose lengths come closest to ``histogram``.

    Accelerated projected gradient on the sparse design matrix (three entries a
    column). Each length is weighted by its inverse root count, so that rare
    lengths fit as well as frequent ones.
    """
    size = len(histogram)
    weight = np.where(np.arange(size) > 0, 1 / np.maximum(histogram, 1), 0.0)
    flat = fills.ravel()
    used = np.bincount(flat, minlength=size)
    step = 1 / np.maximum((weight * used)[fills].sum(1), 1e-12)  # one for each fill: a separable upper bound
    x = y = np.zeros(len(fills))
    t = 1.0
    for _ in range(steps):
        error = weight * (np.bincount(flat, np.repeat(y, 3), size) - histogram)
        new = np.maximum(y - step * error[fills].sum(1), 0)
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = new + (t - 1) / t_new * (new - x)
        x, t = new, t_new
    return x


def plan_packing(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """(piece lengths of one sequence, how many such sequences), together using every piece exactly once.

    ``histogram[n]`` counts pieces of length n; its last entry is the window.
    """
    window, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    left[0] = 0
    plan = [([window], int(left[window]))] if left[window] else []
    left[window] = 0
    lengths = np.flatnonzero(left)
    fills = exact_fills(lengths, window) if len(lengths) else np.empty((0, 3), int)
    fills = fills[fills[:, 0] < window]
    if len(fills):
        repeats = np.floor(repeat_counts(fills, left.astype(float)) + 1e-6).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if not repeats[k]:
                break
            pieces, uses = np.unique(fills[k][fills[k] > 0], return_counts=True)
            n = int(min(repeats[k], (left[pieces] // uses).min()))
            if n:
                left[pieces] -= n * uses
                plan.append((fills[k][fills[k] > 0].tolist(), n))
    while left.any():  # each round uses up at least one length
        room, pieces, rest = window, [], left.copy()
        while (fit := np.flatnonzero(rest[:room + 1])).size:
            pieces.append(int(fit[-1]))
            rest[fit[-1]] -= 1
            room -= pieces[-1]
        kinds, uses = np.unique(pieces, return_counts=True)
        n = int((left[kinds] // uses).min())
        left[kinds] -= n * uses
        plan.append((pieces, n))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """The plan by piece: for (length, from the k-th piece on), the first sequence and the offset in it."""
    sequence, taken, rows = 0, {}, []
    for pieces, n in plan:
        offset = 0
        for length in pieces:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + n
            offset += length
        sequence += n
    rows.sort()
    return tuple(np.array(c, np.int64) for c in zip(*rows)) if rows else (np.empty(0, np.int64),) * 4


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Every piece of every text (doc_id, text): the ids and the end id, cut at multiples of ``window``.

    ``nth`` numbers the pieces of a length within the ``task`` that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer), TaskContext.get().partitionId()
        end, seen = np.array([end_id], "<u4"), {}
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encode.encode(text.as_py()).astype("<u4"), end])
                for at in range(0, len(ids), window):
                    piece = ids[at:at + window]
                    nth = seen.get(len(piece), 0)
                    seen[len(piece)] = nth + 1
                    rows.append((doc, at, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, nth))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.values())], names=list(_PIECES))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``window`` ids.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. A null text counts as empty and is the end id alone;
    rows with null or repeated ids are packed like others. Other columns are
    ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer, window, end_id), work_folder(spark, "pieces"))
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row a length
        histogram[row["length"]] = row["n"]
    lengths, since, sequences, offsets = _places(plan_packing(histogram))
    most = int(histogram.max()) + 1
    places = spark.sparkContext.broadcast((lengths * most + since, since, sequences, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        keys, since, sequences, offsets = places.value
        at = np.searchsorted(keys, length.to_numpy() * most + nth.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + nth.to_numpy() - since[at], "offset": offsets[at]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["task", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset"))
