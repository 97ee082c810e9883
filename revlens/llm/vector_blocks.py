"""Embeddings as integer matrices: one row holds thousands of vectors.

Iterative fits read all vectors many times. Packed into blocks, a pass hands a
matrix to numpy instead of one array per row, and partial results are as few as
the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A component x becomes the integer floor(SCALE * x).
SCALE = 1024
#: Components from this size on take their vector out: squared distances must fit 64 bits.
LARGEST = 1 << 17
BLOCK_ROWS = 4096


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """The rows (vec_id, v) of ``vectors`` (vec_id, embedding) without null, non-finite or oversized components.

    ``length`` keeps vectors of that many components only.
    """
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("v"))
              .filter(f"size(v) > 0 and forall(v, x -> x is not null and abs(x) < {LARGEST})"))  # NaN is above all
    return usable if length is None else usable.filter(F.size("v") == length)


def integers(v: np.ndarray) -> np.ndarray:
    """floor(SCALE * v) in 64 bits."""
    return np.floor(SCALE * v).astype(np.int64)


def vector_blocks(usable: DataFrame) -> DataFrame:
    """Pack rows (vec_id, v) of one length into blocks: block, ids and cells (the integer matrix, row by row).

    A block's number tells where it was made, so store the result before using it twice.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                part = whole.slice(at, BLOCK_ROWS)
                cells = integers(part.column(1).flatten().to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([cells.tobytes()], pa.binary())], names=["block", "ids", "cells"])
                number += 1

    return usable.select("vec_id", "v").mapInArrow(pack, "block long, ids array<long>, cells binary")


def matrix(cells: bytes | pa.Scalar, length: int) -> np.ndarray:
    """The integer matrix of a block."""
    data = cells.as_buffer() if isinstance(cells, pa.Scalar) else cells
    return np.frombuffer(data, np.int64).reshape(-1, length)


def summed(blocks: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``part(matrix)``, an array of fixed shape.

    Each task adds up its own blocks, and Spark adds the tasks' sums cell by
    cell; only the total reaches the driver. ``kind`` is "long" for exact sums.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for cells in batch.column(0):
                one = part(matrix(cells, length))
                total = one if total is None else total + one
        if total is not None:
            values = pa.array(total.ravel(), pa.int64() if kind == "long" else pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), values],
                                             names=["cell", "value"])

    rows = (blocks.select("cells").mapInArrow(add, f"cell int, value {kind}")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return rows["value"].to_numpy()
