"""Principal components and whitened embeddings by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. A pass over the vectors multiplies it with a
narrow matrix Q: every task adds up X'(XQ) over its centred rows X. A Chebyshev
polynomial of the covariance, made of such passes by its three-term recurrence,
stays small over the unwanted part of the spectrum and grows steeply beyond it.
After each filter, a QR decomposition and a small eigenproblem (Rayleigh-Ritz)
give approximate components, until their residuals certify all wanted ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored, work_folder
from revlens.llm.vector_blocks import matrix, summed, usable_vectors, vector_blocks

#: Added to every integer component.
OFFSET = 100_000
#: Columns of Q beyond the wanted components: the more, the steeper the filter.
SPARE_COLUMNS = 24
#: Largest residual of a certified component, relative to the largest eigenvalue.
TOLERANCE = 1e-13
_MOST_FILTERS = 200


def _rayleigh_ritz(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Falling eigenvalues of V within the span of ``q``, their vectors and the lengths of their residuals."""
    small = q.T @ vq
    values, turn = np.linalg.eigh((small + small.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    return values, q @ turn, np.linalg.norm(vq @ turn - q @ turn * values, axis=0)


def spectrum_floor(multiply: Callable[[np.ndarray], np.ndarray], size: int, width: int = 4, steps: int = 4,
                   seed: int = 3) -> float:
    """A value at or just above which the spectrum of V starts, from a few steps of block Lanczos."""
    block, basis, images = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(width, size))))[0], [], []
    for _ in range(steps):
        images.append(multiply(block))
        basis.append(block)
        known = np.hstack(basis)
        rest = images[-1] - known @ (known.T @ images[-1])
        if known.shape[1] + width > size or np.linalg.norm(rest, axis=0).min() <= 1e-8 * np.linalg.norm(images[-1]):
            break
        rest = np.linalg.qr(rest)[0]
        block = np.linalg.qr(rest - known @ (known.T @ rest))[0]
    values, _, residuals = _rayleigh_ritz(np.hstack(basis), np.hstack(images))
    return max(0.0, values[-1] - residuals[-1])


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                         spare: int = SPARE_COLUMNS, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and unit eigenvectors of the symmetric matrix V >= 0 behind ``multiply(Q) = VQ``.

    ``size`` is the number of rows of V. Raises an error if the residuals do not
    reach ``TOLERANCE``.
    """
    wanted, columns = min(wanted, size), min(size, wanted + spare)
    low = spectrum_floor(multiply, size) if columns < size else 0.0
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, columns)))[0]
    vq = multiply(q)
    last = np.inf
    for _ in range(_MOST_FILTERS):
        values, q, residuals = _rayleigh_ritz(q, vq)
        worst = residuals[:wanted].max() / (values[0] or 1.0)
        if worst <= TOLERANCE or worst > last / 2 and worst <= 100 * TOLERANCE:
            return values[:wanted], q[:, :wanted]
        last = worst
        # The filter damps everything from ``low`` to the smallest value found; wanted values grow by ``rate`` per degree.
        high = values[-1]
        if high <= low:
            low = 0.0
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-12 * values[0])
        place = np.maximum((values[[0, wanted - 1]] - centre) / half, 1 + 1e-6)
        first, rate = place + np.sqrt(place ** 2 - 1)
        needed = np.log(4 * worst / TOLERANCE) / np.log(rate)
        # Columns must not all turn towards the first component.
        bearable = np.log(1e8) / max(np.log(first / rate), 1e-9)
        degree = int(np.clip(min(np.ceil(needed), bearable), 1, 30))
        before, now = q, (multiply(q) - centre * q) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) - centre * now) / half - before
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0).clip(1e-300))[0]
        vq = multiply(q)
    raise ArithmeticError(f"the components' residuals stay at {worst:.1e} of the largest eigenvalue")


def exact_square_sums(x: np.ndarray) -> list[int | None]:
    """The sum of squares of each row of 64-bit integers, exactly; null where it does not fit 64 bits."""
    rough = np.einsum("ij,ij->i", x.astype(float), x.astype(float))
    sums: list[int | None] = np.einsum("ij,ij->i", x, x).tolist()
    for row in np.flatnonzero(rough > 2.0 ** 62):
        exact = sum(v * v for v in x[row].tolist())
        sums[row] = exact if exact < 1 << 63 else None
    return sums


def whiten_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project the vectors of ``vectors`` (vec_id, embedding) on their leading components, scaled to variance 1.

    A component c counts as the integer x = floor(1024 * c) + 100,000. Returns a row
    per vector and component: vec_id, component (from 1, by falling variance), n
    (all vectors), deviation (the sum of (n*x - S)^2, S being the sums over all
    vectors; null beyond 64 bits), whitened, explained (the component's share of the
    total variance) and identity_error (how far the covariance of all whitened
    columns is from the identity, at most).

    Null vectors, those with a null, non-finite or oversized component (131,072 or
    more) and those of another length than the most frequent one (of equally
    frequent ones the greatest) take no part. Repeated rows count as often as they
    occur. Components without variance are left out, hence an empty table, equal
    vectors or a single one give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    lengths = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    nothing = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                        "explained double, identity_error double")
    if not lengths:
        return nothing
    n, length = lengths["count"], lengths["length"]
    blocks = stored(vector_blocks(usable.filter(F.size("v") == length)), f"{work_folder(spark, 'whitening')}/blocks")
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    sums = summed(blocks, length, lambda x: (x + OFFSET).sum(0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * (x + OFFSET) - sums) / n

    total = summed(blocks, length, lambda x: np.array([(centred(x) ** 2).sum()]))[0] / n
    if total == 0:
        blocks.unpersist()
        return nothing

    def multiply(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            return rows.T @ (rows @ q)
        return summed(blocks, length, part).reshape(q.shape) / n

    values, axes = leading_eigenvectors(multiply, length, components)
    varied = values > 1e-12 * values[0]
    values, scaled = values[varied], (axes / np.sqrt(np.maximum(values, 1e-300)))[:, varied]

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([centred(x) @ scaled, np.ones((len(x), 1))])
        return white.T @ white

    size = len(values) + 1
    square = summed(blocks, length, moments).reshape(size, size) / n
    error = float(np.abs(square[:-1, :-1] - np.outer(square[-1, :-1], square[-1, :-1]) - np.eye(size - 1)).max())
    blocks.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cells in zip(batch.column(0), batch.column(1)):
                x, k = matrix(cells, length), len(values)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(np.array(ids.as_py(), object), k), pa.int64()),
                    pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array(np.full(len(x) * k, n)),
                    pa.array(np.repeat(np.array(exact_square_sums(n * (x + OFFSET) - sums), object), k), pa.int64()),
                    pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(values / total, len(x))),
                    pa.array(np.full(len(x) * k, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "cells").mapInArrow(project, nothing.schema)
