"""A quality score by a factorisation machine.

A document is described by its hashed words, by statistics of its structure
(share of capitals, marks, repeated words and lines, ...) and by its recorded
length. The machine weighs every feature and, through low-rank factors, every
pair of features. The pairs are never listed: their sum is half the difference
between the squared sum and the sum of squares of the factors, so a score takes
time in proportion to the features present.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.labelled import held_out, labelled_sample

HASHED_WORDS = 1 << 16
THRESHOLD = 0.3

_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGIT = re.compile(r"\d")
_MARK = re.compile(r"[^\w\s.,;:'-]")
_STOP = re.compile(r"[.,;:]")
_STATISTICS = 12


class DocumentFeatures:
    """Sparse features of whole texts, remembering the places of words."""

    def __init__(self, remembered: int = 500_000):
        self._places: dict[str, int] = {}
        self._remembered = remembered

    def __call__(self, text: str | None, recorded_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The places and values of the features that are present."""
        text = text or ""
        words = text.split()
        often, lines = Counter(words), [line for line in text.split("\n") if line]
        n, chars = max(len(words), 1), max(len(text), 1)
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        statistics = (
            1.0, math.log1p(len(words)) / 10, len(_CAPITAL.findall(text)) / chars, len(_DIGIT.findall(text)) / chars,
            min(len(_MARK.findall(text)) / n, 2.0), min(len(_STOP.findall(text)) / n, 2.0), len(often) / n,
            max(often.values(), default=0) / n, repeats / n, min(chars / n / 10, 2.0),
            1 - len(set(lines)) / max(len(lines), 1), math.log1p(max(recorded_chars or 0, 0)) / 12)
        places = list(map(self._places.get, often))
        if None in places:
            if len(self._places) > self._remembered:
                self._places.clear()
            places = [self._place(w) if p is None else p for w, p in zip(often, places)]
        counts = np.log1p(np.fromiter(often.values(), np.float64, len(often)))
        counts /= max(np.sqrt((counts ** 2).sum()), 1e-12)
        return (np.concatenate([np.arange(_STATISTICS), np.array(places, np.int64) + _STATISTICS]),
                np.concatenate([statistics, counts]))

    def _place(self, word: str) -> int:
        self._places[word] = place = xxhash.xxh3_64_intdigest(word) % HASHED_WORDS
        return place


@dataclass(frozen=True)
class FactorisationMachine:
    """Weights of the features and the factors of their pairs."""

    weights: np.ndarray
    factors: np.ndarray
    squares: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        """The chance of label 1."""
        total = values @ self.factors[places]
        pairs = total @ total - self.squares[places] @ (values * values)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.weights[places] @ values + pairs / 2)))))


def fit_factorisation_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 8,
                              epochs: int = 12, batch: int = 64, rate: float = 0.05, decay: float = 1e-4,
                              seed: int = 5) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss over small batches."""
    size, rng = _STATISTICS + HASHED_WORDS, np.random.default_rng(seed)
    weight, factor = np.zeros(size), rng.normal(0, 0.01, (size, factors))
    seen_w, seen_f = np.full(size, 1e-6), np.full((size, factors), 1e-6)
    for _ in range(epochs if len(rows) else 0):
        for chosen in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            lengths = [len(rows[i][0]) for i in chosen]
            places = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            starts, owner = np.concatenate([[0], np.cumsum(lengths)[:-1]]), np.repeat(np.arange(len(chosen)), lengths)
            scaled = factor[places] * values[:, None]
            total = np.add.reduceat(scaled, starts)
            linear = np.add.reduceat(weight[places] * values, starts)
            pairs = ((total ** 2).sum(1) - np.add.reduceat((scaled ** 2).sum(1), starts)) / 2
            error = 1 / (1 + np.exp(-np.clip(linear + pairs, -30, 30))) - labels[chosen]
            slope = (error[owner] * values / len(chosen))[:, None]
            unique, at = np.unique(places, return_inverse=True)
            for parameter, seen, gradient in ((weight, seen_w, slope[:, 0]), (factor, seen_f, slope * (total[owner] - scaled))):
                summed = np.zeros((len(unique), *gradient.shape[1:]))
                np.add.at(summed, at, gradient)
                summed += decay * parameter[unique]
                seen[unique] += summed ** 2
                parameter[unique] -= rate * summed / np.sqrt(seen[unique])
    return FactorisationMachine(weight, factor, (factor ** 2).sum(1))


def recorded_length(docs: DataFrame) -> Column:
    """The recorded length ``n_chars`` of a document; where none is recorded, the text is measured."""
    measured = F.length(F.coalesce("text", F.lit(""))).cast("long")
    return F.coalesce(F.col("n_chars").try_cast("long"), measured) if "n_chars" in docs.columns else measured


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> FactorisationMachine:
    """Fit on the labels (doc_id, quality) of at most ``sample_rows`` documents outside the held-out fold.

    Without any labels every document scores 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = DocumentFeatures()
        for batch in batches:
            rows = [features(t.as_py(), n) for t, n in zip(batch.column("text"), batch.column("n_chars").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([p.astype("<i4").tobytes() for p, _ in rows], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in rows], pa.binary())],
                names=["doc_id", "label", "places", "values"])

    sample = labelled_sample(docs, labels, "quality", sample_rows, recorded_length(docs).alias("n_chars")).mapInArrow(
        describe, "doc_id long, label int, places binary, values binary").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["places"]))  # the fit must not depend on the order of arrival
    rows = [(np.frombuffer(r["places"], "<i4"), np.frombuffer(r["values"], "<f4").astype(float)) for r in sample]
    return fit_factorisation_machine(rows, np.array([r["label"] for r in sample], float))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                  sample_rows: int = 8000) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text, optionally n_chars) for quality as ``labels`` mark it.

    Returns doc_id, held_out (not used for fitting), score (0 to 1, higher is
    better) and predicted (1 from ``threshold`` on). Null texts count as empty
    and are scored too; an unknown ``n_chars`` is measured; null and repeated ids
    are kept; other columns are ignored; an empty table gives an empty result.
    """
    scores = _scorer(docs, labels, sample_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in scores(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.float64())],
                                             names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", recorded_length(docs).alias("n_chars"))
    scored = texts.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                        sample_rows: int = 8000) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns unchanged.

    Each row is judged by itself in one pass, so null and repeated ids need no care.
    """
    scores, length = _scorer(docs, labels, sample_rows), "_recorded_length"

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in scores(batches, length):
            yield batch.drop_columns([length]).filter(pa.array([v >= threshold for v in values], pa.bool_()))

    return docs.withColumn(length, recorded_length(docs)).mapInArrow(keep, docs.schema)


def _scorer(docs: DataFrame, labels: DataFrame, sample_rows: int) -> Callable:
    """Fit the classifier and return a function for tasks: batches to (batch, scores of its rows)."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_classifier(docs, labels, sample_rows))

    def scores(batches: Iterator[pa.RecordBatch], length: str = "n_chars") -> Iterator[tuple[pa.RecordBatch, list[float]]]:
        features, machine = DocumentFeatures(), model.value
        for batch in batches:
            lengths = batch.column(length).to_pylist()
            yield batch, [machine.score(*features(t.as_py(), n)) for t, n in zip(batch.column("text"), lengths)]

    return scores
