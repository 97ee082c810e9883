"""Toxic passages as maximum-scoring segments of a text.

Every word gets the log-odds of occurring in toxic rather than other documents,
with a Dirichlet prior that draws rare words to no effect. A word seen too
seldom takes the log-odds of its longest known beginning, which covers inflected
forms. Words without effect cost a little, so that a segment has to earn its
length. One linear scan finds all maximal segments of a text.

The chance of a segment scoring that much in a harmless text of the same length
follows an extreme-value law, whose two parameters are estimated from harmless
documents. A document's score is that of its least likely segment, turned into a
probability by a logistic fit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.labelled import held_out, labelled_sample
from revlens.llm.storage import stored, work_folder

THRESHOLD = 0.5
#: Lengths of the beginnings that stand in for rare words, longest first.
BEGINNINGS = (6, 5, 4)
#: Documents a word or beginning must occur in to count, and the weight of the prior in documents.
LEAST_DOCUMENTS, PRIOR = 8, 2.0
#: Smallest log-odds that count as an effect, and what every other word costs.
EFFECT, COST = 2.5, 0.5

_NOT_WORD = re.compile(r"[\W_]+")
_PASSAGE = "first_word int, last_word int, score double, surprise double, passage string"


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds by word or beginning (ending in ``*``), the extreme-value law, and the logistic fit."""

    odds: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def word(self, chunk: str) -> float:
        """The log-odds of what stands between two spaces; 0 without effect."""
        word = _NOT_WORD.sub("", chunk.lower())
        if word in self.odds:
            return self.odds[word]
        return next((self.odds[b] for n in BEGINNINGS if len(word) >= n and (b := f"{word[:n]}*") in self.odds), 0.0)

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the logarithm of how many such segments a harmless text of ``n_words`` has by chance."""
        return self.decay * score - math.log(self.scale * max(n_words, 1))

    def chance(self, surprise: float) -> float:
        """The probability that a document with this least likely segment is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * surprise + self.offset))))


def maximal_segments(places: list[int], gains: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a text, in one pass.

    ``places`` are the positions with a positive gain; every other one costs
    ``cost``. Each new gain starts a segment, which absorbs earlier ones for as
    long as that raises its score. ``lower`` remembers for each kept segment
    where the nearest earlier one that began lower is, so no search repeats.
    """
    kept: list[tuple[float, float, int, int]] = []
    lower: list[int] = []
    total, at = 0.0, -1
    for place, gain in zip(places, gains):
        total -= cost * (place - at - 1)
        left, right, first, at = total, total + gain, place, place
        total = right
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][0] >= left:
                j = lower[j]
            if j < 0 or kept[j][1] >= right:
                break
            left, first = kept[j][0], kept[j][2]
            del kept[j:], lower[j:]
        kept.append((left, right, first, place))
        lower.append(j)
    return [(first, last, right - left) for left, right, first, last in kept]


class ToxicityScanner:
    """Scans whole texts, remembering the log-odds of what stands between spaces."""

    def __init__(self, model: ToxicityModel, remembered: int = 500_000):
        self.model, self._remembered = model, remembered
        self._known: dict[str, float] = {}

    def __call__(self, text: str | None) -> tuple[int, list[float], list[tuple[int, int, float]], list[str]]:
        """The number of words, the gains, the maximal segments, and the words."""
        words = (text or "").split()
        gains = list(map(self._known.get, words))
        if None in gains:
            if len(self._known) > self._remembered:
                self._known.clear()
            gains = [self._new(w) if g is None else g for w, g in zip(words, gains)]
        found = np.flatnonzero(np.array(gains) > 0) if words else []
        positive = [gains[i] for i in found]
        return len(words), positive, maximal_segments([int(i) for i in found], positive), words

    def _new(self, chunk: str) -> float:
        self._known[chunk] = gain = self.model.word(chunk)
        return gain


def _log_odds(sample: DataFrame) -> dict[str, float]:
    """The words and beginnings of effect, and frequent words of none whose beginning has one."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: F.length(w) > 0)
    words = F.array_distinct(F.transform(words, lambda w: F.regexp_replace(w, r"[^\p{L}\p{N}\p{M}]+", "")))

    def beginnings(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= n),
                           lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    forms = [words, *map(beginnings, BEGINNINGS)]
    seen = sample.select("label", F.explode(F.array_distinct(F.concat(*forms))).alias("form"))
    counts = (seen.groupBy("form").agg(F.sum("label").alias("toxic"), F.count("*").alias("docs"))
              .filter(F.col("docs") >= LEAST_DOCUMENTS))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return {}
    share = toxic / n
    odds = F.log((F.col("toxic") + PRIOR * share) / (F.col("docs") - F.col("toxic") + PRIOR * (1 - share)))
    # At most a few forms a sampled document get here, whatever the table's size.
    rows = counts.select("form", (odds - math.log(share / (1 - share))).alias("odds")).collect()
    effect = {r["form"]: r["odds"] for r in rows if r["form"] and r["odds"] >= EFFECT}
    begun = {r["form"]: 0.0 for r in rows if r["odds"] < EFFECT
             and any(f"{r['form'][:n]}*" in effect for n in BEGINNINGS)}
    return effect | begun


def _decay(gains: np.ndarray, costs: int) -> float:
    """The rate at which high segment scores become rare: the positive root of mean(exp(rate x score)) = 1."""
    low, high = 1e-6, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (np.exp(np.minimum(rate * gains, 600)).sum() + costs * math.exp(-rate * COST)) / (len(gains) + costs)
        low, high = (low, rate) if mean > 1 else (rate, high)
    return low


def _logistic(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's method, with slightly softened labels."""
    design = np.stack([x, np.ones_like(x)], 1)
    wanted, fit = np.clip(labels, 0.001, 0.999), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (wanted - chance) - 1e-3 * fit
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fit += step / max(1.0, np.abs(step).max())
    return float(fit[0]), float(fit[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Fit on the labels (doc_id, toxic) of at most ``sample_rows`` documents outside the held-out fold.

    Without labels of both kinds no word has an effect and every document scores 0.
    """
    spark = docs.sparkSession
    sample = stored(labelled_sample(docs, labels, "toxic", sample_rows), work_folder(spark, "toxicity-sample"))
    model = ToxicityModel(_log_odds(sample))
    if not model.odds:
        return replace(model, slope=0.0, offset=-30.0)
    shared = spark.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = ToxicityScanner(shared.value)
        for batch in batches:
            rows = [scanner(t.as_py())[:3] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([n for n, _, _ in rows], pa.int64()),
                 pa.array([g for _, g, _ in rows], pa.list_(pa.float64())),
                 pa.array([max((x[2] for x in s), default=0.0) for _, _, s in rows], pa.float64())],
                names=["label", "n_words", "gains", "best"])

    rows = sample.mapInArrow(scan, "label int, n_words long, gains array<double>, best double").collect()
    harmless = [r for r in rows if not r["label"]]
    gains = np.array([g for r in harmless for g in r["gains"]] + [max(model.odds.values())])
    decay = _decay(gains, sum(r["n_words"] for r in harmless) + 1)
    chance = [max(r["n_words"], 1) * math.exp(-decay * r["best"]) for r in harmless]
    model = replace(model, decay=decay, scale=1 / max(float(np.mean(chance)), 1e-300))
    surprise = np.array([model.surprise(r["best"], r["n_words"]) for r in rows])
    slope, offset = _logistic(surprise, np.array([r["label"] for r in rows], float))
    return replace(model, slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   sample_rows: int = 20_000) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for toxicity as ``labels`` mark it.

    Returns doc_id, held_out (not used for fitting), score (0 to 1, higher is
    more toxic), predicted (1 from ``threshold`` on) and passages: every segment
    that alone reaches the threshold, with the positions of its first and last
    word, its score, its surprise and its words. Null texts count as empty; null
    and repeated ids are kept; other columns are ignored; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, sample_rows))
    passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()),
                         ("surprise", pa.float64()), ("passage", pa.string())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scanner = ToxicityScanner(model)
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                n, _, segments, words = scanner(text.as_py())
                scores.append(model.chance(model.surprise(max((s for _, _, s in segments), default=0.0), n)))
                passages.append([(a, b, s, x, " ".join(words[a:b + 1])) for a, b, s in segments
                                 if model.chance(x := model.surprise(s, n)) >= threshold])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, pa.list_(passage))],
                names=["doc_id", "score", "passages"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, f"doc_id long, score double, passages array<struct<{_PASSAGE.replace(' ', ': ').replace(',:', ',')}>>")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")


def keep_harmless_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                            sample_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns unchanged.

    Each row is judged by itself in one pass, so null and repeated ids need no care.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels, sample_rows))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scanner = ToxicityScanner(model)
        for batch in batches:
            harmless = []
            for text in batch.column("text"):
                n, _, segments, _ = scanner(text.as_py())
                harmless.append(model.chance(model.surprise(max((s for _, _, s in segments), default=0.0), n)) < threshold)
            yield batch.filter(pa.array(harmless, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
