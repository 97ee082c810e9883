"""Document quality rules whose cutoffs carry a guarantee on false rejection.

Every document gets a few statistics (symbol share, repeated words, ...). A
document fails a rule when its value exceeds the rule's cutoff. Labelled
documents choose the cutoffs by testing, per stratum (language) and rule, the
hypothesis that the cutoff rejects more than ``risk`` of the good documents:

* the exact binomial tail of the rejected good documents is the p-value;
* candidate cutoffs are fixed in advance and tested from lenient to strict,
  stopping at the first that can't be confirmed, which needs no correction;
* the error level is divided by the number of rules and strata (Bonferroni), and
  the risk by the number of rules, so all cutoffs hold together;
* a stratum with too few good documents for that tests one cutoff for all rules
  at once, at the full risk. Only the number of good documents decides which way
  a stratum goes, so the guarantee is the same.

With four strata and the usual risk and error, separate cutoffs take 1,495 good
documents of a stratum and a common one takes 217. A stratum with fewer rejects
nothing by these rules. Only counts per stratum and candidate reach the driver, over all
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored, work_folder

_STATISTICS = {"doc_id": pa.int64(), "stratum": pa.string(), "n_words": pa.int64(), "word_chars": pa.int64(),
               "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(),
               "n_lines": pa.int64(), "n_upper": pa.int64(), "n_distinct_words": pa.int64()}
_STATISTICS_SCHEMA = ", ".join(f"{k} {'string' if t == pa.string() else 'long'}" for k, t in _STATISTICS.items())

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_UPPER = re.compile("[A-ZÀ-ÖØ-Þ]")

#: What each rule measures, per document with words; high values are bad.
RULES = {
    "symbols": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_upper / greatest(word_chars, 1)",
    "long_words": "word_chars / n_words / 100",
}
#: Fails where any of the rules does, all with the same cutoff.
ANY_RULE = "any_rule"
#: Candidate cutoffs of every rule, from lenient to strict.
CUTOFFS = tuple(round(1.0 - 0.02 * k, 2) for k in range(49))


def repeated_window_words(words: list, width: int = 3) -> int:
    """Words covered by windows of ``width`` words that occur at least twice, first occurrences included."""
    windows = list(zip(*(words[k:] for k in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    often, covered, until = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if often[window] > 1:
            covered += at + width - max(at, until)
            until = at + width
    return covered


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts of one whole text, in the order of the statistics columns; null counts as empty."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words), len(lines), len(_UPPER.findall(text)),
            len(set(words)))


def document_statistics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row of statistics per document of ``docs`` (doc_id, text and the ``stratum`` column)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = zip(*(text_statistics(text.as_py()) for text in batch.column(2)))
                columns = [batch.column(0), batch.column(1), *counts]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _STATISTICS.values())],
                    names=list(_STATISTICS))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                       "text").mapInArrow(measure, _STATISTICS_SCHEMA)


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(at most ``k`` successes in ``n`` trials of chance ``p``), exactly, summed from its largest term down."""
    if k >= n:
        return 1.0
    if k > n * p:  # the upper tail is the short one
        return 1.0 - binomial_tail(n - k - 1, n, 1 - p)
    log_term = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    term = total = 1.0
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < 1e-17 * total:
            break
    return math.exp(log_term) * total


def controlled_cutoffs(rejected: dict[tuple[str, str], list[int]], good: dict[str, int], risk: float,
                       error: float, cutoffs: tuple[float, ...] = CUTOFFS) -> dict[tuple[str, str], float]:
    """The strictest confirmed cutoff per (stratum, rule).

    ``rejected`` counts, for each candidate cutoff, the good documents above it; ``good`` all good ones.
    """
    rules = len({rule for _, rule in rejected})
    found = {}
    for (stratum, rule), counts in rejected.items():
        for cutoff, k in zip(cutoffs, counts):
            if binomial_tail(k, good[stratum], risk / rules) > error / len(rejected):
                break
            found[stratum, rule] = cutoff
    return found


def stratum_cutoffs(rejected: dict[str, dict[str, list[int]]], good: dict[str, int], risk: float,
                    error: float) -> dict[tuple[str, str], float]:
    """The strictest confirmed cutoff per (stratum, rule): of each rule, or in small strata one for any rule.

    ``rejected`` has, per stratum, the counts of each rule and of ``ANY_RULE``.
    """
    found, share = {}, error / max(len(rejected), 1)
    for stratum, counts in rejected.items():
        large = binomial_tail(0, good[stratum], risk / len(RULES)) <= share / len(RULES)
        tested = {(stratum, rule): counts[rule] for rule in (RULES if large else [ANY_RULE])}
        found |= controlled_cutoffs(tested, good, risk, share)
    return found


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02,
                        error: float = 0.05, folds: int = 5) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, ``stratum``) by fixed base rules and controlled cutoffs.

    ``labels`` (doc_id, quality: 1 is good) calibrates the cutoffs, without the
    documents whose crc32(doc_id) is divisible by ``folds``, which stay for
    evaluation. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than 50 words, or over half of them in
    repeated windows) and kept. Null texts count as empty and fail the base
    rules; a null stratum is one of its own; repeated rows are judged each; other
    columns are ignored. Without labels only the base rules reject.
    """
    statistics = stored(document_statistics(docs, stratum), work_folder(docs.sparkSession, "statistics"))
    measured = statistics.withColumn("base_failed", (F.col("n_words") < 50)
                                     | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    value = {rule: F.expr(f"if(n_words = 0, 0D, cast({formula} as double))") for rule, formula in RULES.items()}
    value[ANY_RULE] = F.greatest(*value.values())
    good = labels.filter((F.col("quality") == 1) & (F.crc32(F.col("doc_id").cast("string")) % folds != 0)
                         ).select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    counts = (measured.filter(~F.col("base_failed")).join(good, "doc_id").groupBy("stratum")
              .agg(F.count("*").alias("good"),
                   *[F.array(*[F.count_if(v > c) for c in CUTOFFS]).alias(rule) for rule, v in value.items()])
              .collect())  # one row a stratum
    cutoffs = stratum_cutoffs({r["stratum"]: {rule: r[rule] for rule in value} for r in counts},
                              {r["stratum"]: r["good"] for r in counts}, risk, error)
    fails = F.lit(False)
    for (name, rule), cutoff in cutoffs.items():
        fails = fails | ((F.col("stratum") == name) & (value[rule] > cutoff))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", (~F.col("base_failed") & ~fails).alias("kept"))
