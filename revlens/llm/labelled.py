"""Labelled documents for fitting and holding out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in this many is held out from every fit.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation: its id, as text, has a CRC-32 divisible by the folds."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, *more: Column) -> DataFrame:
    """Texts (doc_id, text, any ``more`` columns, label 0 or 1) of at most ``rows`` labelled documents that are not held out.

    A hash of the id picks them, so the choice does not depend on the order of
    the tables. Null ids and null labels are left out; an id labelled twice
    counts once, with its larger label.
    """
    chosen = (labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more)
    return texts.join(F.broadcast(chosen), "doc_id")  # at most ``rows`` ids and labels
