"""Matching questions to catalog columns by related words.

Descriptions are weighted term vectors. Words that occur in the same descriptions
are related, and the leading directions of those vectors capture that: projected
onto them, a question comes close to columns that share no word with it.

Spark sums the products of every pair of terms over all descriptions. Only these
sums reach the driver, which finds the directions as eigenvectors; their number is
bounded by the vocabulary of the catalog and does not grow with the questions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.versions import one_row_per_key
from revlens.operators.semantic import tokens
from revlens.session import reliable_checkpoint

#: Vectors shorter than this share of their length before projection count as zero.
_NOTHING = 1e-9


def _weighted(texts: DataFrame, keys: list[str], text: str, idf: DataFrame) -> DataFrame:
    """Count times inverse document frequency of every known term, divided by the length of the text's vector."""
    counts = texts.select(*keys, F.explode(tokens(F.col(text))).alias("term")).groupBy(*keys, "term").count()
    return counts.join(idf, "term").select(*keys, "term", (F.col("count") * F.col("idf")).alias("w"))


def term_directions(weighted: DataFrame, keys: list[str], rank: int) -> tuple[DataFrame, int]:
    """The place of every term on the ``rank`` leading directions (fewer if the vectors span fewer), and their number."""
    other = weighted.select(*keys, F.col("term").alias("other"), F.col("w").alias("v"))
    sums = weighted.join(other, keys).groupBy("term", "other").agg(F.sum(F.col("w") * F.col("v")).alias("s")).toPandas()
    names = sorted(set(sums["term"]))
    place = {name: i for i, name in enumerate(names)}
    products = np.zeros((len(names), len(names)))
    products[sums["term"].map(place).to_numpy(int), sums["other"].map(place).to_numpy(int)] = sums["s"].to_numpy(float)
    values, vectors = np.linalg.eigh(products) if names else (np.zeros(0), np.zeros((0, 0)))
    kept = int(min(rank, (values > 1e-12 * values.max(initial=0.0)).sum()))
    rows = [(name, row) for name, row in zip(names, vectors[:, len(names) - kept:].tolist())]
    return weighted.sparkSession.createDataFrame(rows, "term string, axes array<double>"), kept


def _projected(weighted: DataFrame, keys: list[str], axes: DataFrame, kept: int) -> DataFrame:
    """Every vector on the directions, scaled to length 1; vectors with nothing left are null."""
    sums = [F.sum(F.col("w") * F.col("axes")[i]).alias(f"x{i}") for i in range(kept)]
    placed = weighted.join(axes, "term").groupBy(*keys).agg(F.sum(F.col("w") ** 2).alias("whole"), *sums)
    squares = sum((F.col(f"x{i}") ** 2 for i in range(kept)), F.lit(0.0))
    found = placed.withColumn("_n", F.sqrt(squares)).withColumn("_some", F.col("_n") > _NOTHING * F.sqrt("whole"))
    unit = F.array(*[F.col(f"x{i}") / F.col("_n") for i in range(kept)]).cast("array<double>")
    return found.select(*keys, F.when(F.col("_some"), unit).alias("vector"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def match_columns_by_meaning(questions: DataFrame, catalog: DataFrame, top_k: int = 10, rank: int = 20) -> DataFrame:
    """The ``top_k`` columns of its model nearest in meaning to each question, ties in catalog order.

    ``catalog`` is ``extract_columns`` output. A question or description without
    known words scores 0; opposite meanings score below 0.
    """
    column = ["model_id", "position"]
    found = catalog.select(*column, F.explode(F.array_distinct(tokens(F.col("description")))).alias("term"))
    frequency = found.groupBy("term").agg(F.count("*").alias("df"))
    idf = reliable_checkpoint(frequency.select(
        "term", (F.log((F.lit(1.0) + catalog.count()) / (F.col("df") + 1)) + 1).alias("idf")))
    described = _weighted(catalog, column, "description", idf)
    lengths = described.groupBy(*column).agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    described = reliable_checkpoint(described.join(lengths, column).select(*column, "term", (F.col("w") / F.col("length")).alias("w")))
    axes, kept = term_directions(described, column, rank)
    columns = (catalog.select(*column, "name").join(_projected(described, column, axes, kept), column, "left")
               .groupBy("model_id").agg(F.collect_list(F.struct("position", "name", "vector")).alias("columns")))
    asked = one_row_per_key(questions.select("question_id", "model_id", "question"), ["question_id"])
    places = _projected(_weighted(asked, ["question_id"], "question", idf), ["question_id"], axes, kept)
    # Adding 0 turns a rounded -0 into 0, which would rank below it.
    scored = F.transform("columns", lambda c: F.struct(
        (-F.bround(F.coalesce(_dot(F.col("vector"), c["vector"]), F.lit(0.0)), 4) + F.lit(0.0)).alias("s"),
        c["position"].alias("position"), c["name"].alias("name")))
    return (asked.select("question_id", "model_id").join(places, "question_id", "left").join(columns, "model_id")
            .select("question_id", "model_id", F.posexplode(F.slice(F.array_sort(scored), 1, top_k)).alias("i", "c"))
            .select("question_id", "model_id", (F.col("i") + 1).cast("int").alias("rank"), F.col("c.position").alias("position"),
                    F.col("c.name").alias("name"), (F.lit(0.0) - F.col("c.s")).alias("match_score")))
