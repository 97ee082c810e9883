"""Matches by meaning equal a dense decomposition of the whole catalog."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from revlens.operators.meaning import match_columns_by_meaning
from revlens.operators.semantic import extract_columns
from revlens.sources.tables import read_table


def dense_scores(catalog, questions, rank=20):
    """Score of every (question, column of its model) by numpy's singular value decomposition."""
    def count(text):
        return Counter(t for t in re.findall(r"\w+", (text or "").lower()) if len(t) >= 2)

    texts = [count(c["description"]) for c in catalog]
    frequency = Counter(t for text in texts for t in text)
    place = {t: i for i, t in enumerate(frequency)}
    idf = {t: math.log((1 + len(texts)) / (1 + n)) + 1 for t, n in frequency.items()}

    def vector(text):
        v = np.zeros(len(place))
        for t, n in text.items():
            if t in place:
                v[place[t]] = n * idf[t]
        return v / (np.linalg.norm(v) or 1)

    matrix = np.array([vector(t) for t in texts])
    _, values, axes = np.linalg.svd(matrix, full_matrices=False)
    axes = axes[:min(rank, int((values > 1e-6).sum()))]

    def unit(v):
        n = np.linalg.norm(v)
        return v / n if n > 1e-9 else v * 0

    columns = [unit(axes @ v) for v in matrix]
    return {(q["question_id"], c["position"]): float(unit(axes @ vector(count(q["question"]))) @ v)
            for q in questions for c, v in zip(catalog, columns) if c["model_id"] == q["model_id"]}


@pytest.mark.parametrize("rank", [20, 3])
def test_equals_dense_decomposition(spark, odd, rank):
    catalog = extract_columns(read_table(spark, odd, "semantic_models"))
    questions = read_table(spark, odd, "questions")
    want = dense_scores(catalog.collect(), questions.distinct().collect(), rank)
    got = match_columns_by_meaning(questions, catalog, rank=rank).collect()
    assert len({(r["question_id"], r["rank"]) for r in got}) == len(got) > 0
    best = {}
    for (question, _), score in want.items():
        best.setdefault(question, []).append(score)
    assert {r["question_id"] for r in got} == set(best)
    for r in got:
        assert r["match_score"] == pytest.approx(want[r["question_id"], r["position"]], abs=6e-5)
        assert r["match_score"] == pytest.approx(sorted(best[r["question_id"]], reverse=True)[r["rank"] - 1], abs=6e-5)


def test_finds_related_words_and_ranks_ties_by_position(spark):
    """Made-up catalog: "income" never meets "revenue" in one text, but both meet "money"."""
    described = ["revenue money", "income money", "weather rain", "", None]
    models = spark.createDataFrame(
        [("m", [(f"C{i}", d, "TEXT", None) for i, d in enumerate(described)])],
        "model_id string, columns array<struct<name:string,description:string,data_type:string,verified_sql:string>>")
    questions = spark.createDataFrame([("q", "m", "Income?"), ("q", "m", "Income?"), ("none", "m", None), ("lost", "x", "rain")],
                                      "question_id string, model_id string, question string")
    got = match_columns_by_meaning(questions, extract_columns(models), rank=2).orderBy("question_id", "rank").collect()
    assert [(r["name"], r["match_score"]) for r in got if r["question_id"] == "q"][:2] == [("C0", 1.0), ("C1", 1.0)]
    assert [(r["name"], r["match_score"]) for r in got if r["question_id"] == "none"] == [(f"C{i}", 0.0) for i in range(5)]
    empty = match_columns_by_meaning(questions, extract_columns(models.limit(0)))
    assert empty.count() == 0
