"""Column relevance equals a dense TF-IDF computation per question; ranking keeps catalog order on ties."""

import collections
import math
import re

import duckdb

from revlens.operators import semantic as SM
from revlens.sources.tables import read_table


def dense_scores(question, descriptions):
    def tok(s):
        return [t for t in re.findall(r"[^\W]+", (s or "").lower()) if len(t) >= 2]

    def terms(ts):
        return ts + [a + " " + b for a, b in zip(ts, ts[1:])]

    docs = [tok(question)] + [tok(d) for d in descriptions]
    df = collections.Counter(t for d in docs for t in set(terms(d)))
    idf = {t: math.log((1 + len(docs)) / (1 + n)) + 1 for t, n in df.items()}

    def vec(ts):
        v = {k: n * idf[k] for k, n in collections.Counter(terms(ts)).items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {k: x / norm for k, x in v.items()} if norm else {}

    q = vec(docs[0])
    return [round(sum(x * vec(d).get(k, 0.0) for k, x in q.items()), 4) for d in docs[1:]]


CATALOG_SCHEMA = "model_id string, columns array<struct<name:string,description:string,data_type:string,verified_sql:string>>"


def made_up_catalog(spark):
    # Made-up models and questions for the test.
    models = [("m1", [("A", "total contract value", "NUMBER", None), ("B", "", "TEXT", None), ("C", None, "TEXT", None),
                      ("D", "contract contract status", "TEXT", "SELECT D"), ("A", "Total   CONTRACT value", "NUMBER", None)]),
              ("m2", [(f"X{i}", "runs per workspace", "NUMBER", None) for i in range(12)])]
    questions = [("q1", "m1", "contract value?"), ("q2", "m1", "nothing shared"), ("q3", "m2", "workspace runs"),
                 ("q4", "m9", "unknown model"), ("q5", None, "no model"), ("q6", "m1", None), ("q1", "m1", "contract value?")]
    return (spark.createDataFrame(models, CATALOG_SCHEMA),
            spark.createDataFrame(questions, "question_id string, model_id string, question string"))


def test_scores_match_dense_formula_on_made_up_catalog(spark):
    models, questions = made_up_catalog(spark)
    catalog = SM.extract_columns(models)
    got = {(r.question_id, r.position): r.match_score for r in SM.score_relevance(questions, catalog).collect()}
    descs = {"m1": ["total contract value", "", None, "contract contract status", "Total   CONTRACT value"],
             "m2": ["runs per workspace"] * 12}
    for qid, mid, text in [("q1", "m1", "contract value?"), ("q2", "m1", "nothing shared"), ("q3", "m2", "workspace runs"),
                           ("q6", "m1", None)]:
        for pos, s in enumerate(dense_scores(text, descs[mid])):
            assert abs(got[(qid, pos)] - s) < 1e-9, (qid, pos)
    assert {q for q, _ in got} == {"q1", "q2", "q3", "q6"}


def test_match_columns_ranks_ties_by_position_and_caps_at_k(spark):
    models, questions = made_up_catalog(spark)
    top = SM.match_columns(questions, SM.extract_columns(models), 10).collect()
    q3 = sorted((r for r in top if r.question_id == "q3"), key=lambda r: r["rank"])
    assert [r.position for r in q3] == list(range(10)) and {r.total_columns for r in q3} == {12}
    q1 = sorted((r for r in top if r.question_id == "q1"), key=lambda r: r["rank"])
    assert len(q1) == 5 and q1[0].position == 0 and q1[1].position == 4
    assert q1[0].query_tokens == ["contract", "value"]


def test_scores_match_dense_formula_on_the_catalog(spark, sf001, odd):
    for folder in (sf001, odd):
        models = read_table(spark, folder, "semantic_models")
        questions = read_table(spark, folder, "questions")
        got = {(r.question_id, r.position): r.match_score
               for r in SM.score_relevance(questions, SM.extract_columns(models)).collect()}
        cat = {m: [c["description"] if c else None for c in (cols or [])]
               for m, cols in duckdb.sql(f"SELECT model_id, columns FROM '{folder}/semantic_models.parquet'").fetchall()}
        qs = duckdb.sql(f"SELECT DISTINCT question_id, model_id, question FROM '{folder}/questions.parquet'").fetchall()
        expected = 0
        for qid, mid, text in qs:
            if mid in cat:
                for pos, s in enumerate(dense_scores(text, cat[mid])):
                    expected += 1
                    assert abs(got[(qid, pos)] - s) < 1e-9
        assert len(got) == expected
