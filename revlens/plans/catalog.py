"""Semantic-catalog jobs: flatten the models, tokenize questions, score and rank columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import meaning as MM
from revlens.operators import semantic as SM
from revlens.sources.tables import Tables


def extract_columns(spark: SparkSession, folder: str) -> DataFrame:
    return SM.extract_columns(Tables(spark, folder).semantic_models)


def tokenize_questions(spark: SparkSession, folder: str) -> DataFrame:
    return SM.tokenize_questions(Tables(spark, folder).questions)


def score_relevance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    catalog = SM.extract_columns(t.semantic_models)
    scores = SM.score_relevance(t.questions, catalog)
    names = catalog.select("model_id", "position", "name")
    return scores.join(names, ["model_id", "position"]).select("question_id", "model_id", "position", "name",
                                                               "match_score")


def match_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return SM.match_columns(t.questions, SM.extract_columns(t.semantic_models), 10)


def match_columns_by_meaning(spark: SparkSession, folder: str) -> DataFrame:
    """The ten columns nearest in meaning to each question, with or without a shared word."""
    t = Tables(spark, folder)
    return MM.match_columns_by_meaning(t.questions, SM.extract_columns(t.semantic_models))
