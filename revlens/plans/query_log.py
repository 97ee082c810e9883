"""Query-log jobs: normalisation, the six signals, scoring, summary, verified-query paths and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import history as H
from revlens.sources.tables import Tables

SCORED_AT = "2025-01-01T00:00:00+00:00"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).query_history


def warehouse_load_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return H.warehouse_load_by_hour(_log(spark, folder))
