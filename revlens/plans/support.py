"""Support jobs: staged tickets and the support dashboards over current ticket versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import dashboards as D
from revlens.operators import staging as S
from revlens.sources.tables import Tables


def stg_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return S.stg_tickets(Tables(spark, folder).support_tickets)


def current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return D.current_tickets(Tables(spark, folder).support_tickets)


def ticket_volume(spark: SparkSession, folder: str) -> DataFrame:
    return D.ticket_volume(current_tickets(spark, folder))


def first_response_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.first_response_percentiles(current_tickets(spark, folder))


def approx_first_response_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_first_response_percentiles(current_tickets(spark, folder))


def csat_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.csat_trend(current_tickets(spark, folder))


def escalation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return D.escalation_rate(current_tickets(spark, folder))
