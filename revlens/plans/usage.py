"""Product-usage jobs: the usage fact and the adoption dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import change_points as C
from revlens.operators import dashboards as D
from revlens.operators import history as H
from revlens.operators import marts as M
from revlens.operators import metrics as A
from revlens.operators import staging as S
from revlens.operators import user_days as U
from revlens.session import let_workers_import, run_dir
from revlens.sources.stored import PartitionedTable
from revlens.sources.tables import Tables


def stg_usage(spark: SparkSession, folder: str) -> DataFrame:
    return S.stg_usage(Tables(spark, folder).platform_usage)


def fct_platform_usage(spark: SparkSession, folder: str) -> DataFrame:
    return M.fct_platform_usage(Tables(spark, folder).platform_usage)


def runs_by_workspace(spark: SparkSession, folder: str) -> DataFrame:
    return A.runs_by_workspace(fct_platform_usage(spark, folder), dt.date(2024, 10, 1))


def connections_by_workspace(spark: SparkSession, folder: str) -> DataFrame:
    return D.connections_by_workspace(fct_platform_usage(spark, folder))


def run_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.run_volume_trend(fct_platform_usage(spark, folder))


def workspace_adoption(spark: SparkSession, folder: str) -> DataFrame:
    return D.workspace_adoption(fct_platform_usage(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    return D.active_users(Tables(spark, folder).user_activity)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return D.approx_active_users(Tables(spark, folder).user_activity)


def top_connectors(spark: SparkSession, folder: str) -> DataFrame:
    return D.top_connectors(Tables(spark, folder).user_activity, 10)


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return H.user_retention_cohorts(Tables(spark, folder).user_activity)


def active_users_by_account(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Monthly active users of every account over all its workspaces.

    The daily users are added to the stored table under ``root`` (a new one if omitted), and the counts come from it.
    """
    t = Tables(spark, folder)
    table = PartitionedTable(spark, f"{root or run_dir(spark, 'user_days')}/user_days", "month")
    days = U.store_user_days(t.user_activity, table)
    return U.active_users_by_account(days, U.workspace_accounts(M.fct_platform_usage(t.platform_usage)))


def usage_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the recipe runs of a workspace moved to a lasting new level."""
    let_workers_import(spark)
    return C.usage_change_points(fct_platform_usage(spark, folder))
