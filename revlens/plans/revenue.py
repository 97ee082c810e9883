"""Revenue jobs: staging views, the account dimension, opportunity and recurring-revenue
facts, the wide account table and the metrics read from it.

The CRM extract was taken on 2025-03-31, which is the default as-of date; the
revenue spine starts in January 2020.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.money import cents_to_dollars, dollars_to_cents
from revlens.operators import attribution as B
from revlens.operators import dashboards as D
from revlens.operators import history as H
from revlens.operators import incremental as I
from revlens.operators import marts as M
from revlens.operators import metrics as A
from revlens.operators import staging as S
from revlens.session import run_dir
from revlens.sources.materialize import materialize_model
from revlens.sources.stored import StoredTable
from revlens.sources.tables import Tables

AS_OF = dt.date(2025, 3, 31)
SPINE_START = M.SPINE_START


# ----------------------------------------------------------------------------- staging

def stg_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return S.stg_accounts(Tables(spark, folder).accounts)


def stg_leads(spark: SparkSession, folder: str) -> DataFrame:
    return S.stg_leads(Tables(spark, folder).leads)


def stg_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return S.stg_opportunities(Tables(spark, folder).opportunities)


def stg_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return S.stg_contracts(Tables(spark, folder).contracts)


def drop_soft_deleted(spark: SparkSession, folder: str) -> DataFrame:
    return M.drop_soft_deleted(Tables(spark, folder).opportunities)


# ----------------------------------------------------------------------------- marts

def dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return M.dim_accounts(Tables(spark, folder).accounts)


def lead_conversion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.lead_conversion(t.accounts, t.leads)


def fct_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.fct_opportunities(t.opportunities, t.accounts, t.leads)


def contract_months(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return M.contract_months(Tables(spark, folder).contracts, as_of)


def fct_arr(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return M.fct_arr(t.contracts, t.accounts, as_of)


def contract_value_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Contract values converted to whole cents and back with the two money helpers."""
    cents = dollars_to_cents(F.col("total_contract_value"))
    return Tables(spark, folder).contracts.select(
        "contract_id", cents.alias("value_cents"), cents_to_dollars(cents).alias("value_dollars"))


def wide_parts(spark: SparkSession, folder: str) -> M.WideParts:
    t = Tables(spark, folder)
    return M.WideParts(t.accounts, t.leads, t.opportunities, t.contracts)


def account_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table as a lazy frame (not stored)."""
    return wide_parts(spark, folder).wide()


def build_account_wide_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild and replace the stored wide table; every row carries one refresh time.

    The refresh time is fixed on the Spark driver before the write, so all tasks (and
    any retried task) stamp the same value. The rows are also available as the view ``account_wide``.
    """
    wide = wide_parts(spark, folder).wide().drop("last_refreshed_at")
    return materialize_model(wide, "account_wide", "table", target or f"{run_dir(spark, 'account_wide')}/account_wide",
                             load_time_column="last_refreshed_at")


# ----------------------------------------------------------------------------- wide-table metrics

def won_opportunities_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return A.won_opportunities_by_account(wide_parts(spark, folder))


def converted_lead_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.converted_lead_rows(wide_parts(spark, folder), dt.date(2024, 10, 1), dt.date(2025, 1, 1))


def large_active_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return A.large_active_contracts(wide_parts(spark, folder), 100000)


def distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_accounts(wide_parts(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return A.conversion_funnel(wide_parts(spark, folder))


def fanout_safe_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.fanout_safe_totals(wide_parts(spark, folder))


def accounts_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return A.accounts_by_industry(wide_parts(spark, folder))


def monthly_won_arr(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_won_arr(wide_parts(spark, folder), dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def top_accounts_by_tcv(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_accounts_by_tcv(wide_parts(spark, folder), 10)


def open_deals_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return A.open_deals_by_stage(wide_parts(spark, folder))


# ----------------------------------------------------------------------------- dashboards

def net_new_arr_vs_plan(spark: SparkSession, folder: str) -> DataFrame:
    return D.net_new_arr_vs_plan(spark, fct_arr(spark, folder), AS_OF, SPINE_START)


def arr_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.arr_by_segment(arr_with_size(t.contracts, t.accounts, AS_OF))


def arr_with_size(contracts: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """The ARR fact carrying each account's employee count, joined once per contract."""
    dim = M.dim_accounts(accounts).select(F.col("account_id").alias("e_account_id"), "employee_count")
    cur = M.current_contracts(contracts)
    sized = cur.join(dim, cur.account_id == dim.e_account_id, "left")
    return M.expand_contract_months(sized, as_of, SPINE_START, extra=["employee_count"]).withColumnRenamed(
        "monthly_arr", "arr_usd")


def arr_retention(spark: SparkSession, folder: str) -> DataFrame:
    return D.arr_retention(fct_arr(spark, folder), dt.date(2021, 1, 1), dt.date(2025, 3, 1))


def arr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly new, expansion, contraction and churned ARR over the revenue spine."""
    return D.arr_movements(fct_arr(spark, folder), SPINE_START, dt.date(AS_OF.year, AS_OF.month, 1))


def renewal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Contract value that ends in each month and the share renewed."""
    return D.renewal_forecast(Tables(spark, folder).contracts)


def bookings_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return D.bookings_waterfall(fct_opportunities(spark, folder))


def lead_to_close_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.lead_to_close_funnel(t.leads, t.opportunities)


def quota_coverage_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return D.quota_coverage_by_quarter(fct_opportunities(spark, folder))


def pipeline_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return D.pipeline_velocity(fct_opportunities(spark, folder))


def avg_days_in_stage(spark: SparkSession, folder: str) -> DataFrame:
    return D.avg_days_in_stage(Tables(spark, folder).stage_history, AS_OF)


def at_risk_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    return D.at_risk_opportunities(fct_opportunities(spark, folder), AS_OF, 14)


def pipeline_history(spark: SparkSession, folder: str) -> DataFrame:
    """Open pipeline by stage at each month end through the extract date."""
    t = Tables(spark, folder)
    return H.pipeline_history(M.deal_states(t.opportunities), t.stage_history, AS_OF)


def weighted_pipeline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected bookings per close quarter from the win rates of the stages."""
    t = Tables(spark, folder)
    return H.weighted_pipeline_forecast(M.deal_states(t.opportunities), t.stage_history)


def facts_with_account_state(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """Every deal and contract month with what its account was at the time.

    The account history is brought up to date in the stored table ``history`` first (a new one if omitted).
    """
    t = Tables(spark, folder)
    path = history or f"{run_dir(spark, 'account_state')}/account_history"
    periods = I.refresh_account_history(t.accounts, StoredTable(spark, path))
    deals = fct_opportunities(spark, folder).select(
        F.lit("fct_opportunities").alias("fact"), F.col("opportunity_id").alias("record_id"),
        F.col("opportunity_created_at").alias("fact_date"), "account_id", F.col("arr_usd").cast("decimal(28,6)").alias("amount"))
    months = fct_arr(spark, folder).select(
        F.lit("fct_arr").alias("fact"), F.col("contract_id").alias("record_id"), F.col("arr_month").alias("fact_date"),
        "account_id", F.col("arr_usd").cast("decimal(28,6)").alias("amount"))
    return H.with_account_state(deals.unionByName(months), periods,
                                ("version", "account_name", "account_type", "industry", "is_deleted"))


def stage_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long deals stay in each stage, those still in it included."""
    return H.stage_survival(Tables(spark, folder).stage_history, AS_OF)


def lead_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The won amount shared among all lead sources that led to deals."""
    return B.lead_source_attribution(fct_opportunities(spark, folder), Tables(spark, folder).leads)
