"""End-to-end jobs that chain several steps: the revenue build, the daily dashboard
refresh, the query-log scoring run and the account health summary.

Facts that several metrics read are written once to the shared folder and read
back, which cuts their lineage: every metric then starts from stored parquet,
and a lost executor only recomputes from those files, not from the raw sources.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import dashboards as D
from revlens.operators import marts as M
from revlens.operators import metrics as A
from revlens.operators import quality as Qa
from revlens.operators import query_log as Q
from revlens.operators import staging as S
from revlens.operators.incremental import refresh_revenue_facts
from revlens.operators.ingest import usage_daily_tables
from revlens.plans.revenue import AS_OF, SPINE_START
from revlens.session import run_dir
from revlens.sources.export import export_json_lines, read_json_lines
from revlens.sources.stored import StoredTable
from revlens.sources.tables import Tables

log = logging.getLogger(__name__)


def _store(spark: SparkSession, root: str, name: str, df: DataFrame, partition_by=None) -> DataFrame:
    return StoredTable(spark, f"{root}/{name}").replace(df, partition_by)


def build_revenue_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage the sources, build the dimension and the three facts, store them, then run the rules.

    Incremental refreshes continue on the stored facts. Returns the quality report over the stored tables.
    """
    t = Tables(spark, folder)
    root = root or run_dir(spark, "revenue_marts")
    _store(spark, root, "dim_accounts", M.dim_accounts(t.accounts))
    facts = refresh_revenue_facts(t.opportunities, t.accounts, t.leads, t.contracts, t.platform_usage, root, AS_OF,
                                  full_refresh=True)
    arr, usage = facts["fct_arr"], facts["fct_platform_usage"]
    tables = {
        "raw_accounts": t.accounts, "raw_leads": t.leads, "raw_opportunities": t.opportunities,
        "raw_contracts": t.contracts, "raw_usage": t.platform_usage, "raw_tickets": t.support_tickets,
        "stg_accounts": S.stg_accounts(t.accounts), "stg_leads": S.stg_leads(t.leads),
        "stg_opportunities": S.stg_opportunities(t.opportunities),
    }
    return Qa.quality_report(tables, arr, S.stg_leads(t.leads), usage)


def daily_dashboard_refresh(spark: SparkSession, folder: str, root: str | None = None,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild the wide table and facts, then recompute and store every dashboard metric.

    Returns one row per stored metric table with its row count.
    """
    t = Tables(spark, folder)
    root = root or run_dir(spark, "dashboards")
    loaded = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    parts = M.WideParts(t.accounts, t.leads, t.opportunities, t.contracts)
    _store(spark, root, "account_wide", parts.wide(loaded))
    opp = _store(spark, root, "fct_opportunities", M.fct_opportunities(t.opportunities, t.accounts, t.leads, loaded))
    arr = _store(spark, root, "fct_arr", M.fct_arr(t.contracts, t.accounts, as_of, SPINE_START, loaded)
                 .hint("rebalance", F.col("arr_month")), partition_by=["arr_month"])
    usage = _store(spark, root, "fct_platform_usage", M.fct_platform_usage(t.platform_usage))
    tickets = _store(spark, root, "current_tickets", D.current_tickets(t.support_tickets))
    dim = M.dim_accounts(t.accounts).select(F.col("account_id").alias("e_id"), "employee_count")
    sized = arr.join(dim, arr.account_id == dim.e_id, "left")
    recipes, connections = usage_daily_tables(usage)
    metrics = {
        "net_new_arr_vs_plan": D.net_new_arr_vs_plan(spark, arr, as_of, SPINE_START),
        "arr_by_segment": D.arr_by_segment(sized),
        "arr_retention": D.arr_retention(arr, dt.date(SPINE_START.year + 1, SPINE_START.month, 1),
                                         dt.date(as_of.year, as_of.month, 1)),
        "bookings_waterfall": D.bookings_waterfall(opp),
        "lead_to_close_funnel": D.lead_to_close_funnel(t.leads, t.opportunities),
        "quota_coverage_by_quarter": D.quota_coverage_by_quarter(opp),
        "avg_days_in_stage": D.avg_days_in_stage(t.stage_history, as_of),
        "at_risk_opportunities": D.at_risk_opportunities(opp, as_of),
        "open_deals_by_stage": A.open_deals_by_stage(parts),
        "conversion_funnel": A.conversion_funnel(parts),
        "active_users": D.active_users(t.user_activity),
        "connections_by_workspace": D.connections_by_workspace(usage),
        "run_volume_trend": D.run_volume_trend(usage),
        "top_connectors": D.top_connectors(t.user_activity),
        "ticket_volume": D.ticket_volume(tickets),
        "first_response_percentiles": D.first_response_percentiles(tickets),
        "csat_trend": D.csat_trend(tickets),
        "escalation_rate": D.escalation_rate(tickets),
        "usage_recipes_daily": recipes,
        "usage_connections_daily": connections,
    }
    counts = store_concurrently(spark, root, metrics)
    return spark.createDataFrame(sorted(counts.items()), "metric string, rows bigint")


def store_concurrently(spark: SparkSession, root: str, frames: dict[str, DataFrame], workers: int = 4) -> dict:
    """Store independent frames as concurrent Spark jobs; returns each stored table's row count.

    The metrics read only stored facts, so their jobs do not depend on one
    another; submitting them from a few threads lets the cluster overlap them
    instead of idling between small jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def store(item):
        name, df = item
        return name, _store(spark, root, name, df).count()

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return dict(pool.map(store, frames.items()))


def score_query_log(spark: SparkSession, folder: str, root: str | None = None, threshold: int = Q.THRESHOLD) -> DataFrame:
    """Score the whole log, export the records as JSON Lines, log the totals, return the records."""
    root = root or run_dir(spark, "query_scores")
    scored = Q.score_queries(Tables(spark, folder).query_history, threshold)
    export_json_lines(scored, f"{root}/scores_jsonl")
    records = read_json_lines(spark, f"{root}/scores_jsonl", scored.schema)
    totals = records.agg(F.count("*").alias("n"), F.count_if("vqr_eligible").alias("eligible")).first()
    log.warning("scored %d queries, %d eligible at threshold %d", totals["n"], totals["eligible"], threshold)
    return records


def export_scores_json(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write score records as JSON Lines and read them back with their schema."""
    root = root or run_dir(spark, "scores_json")
    scored = Q.score_queries(Tables(spark, folder).query_history)
    export_json_lines(scored, f"{root}/scores_jsonl")
    return read_json_lines(spark, f"{root}/scores_jsonl", scored.schema)


HEALTH_AS_OF = dt.date(2025, 3, 31)
OPEN_TICKET_STATUSES = ("Open", "In Progress", "Pending")


def account_health_summary(spark: SparkSession, folder: str, as_of: dt.date = HEALTH_AS_OF,
                           usage_from: dt.date = dt.date(2024, 10, 3),
                           usage_to: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """One row per live account: current ARR, open pipeline, workspaces, recent runs, open tickets.

    Each measure is an aggregate keyed by account (map-side combined, so a hot
    account is pre-reduced before the shuffle) and left-joined to the dimension.
    """
    t = Tables(spark, folder)
    dim = M.dim_accounts(t.accounts).select("account_id", "account_name")
    month = dt.date(as_of.year, as_of.month, 1)
    arr = (M.fct_arr(t.contracts, t.accounts, as_of).where(F.col("arr_month") == F.lit(month))
           .groupBy(F.col("account_id").alias("a_id")).agg((F.sum("arr_usd") * 12).alias("arr")))
    pipe = (M.fct_opportunities(t.opportunities, t.accounts, t.leads).where(F.col("opportunity_status") == "Open")
            .groupBy(F.col("account_id").alias("p_id")).agg(F.sum("arr_usd").alias("pipe")))
    usage = M.fct_platform_usage(t.platform_usage)
    ws = (usage.where(F.col("account_id").isNotNull()).groupBy("account_id", "workspace_id")
          .agg(F.sum(F.when(F.col("snapshot_date").between(F.lit(usage_from), F.lit(usage_to)),
                            F.col("recipe_runs"))).alias("runs"))
          .groupBy(F.col("account_id").alias("u_id"))
          .agg(F.count("*").alias("ws"), F.sum("runs").alias("runs")))
    tickets = (D.current_tickets(t.support_tickets).where(F.col("status").isin(*OPEN_TICKET_STATUSES))
               .groupBy(F.col("account_id").alias("t_id")).agg(F.count("*").alias("tk")))
    out = (dim.join(arr, dim.account_id == arr.a_id, "left").join(pipe, dim.account_id == pipe.p_id, "left")
           .join(ws, dim.account_id == ws.u_id, "left").join(tickets, dim.account_id == tickets.t_id, "left"))
    return out.select(
        "account_id", "account_name",
        F.coalesce(F.col("arr"), F.lit(0)).cast("decimal(28,6)").alias("current_arr"),
        F.coalesce(F.col("pipe"), F.lit(0)).cast("decimal(28,2)").alias("open_pipeline"),
        F.coalesce(F.col("ws"), F.lit(0)).cast("long").alias("workspaces"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs_90d"),
        F.coalesce(F.col("tk"), F.lit(0)).cast("long").alias("open_tickets"))


