"""Metrics over the wide account table.

The wide table multiplies each account's leads, deals and contracts together.
Each metric here is defined over its rows, but is computed from the narrow live
inputs (``WideParts``) wherever the answer is the same: distinct counts and
per-entity sums never need the fan-out, and a hot account with thousands of
deals would otherwise blow up into millions of rows inside one task. Metrics
that return wide rows themselves (``converted_lead_rows``,
``large_active_contracts``) repeat their rows by the counts of the other sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import month_start
from revlens.operators.marts import ARR_STATUSES, WideParts


#: Copies of a row that one task makes at a time.
COPIES_PER_PART = 100_000


def _repeated(rows: DataFrame, first: str, second: str, row_id: str) -> DataFrame:
    """Each row max(1, first) · max(1, second) times.

    Copies are made in parts, and the parts are dealt over all tasks before any copy
    exists, so the rows of one busy account are made by many tasks.
    """
    def at_least_one(n: str) -> Column:
        return F.greatest(F.coalesce(F.col(n), F.lit(0)), F.lit(1)).cast("long")

    size, tasks = F.lit(COPIES_PER_PART).cast("long"), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.withColumn("copies", at_least_one(first) * at_least_one(second))
    parts = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(copies - 1) div {COPIES_PER_PART}"))).alias("part"))
    copies = F.least(size, F.col("copies") - F.col("part") * size)
    return parts.repartition(tasks, row_id, "part").select("*", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))


def converted_lead_rows(parts: WideParts, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Wide rows of converted leads, optionally with conversion date in [start, end).

    A lead appears once per deal and contract of its account, so only their counts are joined.
    """
    leads = parts.account_leads()
    if start is not None:
        leads = leads.where(F.col("converted_date") >= F.lit(start))
    if end is not None:
        leads = leads.where(F.col("converted_date") < F.lit(end))
    counts = parts.row_counts()
    rows = (leads.select("leadid", "accountid", "account_name", "converted_date")
            .join(counts, F.col("accountid") == counts.n_account, "left"))
    return _repeated(rows, "n_deals", "n_contracts", "leadid").select("leadid", "accountid", "account_name", "converted_date")


def large_active_contracts(parts: WideParts, minimum: float = 100000) -> DataFrame:
    """Wide rows of exactly-``Activated`` contracts worth strictly more than ``minimum``.

    A contract appears once per lead and deal of its account, so only their counts are joined.
    """
    large = parts.account_contracts().where((F.col("contract_status") == "Activated")
                                            & (F.col("total_contract_value") > F.lit(minimum)))
    counts = parts.row_counts()
    columns = ["contractid", "contract_name", "contract_status", "total_contract_value"]
    rows = large.select("accountid", *columns).join(counts, F.col("accountid") == counts.n_account, "left")
    return _repeated(rows, "n_leads", "n_deals", "contractid").select(*columns)


def won_opportunities_by_account(parts: WideParts) -> DataFrame:
    """Inner join of live accounts to their live won deals (null won flag is not won)."""
    return (parts.account_opportunities()
            .where(F.col("is_won").eqNullSafe(F.lit(True)))
            .select("accountid", "account_name", F.col("opportunityid").alias("opportunity_id"),
                    "opportunity_name", "arr"))


def distinct_accounts(parts: WideParts) -> DataFrame:
    """Distinct accounts with a converted lead, and with any lead.

    Only converted leads reach the wide table, so both count live accounts
    that have at least one live converted lead.
    """
    with_lead = parts.accounts.join(parts.leads, parts.accounts.accountid == parts.leads.l_account_id,
                                    "left_semi")
    return with_lead.agg(F.count("*").alias("accounts_with_converted_lead"),
                         F.count("*").alias("accounts_with_lead"))


def _account_flags(parts: WideParts) -> DataFrame:
    """Per live account: has a lead row, has a lead row with a converted opportunity."""
    per_account = (parts.leads.groupBy("l_account_id")
                   .agg(F.max(F.col("convertedopportunityid").isNotNull()).alias("has_conv_opp")))
    return parts.accounts.join(per_account, parts.accounts.accountid == per_account.l_account_id, "left")


def conversion_funnel(parts: WideParts) -> DataFrame:
    """All accounts, accounts with a lead, accounts whose lead has a converted opportunity."""
    flags = _account_flags(parts)
    return flags.agg(
        F.count("*").alias("total_accounts"),
        F.count_if(F.col("l_account_id").isNotNull()).alias("accounts_with_leads"),
        F.count_if(F.col("has_conv_opp").eqNullSafe(F.lit(True))).alias("accounts_with_converted_opportunity"),
    )


def accounts_by_industry(parts: WideParts) -> DataFrame:
    """Distinct accounts per industry (null is a group), largest first."""
    return (parts.accounts.groupBy("industry").agg(F.count("*").alias("account_count"))
            .orderBy(F.col("account_count").desc(), F.col("industry").asc_nulls_last()))


def fanout_safe_totals(parts: WideParts, literal: bool = False,
                       groups: tuple[str, ...] = ("industry",)) -> DataFrame:
    """Per group of account columns: distinct accounts, distinct deals, and the deal amount total.

    The entity form counts each deal once (two deals of equal amount both count);
    ``literal=True`` sums distinct amount values instead, as a plain
    ``SUM(DISTINCT arr)`` over the wide table would. Null group values form groups.
    """
    groups = list(groups)
    per_group_accounts = parts.accounts.groupBy(*groups).agg(F.count("*").alias("accounts"))
    deals = parts.account_opportunities()
    total = F.sum_distinct("arr") if literal else F.sum("arr")
    per_group_deals = deals.groupBy(*[F.col(g).alias(f"d_{g}") for g in groups]).agg(
        F.count("*").alias("opportunities"), total.cast("decimal(28,2)").alias("total_arr"))
    cond = None
    for g in groups:
        c = per_group_accounts[g].eqNullSafe(per_group_deals[f"d_{g}"])
        cond = c if cond is None else cond & c
    joined = per_group_accounts.join(per_group_deals, cond, "left")
    return joined.select(*groups, "accounts", F.coalesce(F.col("opportunities"), F.lit(0)).alias("opportunities"),
                         "total_arr")


def monthly_won_arr(parts: WideParts, start: dt.date, end: dt.date) -> DataFrame:
    """Won amount per close month over [start, end] inclusive, each deal once."""
    won = (parts.account_opportunities()
           .where(F.col("is_won").eqNullSafe(F.lit(True)) & F.col("close_date").between(F.lit(start), F.lit(end))))
    return (won.groupBy(month_start(F.col("close_date")).alias("arr_month"))
            .agg(F.sum("arr").cast("decimal(28,2)").alias("total_arr"))
            .orderBy("arr_month"))


def top_accounts_by_tcv(parts: WideParts, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most Activated or Signed contract value, each contract once."""
    signed = parts.account_contracts().where(F.col("contract_status").isin(*ARR_STATUSES))
    totals = signed.groupBy("accountid", "account_name").agg(
        F.sum("total_contract_value").cast("decimal(28,2)").alias("total_tcv"))
    order = Window.orderBy(F.col("total_tcv").desc_nulls_last(), F.col("accountid").asc())
    # A global top-k: Spark plans this as a per-partition top-k followed by one small merge.
    top = totals.orderBy(F.col("total_tcv").desc_nulls_last(), F.col("accountid").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "accountid", "account_name", "total_tcv")


def open_deals_by_stage(parts: WideParts) -> DataFrame:
    """Open pipeline per stage over the wide rows whose deal is neither won nor closed.

    ``opp_count`` counts distinct converted-opportunity ids that sit on those
    rows, i.e. those of the leads of each account with an open deal in the stage.
    The account-level pairing (open stages × converted ids) replaces the full
    lead × deal × contract fan-out.
    """
    open_deals = (parts.account_opportunities()
                  .where(F.col("is_won").eqNullSafe(F.lit(False)) & F.col("is_closed").eqNullSafe(F.lit(False))))
    amounts = open_deals.groupBy("stage_name").agg(F.sum("arr").cast("decimal(28,2)").alias("pipeline_arr"))
    stage_accounts = open_deals.select(F.col("accountid").alias("s_account_id"), "stage_name").distinct()
    conv_ids = (parts.leads.where(F.col("convertedopportunityid").isNotNull())
                .select("l_account_id", "convertedopportunityid").distinct())
    counts = (stage_accounts.join(conv_ids, stage_accounts.s_account_id == conv_ids.l_account_id, "inner")
              .groupBy(F.col("stage_name").alias("c_stage"))
              .agg(F.count_distinct("convertedopportunityid").alias("opp_count")))
    return (amounts.join(counts, amounts.stage_name.eqNullSafe(counts.c_stage), "left")
            .select("stage_name", F.coalesce(F.col("opp_count"), F.lit(0)).alias("opp_count"), "pipeline_arr"))


def runs_by_workspace(usage_fact: DataFrame, since: dt.date) -> DataFrame:
    """Total runs per workspace on or after ``since`` (restatements counted once)."""
    return (usage_fact.where(F.col("snapshot_date") >= F.lit(since))
            .groupBy("workspace_id").agg(F.sum("recipe_runs").alias("total_runs")))
