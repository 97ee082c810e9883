"""Data-quality jobs: single rules on their declared tables, and the full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import marts as M
from revlens.operators import quality as Qa
from revlens.operators import rule_discovery as Rd
from revlens.operators import staging as S
from revlens.plans.revenue import AS_OF
from revlens.sources.tables import Tables


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw opportunities must carry an account and an amount."""
    return Qa.check_not_null(Tables(spark, folder).opportunities, ["account_id", "amount"],
                             ["opportunity_id", "updated_at"])


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw account ids must be unique (versions and repeats count)."""
    return Qa.check_unique(Tables(spark, folder).accounts, ["account_id"])


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket priorities must be one of the four declared values."""
    return Qa.check_accepted_values(Tables(spark, folder).support_tickets, "priority", Qa.TICKET_PRIORITIES)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunity accounts must exist among account rows (deleted or not)."""
    t = Tables(spark, folder)
    return Qa.check_relationships(t.opportunities, "account_id", t.accounts, "account_id").select(
        "opportunity_id", "account_id")


def check_no_negative_arr(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Qa.check_no_negative_arr(M.fct_arr(t.contracts, t.accounts, AS_OF))


def check_conversion_order(spark: SparkSession, folder: str) -> DataFrame:
    return Qa.check_conversion_order(S.stg_leads(Tables(spark, folder).leads))


def check_active_lte_total(spark: SparkSession, folder: str) -> DataFrame:
    return Qa.check_active_lte_total(M.fct_platform_usage(Tables(spark, folder).platform_usage))


def rule_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {
        "raw_accounts": t.accounts, "raw_leads": t.leads, "raw_opportunities": t.opportunities,
        "raw_contracts": t.contracts, "raw_usage": t.platform_usage, "raw_tickets": t.support_tickets,
        "stg_accounts": S.stg_accounts(t.accounts), "stg_leads": S.stg_leads(t.leads),
        "stg_opportunities": S.stg_opportunities(t.opportunities),
    }


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared rule over the source, staged and mart tables, one failure count per rule."""
    t = Tables(spark, folder)
    return Qa.quality_report(rule_tables(spark, folder), M.fct_arr(t.contracts, t.accounts, AS_OF),
                             S.stg_leads(t.leads), M.fct_platform_usage(t.platform_usage))


def propose_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that the main tables keep, to find those not declared yet. Load times aren't examined."""
    t = Tables(spark, folder)
    tables = {"dim_accounts": M.dim_accounts(t.accounts),
              "fct_opportunities": M.fct_opportunities(t.opportunities, t.accounts, t.leads),
              "fct_arr": M.fct_arr(t.contracts, t.accounts, AS_OF), "fct_platform_usage": M.fct_platform_usage(t.platform_usage),
              "leads": t.leads.distinct(), "contracts": t.contracts.distinct()}
    return Rd.propose_quality_rules({name: df.drop("loaded_at") for name, df in tables.items()})
