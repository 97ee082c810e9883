"""Staging views: one row per source row, selected columns, no joins.

Staging never filters, trims or changes case; cleaning decisions belong to the
marts. The only derived columns are the ticket timings and resolved flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import boundary_diff

ACCOUNT_COLUMNS = ["account_id", "account_name", "account_type", "industry", "employee_count",
                   "billing_country", "billing_state", "annual_revenue_usd", "owner_id",
                   "created_at", "updated_at"]
LEAD_COLUMNS = ["lead_id", "account_id", "is_converted", "converted_opportunity_id", "lead_source",
                "lead_type", "lead_created_at", "converted_at"]
OPPORTUNITY_COLUMNS = ["opportunity_id", "account_id", "opportunity_name", "stage_name", "is_won",
                       "is_closed", "close_date", "amount", "created_at", "updated_at"]
CONTRACT_COLUMNS = ["contract_id", "account_id", "opportunity_id", "contract_name", "contract_status",
                    "start_date", "end_date", "total_contract_value", "created_at", "updated_at"]
USAGE_COLUMNS = ["workspace_id", "account_id", "snapshot_date", "active_recipes", "total_recipes",
                 "active_connections", "total_connections", "recipe_runs", "updated_at"]
TICKET_COLUMNS = ["ticket_id", "account_id", "subject", "category", "priority", "status",
                  "created_at", "first_response_at", "resolved_at", "csat_score", "updated_at"]


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(*ACCOUNT_COLUMNS)


def stg_leads(leads: DataFrame) -> DataFrame:
    return leads.select(*LEAD_COLUMNS)


def stg_opportunities(opportunities: DataFrame) -> DataFrame:
    return opportunities.select(*OPPORTUNITY_COLUMNS)


def stg_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.select(*CONTRACT_COLUMNS)


def stg_usage(usage: DataFrame) -> DataFrame:
    return usage.select(*USAGE_COLUMNS)


def ticket_timings(tickets: DataFrame) -> DataFrame:
    """Adds minute and hour boundaries to first response and resolution, and ``is_resolved``.

    ``is_resolved`` is true only for the exact status ``Resolved`` and is never null.
    """
    return tickets.select(
        *[F.col(c) for c in tickets.columns],
        boundary_diff("minute", F.col("created_at"), F.col("first_response_at")).alias("first_response_minutes"),
        boundary_diff("hour", F.col("created_at"), F.col("resolved_at")).alias("resolution_hours"),
        F.col("status").eqNullSafe(F.lit("Resolved")).alias("is_resolved"),
    )


def stg_tickets(tickets: DataFrame) -> DataFrame:
    return ticket_timings(tickets.select(*TICKET_COLUMNS))
