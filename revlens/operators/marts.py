"""CRM marts: the account dimension, lead attribution, the opportunity fact, the
contract-month recurring-revenue fact, the usage fact and the wide account table.

All joins are equi-joins on one id. No side is broadcast by hint: accounts grow
with the data, so the choice between broadcast and sort-merge is left to AQE,
which sees the real sizes at run time; only contracts always merge with their
accounts. Per-key reductions are aggregates
(``latest_by_key``, ``min(struct)``), which combine on the map side and so stay
safe when one account or workspace holds a large share of the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import month_start, months_between_starts
from revlens.functions.money import div0
from revlens.functions.versions import latest_by_key, one_row_per_key
from revlens.operators.staging import ACCOUNT_COLUMNS

SPINE_START = dt.date(2020, 1, 1)
ARR_STATUSES = ("Activated", "Signed")


def is_live(flag: str = "is_deleted") -> Column:
    """A row is live when its delete flag is false; true and null both drop it."""
    return F.col(flag).eqNullSafe(F.lit(False))


def drop_soft_deleted(opportunities: DataFrame) -> DataFrame:
    """Live opportunity rows under the wide table's column names. Repeats and old versions stay."""
    return opportunities.where(is_live()).select(
        F.col("opportunity_id").alias("opportunityid"),
        F.col("account_id").alias("accountid"),
        "opportunity_name",
        F.col("opportunity_type").alias("opportunity_from_account_type"),
        "stage_name", "is_won", "is_closed", "close_date",
        F.col("amount").alias("arr"),
        F.col("created_at").alias("opp_created_date"),
        "updated_at",
    )


def current_accounts(accounts: DataFrame) -> DataFrame:
    return latest_by_key(accounts, ["account_id"])


def current_opportunities(opportunities: DataFrame) -> DataFrame:
    return latest_by_key(opportunities, ["opportunity_id"])


def current_contracts(contracts: DataFrame) -> DataFrame:
    return latest_by_key(contracts, ["contract_id"])


def dim_accounts(accounts: DataFrame) -> DataFrame:
    """Latest state of each account (type 1). An account whose current version is
    deleted (or has a null flag) is left out, even when older versions were live."""
    return current_accounts(accounts).where(is_live()).select(*ACCOUNT_COLUMNS)


def _earliest_converted_lead(leads: DataFrame, key: str, out_key: str) -> DataFrame:
    """Earliest converted lead per ``key``: converted_at ascending with nulls last, then lead_id."""
    best = F.min(F.struct(
        F.col("converted_at").isNull().alias("no_date"),
        F.col("converted_at").alias("converted_at"),
        F.col("lead_id").alias("lead_id"),
        F.col("lead_source").alias("lead_source"),
        F.col("lead_type").alias("lead_type"),
        F.col("account_id").alias("account_id"),
        F.col("converted_opportunity_id").alias("converted_opportunity_id"),
    )).alias("b")
    return (leads.where(F.col("is_converted").eqNullSafe(F.lit(True)) & F.col(key).isNotNull())
            .groupBy(F.col(key).alias(out_key)).agg(best))


def lead_conversion(accounts: DataFrame, leads: DataFrame, grain: str = "account") -> DataFrame:
    """Lead attribution: the earliest converted lead (then lowest lead id).

    ``grain="account"``: one row per live account, with nulls when it has no
    converted lead. ``grain="opportunity"``: one row per converted opportunity
    id, as the opportunity fact attributes leads.
    """
    if grain == "opportunity":
        firsts = _earliest_converted_lead(leads, "converted_opportunity_id", "opportunity_id")
        return firsts.select("opportunity_id", F.col("b.lead_id").alias("lead_id"),
                             F.col("b.lead_source").alias("lead_source"), F.col("b.lead_type").alias("lead_type"),
                             F.col("b.converted_at").alias("converted_at"), F.col("b.account_id").alias("account_id"))
    if grain != "account":
        raise ValueError(f"unknown grain {grain!r}")
    firsts = _earliest_converted_lead(leads, "account_id", "k")
    dim = dim_accounts(accounts).select("account_id")
    return dim.join(firsts, dim.account_id == firsts.k, "left").select(
        "account_id",
        F.col("b.lead_id").alias("lead_id"),
        F.col("b.lead_source").alias("lead_source"),
        F.col("b.lead_type").alias("lead_type"),
        F.col("b.converted_at").alias("converted_at"),
        F.col("b.converted_opportunity_id").alias("converted_opportunity_id"),
    )


def opportunity_status(is_won: Column, is_closed: Column) -> Column:
    return (F.when(is_won.eqNullSafe(F.lit(True)), F.lit("Won"))
            .when(is_closed.eqNullSafe(F.lit(True)) & is_won.eqNullSafe(F.lit(False)), F.lit("Lost"))
            .otherwise(F.lit("Open")))


FCT_OPPORTUNITY_COLUMNS = [
    "opportunity_id", "account_id", "account_name", "opportunity_from_account_type", "industry",
    "lead_id", "lead_source", "opportunity_from_lead_type", "opportunity_name", "stage_name",
    "is_won", "is_closed", "close_date", "opportunity_created_at", "arr_usd", "days_to_close",
    "opportunity_status", "updated_at", "loaded_at",
]


def deal_states(opportunities: DataFrame) -> DataFrame:
    """Stage, close date, amount and status of each live opportunity, under the fact's names.

    For metrics that need no account or lead context: one aggregate, no join.
    """
    return current_opportunities(opportunities).where(is_live()).select(
        "opportunity_id", "stage_name", "close_date", F.col("amount").alias("arr_usd"),
        opportunity_status(F.col("is_won"), F.col("is_closed")).alias("opportunity_status"))


def enrich_opportunities(current_opps: DataFrame, accounts: DataFrame, leads: DataFrame,
                         loaded_at: Column | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Opportunity fact rows from already-reduced opportunity versions, followed by their ``carry`` columns.

    Live rows only; account context from the dimension; at most one attributed lead
    (earliest conversion, then lowest lead id), so there is no fan-out.
    """
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    opps = current_opps.where(is_live())
    dim = dim_accounts(accounts).select(
        F.col("account_id").alias("d_account_id"), F.col("account_name").alias("d_account_name"),
        F.col("account_type").alias("d_account_type"), F.col("industry").alias("d_industry"))
    firsts = _earliest_converted_lead(leads, "converted_opportunity_id", "lead_opp_id")
    joined = (opps.join(dim, opps.account_id == dim.d_account_id, "left")
              .join(firsts, opps.opportunity_id == firsts.lead_opp_id, "left"))
    return joined.select(
        "opportunity_id", "account_id",
        F.col("d_account_name").alias("account_name"),
        F.col("d_account_type").alias("opportunity_from_account_type"),
        F.col("d_industry").alias("industry"),
        F.col("b.lead_id").alias("lead_id"),
        F.col("b.lead_source").alias("lead_source"),
        F.col("b.lead_type").alias("opportunity_from_lead_type"),
        "opportunity_name", "stage_name", "is_won", "is_closed", "close_date",
        F.col("created_at").alias("opportunity_created_at"),
        F.col("amount").alias("arr_usd"),
        F.datediff(F.col("close_date"), F.col("created_at")).alias("days_to_close"),
        opportunity_status(F.col("is_won"), F.col("is_closed")).alias("opportunity_status"),
        "updated_at",
        loaded_at.alias("loaded_at"),
        *[opps[c] for c in carry],
    )


def fct_opportunities(opportunities: DataFrame, accounts: DataFrame, leads: DataFrame,
                      loaded_at: Column | None = None) -> DataFrame:
    """One row per live opportunity (current version) with context, attribution and status."""
    return enrich_opportunities(current_opportunities(opportunities), accounts, leads, loaded_at)


def month_spine(spark, start: dt.date = SPINE_START, as_of: dt.date | None = None) -> DataFrame:
    """First day of each month from ``start`` through the month of ``as_of``."""
    as_of = as_of or dt.date.today()
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))).alias("date_month"))


def _active_months(start: Column, end: Column, spine_start: dt.date, as_of: dt.date) -> Column:
    """Array of spine months in [month(start), month(end)) clipped to the spine.

    The calendar range join is expressed as a bounded generator per contract, so no
    nested-loop join against a calendar is planned. ``sequence`` throws when its
    start is after its stop, hence the guard.
    """
    lo = F.greatest(month_start(start), F.lit(spine_start))
    hi = F.least(F.add_months(month_start(end), -1), F.trunc(F.lit(as_of), "month"))
    return F.when(start.isNotNull() & end.isNotNull() & (lo <= hi),
                  F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))


def monthly_amount(total: Column, term_months: Column) -> Column:
    """Value divided by the term, rounded half up to 6 places; 0 for a zero term; null stays null."""
    return F.round(div0(total, term_months.cast("decimal(10,0)")), 6).cast("decimal(18,6)")


CONTRACT_MONTH_COLUMNS = ["contract_id", "arr_month", "account_id", "contract_name", "contract_status",
                          "start_date", "end_date", "total_contract_value", "monthly_arr"]


def arr_contracts(contracts: DataFrame) -> DataFrame:
    """Live contracts with an ``Activated`` or ``Signed`` status (case matters) and both dates."""
    return contracts.where(is_live() & F.col("contract_status").isin(*ARR_STATUSES)
                           & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


def expand_contract_months(contracts: DataFrame, as_of: dt.date, spine_start: dt.date = SPINE_START,
                           extra: list[str] | None = None) -> DataFrame:
    """One row per active spine month of each qualifying contract, with ``monthly_arr``.

    ``extra`` names further columns of ``contracts`` to carry (for example joined account context).
    """
    extra = extra or []
    term = months_between_starts(F.col("start_date"), F.col("end_date"))
    return arr_contracts(contracts).select(
        "contract_id",
        F.explode(_active_months(F.col("start_date"), F.col("end_date"), spine_start, as_of)).alias("arr_month"),
        "account_id", "contract_name", "contract_status", "start_date", "end_date", "total_contract_value",
        monthly_amount(F.col("total_contract_value"), term).alias("monthly_arr"),
        *extra,
    )


def contract_months(contracts: DataFrame, as_of: dt.date, spine_start: dt.date = SPINE_START) -> DataFrame:
    """Contract-month rows of the current contract versions."""
    return expand_contract_months(current_contracts(contracts), as_of, spine_start)


FCT_ARR_COLUMNS = ["contract_id", "arr_month", "account_id", "account_name", "account_type", "industry",
                   "contract_name", "contract_status", "start_date", "end_date", "arr_usd",
                   "total_contract_value", "is_new_arr", "is_churning_arr", "loaded_at"]


def with_account_context(contracts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Contracts with the name, type and industry of their account.

    Joined without a broadcast, which would send all accounts through the driver
    on every refresh, however few contracts it selects.
    """
    dim = dim_accounts(accounts).select(
        F.col("account_id").alias("d_account_id"), "account_name", "account_type", "industry")
    return contracts.join(dim.hint("merge"), contracts.account_id == dim.d_account_id, "left").drop("d_account_id")


def arr_rows(contracts: DataFrame, as_of: dt.date, spine_start: dt.date = SPINE_START,
             loaded_at: Column | None = None, keep_updated_at: bool = False) -> DataFrame:
    """Recurring-revenue fact rows of contracts that carry their account context."""
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    extra = ["account_name", "account_type", "industry"] + (["updated_at"] if keep_updated_at else [])
    months = expand_contract_months(contracts, as_of, spine_start, extra=extra)
    cols = [
        "contract_id", "arr_month", "account_id", "account_name", "account_type", "industry",
        "contract_name", "contract_status", "start_date", "end_date",
        F.col("monthly_arr").alias("arr_usd"), "total_contract_value",
        (F.col("arr_month") == month_start(F.col("start_date"))).alias("is_new_arr"),
        (F.col("arr_month") == F.add_months(month_start(F.col("end_date")), -1)).alias("is_churning_arr"),
        loaded_at.alias("loaded_at"),
    ]
    if keep_updated_at:
        cols.append("updated_at")
    return months.select(*cols)


def build_arr_rows(current: DataFrame, accounts: DataFrame, as_of: dt.date,
                   spine_start: dt.date = SPINE_START, loaded_at: Column | None = None) -> DataFrame:
    """Recurring-revenue fact rows from already-reduced contract versions.

    Contracts are joined to the account dimension before their months are
    generated, so the join moves one row per contract instead of one per month.
    """
    return arr_rows(with_account_context(arr_contracts(current), accounts), as_of, spine_start, loaded_at)


def fct_arr(contracts: DataFrame, accounts: DataFrame, as_of: dt.date,
            spine_start: dt.date = SPINE_START, loaded_at: Column | None = None) -> DataFrame:
    """One row per contract and active month with account context and new/churning flags."""
    return build_arr_rows(current_contracts(contracts), accounts, as_of, spine_start, loaded_at)


def fct_platform_usage(usage: DataFrame) -> DataFrame:
    """The latest restatement of each (workspace, snapshot date). Gaps stay gaps."""
    from revlens.operators.staging import USAGE_COLUMNS
    return latest_by_key(usage.select(*USAGE_COLUMNS), ["workspace_id", "snapshot_date"])


WIDE_COLUMNS = [
    "accountid", "account_name", "account_type", "industry", "annual_revenue", "account_created_date",
    "leadid", "account_to_lead_conversion", "lead_source", "opportunity_from_lead_type",
    "lead_created_date", "converted_date", "convertedopportunityid",
    "opportunityid", "opportunity_name", "opportunity_from_account_type", "stage_name", "is_won",
    "close_date", "arr", "opp_created_date",
    "contractid", "contract_name", "contract_status", "contract_start_date", "contract_end_date",
    "total_contract_value", "last_refreshed_at",
]


# Wide rows that one account may add to a task before they are split into parts.
WIDE_ROWS_PER_TASK = 1_000_000


class WideParts:
    """The four live inputs of the wide table, keyed by account, before fan-out.

    Metrics that only need per-account facts (funnels, distinct counts, per-deal
    sums) read these narrow frames instead of the fanned-out wide rows; the
    result is the same because every live account appears in the wide table and
    every child row there belongs to a live account.
    """

    def __init__(self, accounts: DataFrame, leads: DataFrame, opportunities: DataFrame,
                 contracts: DataFrame):
        self.accounts = current_accounts(accounts).where(is_live()).select(
            F.col("account_id").alias("accountid"), "account_name", "account_type", "industry",
            F.col("annual_revenue_usd").alias("annual_revenue"),
            F.col("created_at").alias("account_created_date"))
        self.leads = (one_row_per_key(leads, ["lead_id"])
                      .where(is_live() & F.col("is_converted").eqNullSafe(F.lit(True))
                             & F.col("account_id").isNotNull())
                      .select(F.col("account_id").alias("l_account_id"),
                              F.col("lead_id").alias("leadid"),
                              F.col("is_converted").alias("account_to_lead_conversion"),
                              "lead_source",
                              F.col("lead_type").alias("opportunity_from_lead_type"),
                              F.col("lead_created_at").alias("lead_created_date"),
                              F.col("converted_at").alias("converted_date"),
                              F.col("converted_opportunity_id").alias("convertedopportunityid")))
        current_opps = current_opportunities(opportunities).where(is_live())
        self.opportunities = current_opps.select(
            F.col("account_id").alias("o_account_id"),
            F.col("opportunity_id").alias("opportunityid"), "opportunity_name",
            F.col("opportunity_type").alias("opportunity_from_account_type"),
            "stage_name", "is_won", "close_date", F.col("amount").alias("arr"),
            F.col("created_at").alias("opp_created_date"), "is_closed")
        self.contracts = current_contracts(contracts).where(is_live()).select(
            F.col("account_id").alias("c_account_id"),
            F.col("contract_id").alias("contractid"), "contract_name", "contract_status",
            F.col("start_date").alias("contract_start_date"),
            F.col("end_date").alias("contract_end_date"), "total_contract_value")

    def account_opportunities(self) -> DataFrame:
        """Live opportunities of live accounts, with the account's columns."""
        return self.accounts.join(self.opportunities,
                                  self.accounts.accountid == self.opportunities.o_account_id, "inner")

    def account_contracts(self) -> DataFrame:
        return self.accounts.join(self.contracts,
                                  self.accounts.accountid == self.contracts.c_account_id, "inner")

    def account_leads(self) -> DataFrame:
        return self.accounts.join(self.leads, self.accounts.accountid == self.leads.l_account_id, "inner")

    def row_counts(self) -> DataFrame:
        """Leads, deals and contracts of each live account that has any (``n_leads``, ``n_deals``, ``n_contracts``)."""
        ones = [self.leads.select(F.col("l_account_id").alias("n_account"), F.lit("l").alias("side")),
                self.opportunities.select(F.col("o_account_id").alias("n_account"), F.lit("o").alias("side")),
                self.contracts.select(F.col("c_account_id").alias("n_account"), F.lit("c").alias("side"))]
        return (ones[0].unionByName(ones[1]).unionByName(ones[2]).where(F.col("n_account").isNotNull())
                .groupBy("n_account").agg(*[F.count_if(F.col("side") == side).alias(name) for side, name in
                                            (("l", "n_leads"), ("o", "n_deals"), ("c", "n_contracts"))]))

    def wide(self, refreshed_at: Column | None = None, rows_per_task: int = WIDE_ROWS_PER_TASK) -> DataFrame:
        """Each live account left-joined, independently, to its converted leads, its
        opportunities and its contracts: max(1,L)·max(1,O)·max(1,C) rows per account.

        An account's rows are made in parts of about ``rows_per_task``. Its longest
        side is spread over the parts by a hash of the id, the other two sides are
        copied to each part, and the joins use (account, part). A part that received
        nothing of the longest side makes no row. Most accounts have one part.
        """
        refreshed_at = refreshed_at if refreshed_at is not None else F.current_timestamp()
        n_leads, n_deals, n_contracts = F.col("n_leads"), F.col("n_deals"), F.col("n_contracts")
        longest = F.greatest(n_leads, n_deals, n_contracts)
        made = (F.greatest(n_leads, F.lit(1)).cast("double") * F.greatest(n_deals, F.lit(1))
                * F.greatest(n_contracts, F.lit(1)))
        split = (self.row_counts()
                 .select("n_account", F.least(F.ceil(made / F.lit(rows_per_task)), longest).cast("int").alias("parts"),
                         F.when(n_deals == longest, "o").when(n_leads == longest, "l").otherwise("c").alias("spread"))
                 .where(F.col("parts") > 1))
        every = F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)

        def in_parts(side: DataFrame, account: str, row_id: str, name: str) -> DataFrame:
            own = F.array(F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
            return side.join(split, side[account] == split.n_account, "left").select(
                *[side[c] for c in side.columns],
                F.explode(F.when(F.col("spread") == name, own).otherwise(every)).alias(f"{name}_part"))

        a = self.accounts
        accounts = a.join(split, a.accountid == split.n_account, "left").select(
            *[a[c] for c in a.columns], "spread", F.explode(every).alias("part"))
        rows = accounts
        for side, account, row_id, name in ((self.leads, "l_account_id", "leadid", "l"),
                                            (self.opportunities, "o_account_id", "opportunityid", "o"),
                                            (self.contracts, "c_account_id", "contractid", "c")):
            placed = in_parts(side, account, row_id, name)
            rows = (rows.join(placed, (rows.accountid == placed[account]) & (rows.part == placed[f"{name}_part"]), "left")
                    .where(~F.col("spread").eqNullSafe(F.lit(name)) | F.col(account).isNotNull()))
        return rows.select(*[F.col(x) for x in WIDE_COLUMNS[:-1]], refreshed_at.alias("last_refreshed_at"))


def account_wide_table(accounts: DataFrame, leads: DataFrame, opportunities: DataFrame,
                       contracts: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """The wide account table (no unique key)."""
    return WideParts(accounts, leads, opportunities, contracts).wide(refreshed_at)
