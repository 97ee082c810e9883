"""Data-quality rules. Each rule returns the offending rows; an empty result means it passes.

``quality_report`` runs every declared rule and reports one failure count per rule.
Row-level rules on one table (not-null, accepted values) are folded into a
single ``count_if`` pass over that table instead of one scan per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per (row, required column that is null), carrying ``carry`` columns.

    A row null in two required columns yields two rows; the table is read once.
    """
    failing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return (df.select(*carry, failing.alias("_f")).where(F.size("_f") > 0)
            .select(*carry, F.explode("_f").alias("failing_column")))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each non-null key value seen more than once, with its count ``n``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-null value outside ``values`` (exact comparison), with its count ``n``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str,
                        where: Column | str | None = None) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row with that ``field_name``."""
    rows = child.where(F.col(column).isNotNull())
    if where is not None:
        rows = rows.where(where)
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return rows.join(keys, rows[column] == keys["_parent_key"], "left_anti")


def check_no_negative_arr(arr_fact: DataFrame) -> DataFrame:
    return arr_fact.where(F.col("arr_usd") < 0).select("contract_id", "arr_month", "arr_usd")


def check_conversion_order(staged_leads: DataFrame) -> DataFrame:
    return (staged_leads.where(F.col("is_converted").eqNullSafe(F.lit(True))
                               & (F.col("converted_at") < F.col("lead_created_at")))
            .select("lead_id", "lead_created_at", "converted_at"))


def check_active_lte_total(usage_fact: DataFrame) -> DataFrame:
    return (usage_fact.where(F.col("active_recipes") > F.col("total_recipes"))
            .select("workspace_id", "snapshot_date", "active_recipes", "total_recipes"))


# ----------------------------------------------------------------------------- declared rules

ACCOUNT_TYPES = ("Customer", "Prospect", "Partner", "Reseller")
STAGED_ACCOUNT_TYPES = ACCOUNT_TYPES + ("Competitor", "Other")
CONTRACT_STATUSES = ("Activated", "Signed", "Draft", "Expired", "Terminated")
TICKET_PRIORITIES = ("Low", "Medium", "High", "Urgent")
TICKET_STATUSES = ("Open", "In Progress", "Resolved", "Closed")
STAGE_NAMES = ("Prospecting", "Qualification", "Needs Analysis", "Value Proposition", "Decision Makers",
               "Perception Analysis", "Proposal/Price Quote", "Negotiation/Review", "Closed Won", "Closed Lost")


@dataclass
class TableRules:
    """The rules declared for one table."""

    table: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    relationships: list[tuple[str, str, str, str | None]] = field(default_factory=list)


DECLARED_RULES = [
    TableRules("raw_accounts", ["account_id", "account_name"], ["account_id"], {"account_type": ACCOUNT_TYPES}),
    TableRules("raw_leads", ["lead_id", "is_converted"], ["lead_id"]),
    TableRules("raw_opportunities", ["opportunity_id", "account_id", "amount"], ["opportunity_id"],
               relationships=[("account_id", "raw_accounts", "account_id", None)]),
    TableRules("raw_contracts", ["contract_id"], ["contract_id"], {"contract_status": CONTRACT_STATUSES}),
    TableRules("raw_usage", ["workspace_id", "active_recipes"]),
    TableRules("raw_tickets", ["ticket_id", "account_id"], ["ticket_id"],
               {"priority": TICKET_PRIORITIES, "status": TICKET_STATUSES},
               [("account_id", "raw_accounts", "account_id", None)]),
    TableRules("stg_accounts", ["account_id", "account_name", "updated_at"], ["account_id"],
               {"account_type": STAGED_ACCOUNT_TYPES}),
    TableRules("stg_leads", ["lead_id", "is_converted"], ["lead_id"],
               relationships=[("account_id", "stg_accounts", "account_id",
                               "is_converted <=> true")]),
    TableRules("stg_opportunities", ["opportunity_id", "stage_name", "amount"], ["opportunity_id"],
               {"stage_name": STAGE_NAMES}),
]


def _row_rule_counts(table: str, df: DataFrame, rules: TableRules) -> DataFrame:
    """All not-null and accepted-values counts of one table in a single aggregate, one row per rule."""
    specs = [(f"not_null:{c}", "not_null", c, F.col(c).isNull()) for c in rules.not_null]
    specs += [(f"accepted_values:{c}", "accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(*vals))
              for c, vals in rules.accepted.items()]
    if not specs:
        return None
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, _, cond) in enumerate(specs)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(kind).alias("kind"), F.lit(col).alias("column_name"),
                              F.col(f"r{i}").alias("failures"))
                     for i, (name, kind, col, _) in enumerate(specs)])
    return counts.select(F.explode(rows).alias("x")).select(F.lit(table).alias("table_name"), "x.*")


def _count_rule(table: str, rule: str, kind: str, column: str, violations: DataFrame,
                count_col: str | None = None) -> DataFrame:
    agg = F.coalesce(F.sum(count_col), F.lit(0)) if count_col else F.count("*")
    return violations.agg(agg.cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(kind).alias("kind"),
        F.lit(column).alias("column_name"), "failures")


def quality_report(tables: dict[str, DataFrame], arr_fact: DataFrame, staged_leads: DataFrame,
                   usage_fact: DataFrame, rules: list[TableRules] = DECLARED_RULES) -> DataFrame:
    """One row per rule: table, rule, kind, column and the number of failing rows.

    Unique rules count the rows holding a repeated key. ``tables`` maps the rule
    table names (``raw_accounts``, ``stg_leads``...) to their frames.
    """
    parts = []
    for r in rules:
        df = tables[r.table]
        row_counts = _row_rule_counts(r.table, df, r)
        if row_counts is not None:
            parts.append(row_counts)
        for key in r.unique:
            parts.append(_count_rule(r.table, f"unique:{key}", "unique", key, check_unique(df, [key]), "n"))
        for col, parent, field_name, where in r.relationships:
            parts.append(_count_rule(r.table, f"relationships:{col}->{parent}.{field_name}", "relationships", col,
                                     check_relationships(df, col, tables[parent], field_name, where)))
    parts.append(_count_rule("fct_arr", "no_negative_arr", "assertion", "arr_usd", check_no_negative_arr(arr_fact)))
    parts.append(_count_rule("stg_leads", "conversion_after_creation", "assertion", "converted_at",
                             check_conversion_order(staged_leads)))
    parts.append(_count_rule("fct_platform_usage", "active_recipes_lte_total", "assertion", "active_recipes",
                             check_active_lte_total(usage_fact)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "kind", "column_name", "failures",
                      (F.col("failures") == 0).alias("passed"))
