"""Metrics that replay the past: the pipeline as it stood, how deals and users fared
since, and how busy each warehouse was.

States that last are turned into +1/-1 events, added up per period, so the cost
follows the number of changes and not the time between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import epoch_micros, floor_div, month_start, quarter_start
from revlens.functions.versions import one_row_per_key

CLOSED_STAGES = ("Closed Won", "Closed Lost")
HOUR_MICROS = 3_600_000_000


def pipeline_history(deals: DataFrame, stage_history: DataFrame, as_of: dt.date,
                     closed_stages: tuple[str, ...] = CLOSED_STAGES) -> DataFrame:
    """Deals and amount per open stage at each month end up to ``as_of``.

    A deal's stage at a month end is the last one it entered by then (of one
    day's entries, the greatest name). Changes without a stage name are ignored,
    null amounts count as 0, and a deal in a closed stage is out of the pipeline
    until it enters another. Amounts are those the deals have now.
    """
    last_month = ((as_of + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    monthly = (stage_history.where(F.col("stage_name").isNotNull())
               .groupBy("opportunity_id", month_start(F.col("entered_at")).alias("month"))
               .agg(F.max(F.struct("entered_at", "stage_name"))["stage_name"].alias("stage_name"))
               .where(F.col("month") <= F.lit(last_month)))
    stints = monthly.withColumn("left", F.lead("month").over(Window.partitionBy("opportunity_id").orderBy("month")))
    amounts = deals.select("opportunity_id", F.coalesce(F.col("arr_usd"), F.lit(0)).alias("amount"))
    events = (stints.where(~F.col("stage_name").isin(*closed_stages)).join(amounts, "opportunity_id")
              .select("stage_name", F.explode(F.array(
                  F.struct(F.col("month").alias("month"), F.lit(1).alias("deals"), F.col("amount").alias("amount")),
                  F.struct(F.col("left").alias("month"), F.lit(-1).alias("deals"), (-F.col("amount")).alias("amount")),
              )).alias("e")).where(F.col("e.month").isNotNull()))
    changes = (events.groupBy("stage_name", F.col("e.month").alias("month"))
               .agg(F.sum("e.deals").alias("deals"), F.sum("e.amount").alias("amount")))
    by_month = Window.partitionBy("stage_name").orderBy("month")
    levels = changes.select("stage_name", "month", F.lead("month").over(by_month).alias("next"),
                            F.sum("deals").over(by_month).alias("deals"), F.sum("amount").over(by_month).alias("amount"))
    until = F.coalesce(F.add_months("next", -1), F.lit(last_month))
    return (levels.where(F.col("deals") > 0)
            .select(F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                    "stage_name", "deals", "amount")
            .select(F.last_day("month").alias("month_end"), "stage_name", "deals",
                    F.col("amount").cast("decimal(28,2)").alias("amount")))


def weighted_pipeline_forecast(deals: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Open deals per close quarter, with each amount weighted by the win rate of the deal's stage.

    A stage's win rate is the share of won deals among the decided ones that ever
    entered it. Deals in a stage without one count in ``unrated_deals`` and add
    nothing to the expected amount; null amounts count as 0.
    """
    decided = deals.where(F.col("opportunity_status").isin("Won", "Lost")).select(
        "opportunity_id", (F.col("opportunity_status") == "Won").alias("won"))
    rates = (stage_history.where(F.col("stage_name").isNotNull()).select("opportunity_id", "stage_name").distinct()
             .join(decided, "opportunity_id").groupBy("stage_name")
             .agg((F.count_if("won").cast("double") / F.count("*")).alias("win_rate")))
    staged = (deals.where((F.col("opportunity_status") == "Open") & F.col("close_date").isNotNull())
              .groupBy(quarter_start(F.col("close_date")).alias("quarter"), "stage_name")
              .agg(F.count("*").alias("deals"), F.coalesce(F.sum("arr_usd"), F.lit(0)).alias("amount")))
    expected = F.coalesce(F.col("amount").cast("double") * F.col("win_rate"), F.lit(0.0))
    return (staged.join(rates, "stage_name", "left").groupBy("quarter").agg(
        F.sum("deals").alias("deals"),
        F.sum(F.when(F.col("win_rate").isNull(), F.col("deals")).otherwise(0)).alias("unrated_deals"),
        F.sum("amount").cast("decimal(28,2)").alias("open_amount"),
        F.sum(expected).alias("expected_amount")))


def user_retention_cohorts(activity: DataFrame) -> DataFrame:
    """Users of each month's cohort (by first event) who are active in that and every later month.

    Each user's active months are collected as a set: one map-side-combined
    aggregate, with at most one entry per month. Months in which nobody of a
    cohort came back are filled in on the aggregated counts.
    """
    per_user = (activity.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
                .groupBy("user_id").agg(F.collect_set(month_start(F.col("ts"))).alias("months")))
    counts = (per_user.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count("*").alias("active_users")))
    # One row per cohort from here on. A cohort's own month is active for all of its users.
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active_users"))).alias("active"),
        F.max("month").alias("last"))
    filled = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(1))))
    users = F.col("active")[F.col("cohort_month")]
    rows = filled.select("cohort_month", users.alias("cohort_users"), "active",
                         F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    active = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0))
    return rows.select("cohort_month", "month", "cohort_users", active.alias("active_users"),
                       (active.cast("double") / F.col("cohort_users")).alias("retention"))


def warehouse_load_by_hour(log: DataFrame) -> DataFrame:
    """Queries, busy seconds and peak concurrency per warehouse and clock hour.

    A query runs from its start up to, but not including, its end; one without a
    later end is left out. Within an hour, its start adds one and its end takes
    one away; a running sum over all events up to and including the same moment
    gives the concurrency, so queries that only touch never overlap.
    """
    runs = (one_row_per_key(log.select("query_id", "warehouse_name", "start_time", "end_time"), ["query_id"])
            .where(F.col("end_time") > F.col("start_time"))
            .select("warehouse_name", epoch_micros(F.col("start_time")).alias("s"), epoch_micros(F.col("end_time")).alias("e")))

    hourly = runs.select("warehouse_name", "s", "e", F.explode(F.sequence(
        floor_div(F.col("s"), HOUR_MICROS), floor_div(F.col("e") - 1, HOUR_MICROS))).alias("h"))
    opened = F.greatest(F.col("s") - F.col("h") * HOUR_MICROS, F.lit(0).cast("long"))
    ended = F.least(F.col("e") - F.col("h") * HOUR_MICROS, F.lit(HOUR_MICROS))
    events = hourly.select("warehouse_name", "h", F.explode(F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("d")), F.struct(ended.alias("at"), F.lit(-1).alias("d")))).alias("v"))
    by_time = Window.partitionBy("warehouse_name", "h").orderBy("at")
    levels = events.select("warehouse_name", "h", "v.at", "v.d").select(
        "warehouse_name", "h", "at", "d", F.lead("at").over(by_time).alias("next"),
        F.sum("d").over(by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"))
    busy = F.sum(F.when(F.col("running") > 0, F.col("next") - F.col("at")).otherwise(0))
    return (levels.groupBy("warehouse_name", "h")
            .agg(F.count_if(F.col("d") == 1).alias("queries"), (busy / F.lit(1e6)).alias("busy_seconds"),
                 F.max("running").alias("peak_queries"))
            .select("warehouse_name",
                    F.timestamp_add("HOUR", F.col("h").cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
                    .alias("hour"), "queries", "busy_seconds", "peak_queries"))


def with_account_state(facts: DataFrame, history: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Facts (fact, record_id, fact_date, account_id, amount) with ``columns`` of their account as of ``fact_date``.

    ``history`` has one row per account and period [valid_from, valid_to), whose open
    ends are null. A date before the first period takes that period and is marked
    ``is_backdated``. Facts without an account, or with one that has no history, keep
    nulls. Each fact meets one state at most, so none is lost or repeated.

    States are looked up once per account and day with facts. So an account with very
    many facts or periods adds no more to a task than two rows per calendar day.
    """
    begins = history.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("valid_from").alias("fact_date"), F.struct(*columns).alias("_begun"))
    days = facts.where(F.col("account_id").isNotNull() & F.col("fact_date").isNotNull()).select("account_id", "fact_date")
    by_day = Window.partitionBy("account_id").orderBy(F.col("fact_date").asc_nulls_first())
    first = F.first("_begun", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # Rows of one day count together, so a period holds from its first day on.
    states = (begins.unionByName(days.distinct(), allowMissingColumns=True)
              .withColumns({"_last": F.last("_begun", ignorenulls=True).over(by_day), "_first": first})
              .where(F.col("_begun").isNull() & F.col("_first").isNotNull())
              .select("account_id", "fact_date", F.coalesce("_last", "_first").alias("_state"),
                      F.col("_last").isNull().alias("is_backdated")))
    # Spark takes these for few rows, as it can't foresee how many months a contract has: never broadcast them.
    return facts.join(states.hint("merge"), ["account_id", "fact_date"], "left").select(
        *facts.columns, *(F.col(f"_state.{c}").alias(c) for c in columns), "is_backdated")


def stage_survival(stage_history: DataFrame, as_of: dt.date,
                   closed_stages: tuple[str, ...] = CLOSED_STAGES) -> DataFrame:
    """Share of stints in each stage that outlast any number of days (the product-limit estimate).

    A stint runs from entering a stage to the deal's next change. The last one is still
    open: it counts as at risk up to its length at ``as_of`` and never as ended, so deals
    that linger are neither left out nor taken for finished. Changes of one day follow
    each other by name, closed stages last; those end a stint but are none. Changes
    after ``as_of`` and those without a name or date are ignored, repeated rows count once.

    Returns a row per stage and length after which some stint ended: at_risk (stints that
    lasted at least that long), ended (after exactly that many days) and survival.
    """
    change = F.struct("entered_at", F.col("stage_name").isin(*closed_stages).alias("closed"), "stage_name")
    per_deal = (stage_history.where(F.col("stage_name").isNotNull() & (F.col("entered_at") <= F.lit(as_of)))
                .groupBy("opportunity_id").agg(F.array_sort(F.collect_set(change)).alias("changes")))
    stints = per_deal.select(F.posexplode("changes").alias("i", "c"), "changes").where(~F.col("c.closed")).select(
        "c.stage_name", "c.entered_at", F.try_element_at("changes", F.col("i") + 2)["entered_at"].alias("left_at"))
    # From here on there is one row per stage and length.
    lengths = (stints.groupBy("stage_name", F.datediff(F.coalesce("left_at", F.lit(as_of)), "entered_at").alias("days"))
               .agg(F.count("*").alias("lasted"), F.count("left_at").alias("ended")))
    by_days = Window.partitionBy("stage_name").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("lasted").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    stays = F.lit(1.0) - F.col("ended") / F.col("at_risk")
    return (at_risk.where("ended > 0").withColumn("survival", F.product(stays).over(by_days))
            .select("stage_name", "days", "at_risk", "ended", "survival"))
