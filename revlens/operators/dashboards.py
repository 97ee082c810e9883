"""Dashboard metrics: recurring revenue, bookings, pipeline, product usage and support.

Every metric first reduces its fact to a small grain (account-month, day,
quarter, category) with map-side-combined aggregates, and only then applies
windows over time. Windows without a partition key run over at most one row
per calendar period (months, quarters or days), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.dates import month_start, quarter_start
from revlens.functions.text import strip_ws
from revlens.functions.versions import latest_by_key, one_row_per_key
from revlens.operators.marts import SPINE_START, month_spine
from revlens.operators.staging import TICKET_COLUMNS, ticket_timings

MONEY = "decimal(28,6)"

GRAINS = ("week", "month", "quarter", "year")


def period_start(c: Column, grain: str = "month") -> Column:
    """First day of the week (Monday), month, quarter or year of ``c``."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(c.cast("date"), grain)


def next_period(c: Column, grain: str = "month") -> Column:
    """The start of the period after the one starting at ``c``."""
    if grain == "week":
        return F.date_add(c, 7)
    return F.add_months(c, {"month": 1, "quarter": 3, "year": 12}[grain])


def _months_from(start: dt.date, c: Column) -> Column:
    return (F.year(c) - start.year) * 12 + (F.month(c) - start.month)


# ----------------------------------------------------------------------------- revenue


def net_new_arr_vs_plan(spark: SparkSession, arr_fact: DataFrame, as_of: dt.date,
                        spine_start: dt.date = SPINE_START, plan_base: int = 50000,
                        plan_step: int = 1000, plan: DataFrame | None = None) -> DataFrame:
    """Per spine month: 12 x total monthly ARR, its change on the previous month, and the
    plan with variance and attainment.

    The plan is ``plan_base + plan_step x months since the spine start`` unless a
    ``plan`` table (``month``, ``planned_net_new_arr``) is given; months it lacks
    get a null plan.
    """
    per_month = (arr_fact.groupBy("arr_month")
                 .agg((F.sum("arr_usd") * 12).cast(MONEY).alias("arr_total")))
    spine = month_spine(spark, spine_start, as_of).withColumnRenamed("date_month", "month")
    months = spine.join(per_month, spine.month == per_month.arr_month, "left").select(
        "month", F.coalesce(F.col("arr_total"), F.lit(0).cast(MONEY)).alias("total_arr"))
    prev = F.lag("total_arr", 1, 0).over(Window.orderBy("month"))
    if plan is None:
        planned = (F.lit(plan_base) + F.lit(plan_step) * _months_from(spine_start, F.col("month"))).cast("decimal(18,2)")
    else:
        given = plan.select(F.col("month").alias("plan_month"), F.col("planned_net_new_arr").alias("given_plan"))
        months = months.join(given, months.month == given.plan_month, "left")
        planned = F.col("given_plan").cast("decimal(18,2)")
    return (months.select("month", "total_arr", (F.col("total_arr") - prev).cast(MONEY).alias("net_new_arr"),
                          planned.alias("planned_net_new_arr"))
            .select("month", "total_arr", "net_new_arr", "planned_net_new_arr",
                    (F.col("net_new_arr") - F.col("planned_net_new_arr")).cast(MONEY).alias("variance"),
                    F.try_divide(F.col("net_new_arr").cast("double"),
                                 F.col("planned_net_new_arr").cast("double")).alias("attainment")))


def size_segment(employees: Column, smb_below: int = 500, mid_below: int = 5000) -> Column:
    return (F.when(employees.isNull(), F.lit("Unknown"))
            .when(employees < smb_below, F.lit("SMB"))
            .when(employees < mid_below, F.lit("Mid-Market"))
            .otherwise(F.lit("Enterprise")))


def arr_by_segment(arr_fact_with_size: DataFrame) -> DataFrame:
    """12 x ARR and contract count per month and size segment.

    Expects the ARR fact carrying the account's ``employee_count`` (null when the
    account is unknown). Each contract has one row per month, so a plain count is
    the distinct contract count.
    """
    return (arr_fact_with_size.groupBy("arr_month", size_segment(F.col("employee_count")).alias("segment"))
            .agg((F.sum("arr_usd") * 12).cast(MONEY).alias("arr"), F.count("*").alias("contracts")))


def arr_retention(arr_fact: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Net and gross retention of each month against the same accounts 12 months earlier."""
    acct = (arr_fact.where(F.col("account_id").isNotNull())
            .groupBy("account_id", "arr_month").agg(F.sum("arr_usd").alias("arr")))
    base = (acct.where(F.col("arr") > 0)
            .select(F.col("account_id").alias("b_account"), F.add_months("arr_month", 12).alias("month"),
                    F.col("arr").alias("prev_arr"))
            .where(F.col("month").between(F.lit(first_month), F.lit(last_month))))
    joined = base.join(acct, (base.b_account == acct.account_id) & (base.month == acct.arr_month), "left")
    cur = F.coalesce(F.col("arr"), F.lit(0))
    return (joined.groupBy("month").agg(
        F.count("*").alias("base_accounts"),
        F.sum("prev_arr").cast(MONEY).alias("start_arr"),
        F.sum(cur).alias("cur_total"),
        F.sum(F.least(cur, F.col("prev_arr"))).alias("kept_total"))
        .select("month", "base_accounts", "start_arr",
                F.try_divide(F.col("cur_total").cast("double"), F.col("start_arr").cast("double")).alias("net_retention"),
                F.try_divide(F.col("kept_total").cast("double"), F.col("start_arr").cast("double")).alias("gross_retention")))


def arr_movements(arr_fact: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Monthly ARR movements: new, expansion, contraction, churn and credits, annualised (x 12).

    Per account, the month's recurring revenue is compared with the previous
    month's: from zero to positive is new, growth is expansion, a fall that stays
    positive is contraction, and a fall to zero or below is churn. Changes between
    amounts that are not positive are credits, so the five add up to the net
    change. Accounts are matched
    with a full outer join on (account, month), so no account's history is held
    in one place. Contracts without an account are left out.
    """
    acct = (arr_fact.where(F.col("account_id").isNotNull())
            .groupBy("account_id", "arr_month").agg(F.sum("arr_usd").alias("arr")))
    prev = acct.select(F.col("account_id").alias("p_account"), F.add_months("arr_month", 1).alias("p_month"),
                       F.col("arr").alias("prev"))
    both = acct.join(prev, (acct.account_id == prev.p_account) & (acct.arr_month == prev.p_month), "full")
    month = F.coalesce(F.col("arr_month"), F.col("p_month"))
    cur = F.coalesce(F.col("arr"), F.lit(0))
    old = F.coalesce(F.col("prev"), F.lit(0))
    delta = cur - old
    moves = both.select(month.alias("month"), cur.alias("cur"), old.alias("old"), delta.alias("delta")).where(
        F.col("month").between(F.lit(first_month), F.lit(last_month)))

    def total(cond: Column) -> Column:
        return (F.coalesce(F.sum(F.when(cond, F.col("delta"))), F.lit(0)) * 12).cast(MONEY)

    return moves.groupBy("month").agg(
        total((F.col("old") <= 0) & (F.col("cur") > 0)).alias("new_arr"),
        total((F.col("old") > 0) & (F.col("cur") > F.col("old"))).alias("expansion_arr"),
        total((F.col("cur") > 0) & (F.col("cur") < F.col("old"))).alias("contraction_arr"),
        total((F.col("old") > 0) & (F.col("cur") <= 0)).alias("churned_arr"),
        total((F.col("old") <= 0) & (F.col("cur") <= 0)).alias("credit_arr"),
        (F.sum("delta") * 12).cast(MONEY).alias("net_change_arr"))


def renewal_forecast(contracts: DataFrame) -> DataFrame:
    """Contract value ending per month, past and ahead, and the share of it renewed.

    A contract ends in the month before that of its end date. It is renewed when
    another contract of its account both starts later and ends later. Only the
    latest end per account and start date is compared, so an account with very
    many contracts costs one row per day.
    """
    terms = contracts.where(
        (F.col("is_deleted") == F.lit(False)) & F.col("contract_status").isin("Activated", "Signed", "Expired")
        & (F.trunc("end_date", "month") > F.trunc("start_date", "month"))
    ).select("account_id", "start_date", "end_date", F.coalesce("total_contract_value", F.lit(0)).alias("value"))
    later = Window.partitionBy("account_id").orderBy(F.unix_date("start_date")).rangeBetween(1, Window.unboundedFollowing)
    ends = (terms.where(F.col("account_id").isNotNull()).groupBy("account_id", "start_date")
            .agg(F.max("end_date").alias("latest_end")).withColumn("later_end", F.max("latest_end").over(later))
            .select("account_id", "start_date", "later_end"))
    renewed = F.coalesce(F.col("later_end") > F.col("end_date"), F.lit(False))
    ending = terms.join(ends, ["account_id", "start_date"], "left").withColumn("renewed", renewed)
    money = "decimal(28,2)"
    return (ending.groupBy(F.add_months(F.trunc("end_date", "month"), -1).alias("month"))
            .agg(F.count("*").alias("ending_contracts"), F.count_if("renewed").alias("renewed_contracts"),
                 F.sum("value").cast(money).alias("ending_value"),
                 F.coalesce(F.sum(F.when(F.col("renewed"), F.col("value"))), F.lit(0)).cast(money).alias("renewed_value"))
            .withColumn("renewal_rate", F.try_divide(F.col("renewed_value").cast("double"),
                                                     F.col("ending_value").cast("double"))))


# ----------------------------------------------------------------------------- pipeline


def bookings_waterfall(opp_fact: DataFrame) -> DataFrame:
    """Quarterly opening, new-logo, expansion and closing bookings of won deals.

    An account's first win (earliest close date, then lowest id) is new business;
    its later wins are expansion; deals without an account are all new. The first
    win per account is an aggregate joined back by deal id, so a hot account
    never forms one window partition.
    """
    won = (opp_fact.where((F.col("opportunity_status") == "Won") & F.col("close_date").isNotNull())
           .select("opportunity_id", "account_id", "close_date", "arr_usd"))
    firsts = (won.where(F.col("account_id").isNotNull()).groupBy("account_id")
              .agg(F.min(F.struct("close_date", "opportunity_id")).alias("f"))
              .select(F.col("f.opportunity_id").alias("first_id")))
    tagged = won.join(firsts, won.opportunity_id == firsts.first_id, "left").select(
        quarter_start(F.col("close_date")).alias("q"),
        F.coalesce(F.col("arr_usd"), F.lit(0)).alias("amt"),
        (F.col("account_id").isNull() | F.col("first_id").isNotNull()).alias("is_new"))
    per_q = tagged.groupBy("q").agg(
        F.sum(F.when(F.col("is_new"), F.col("amt")).otherwise(0)).cast("decimal(28,2)").alias("new_bookings"),
        F.sum(F.when(~F.col("is_new"), F.col("amt")).otherwise(0)).cast("decimal(28,2)").alias("expansion_bookings"))
    bounds = per_q.agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    quarters = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 3 MONTH"))).alias("quarter"))
    filled = quarters.join(per_q, quarters.quarter == per_q.q, "left").select(
        "quarter",
        F.coalesce("new_bookings", F.lit(0).cast("decimal(28,2)")).alias("new_bookings"),
        F.coalesce("expansion_bookings", F.lit(0).cast("decimal(28,2)")).alias("expansion_bookings"))
    running = Window.orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("new_bookings") + F.col("expansion_bookings")).over(running).cast("decimal(28,2)")
    return (filled.withColumn("closing", closing)
            .select("quarter",
                    (F.col("closing") - F.col("new_bookings") - F.col("expansion_bookings")).cast("decimal(28,2)").alias("opening"),
                    "new_bookings", "expansion_bookings", "closing"))


def left_join_skipping_null_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join where rows with a null key bypass the shuffle join.

    A null key never matches, but in a shuffle join all null keys hash to the
    same task; unconverted leads (most of them) would all land there. They are
    unioned back with null right-side columns instead.
    """
    matched = left.where(F.col(left_key).isNotNull()).join(right, F.col(left_key) == right[right_key], "left")
    unmatched = left.where(F.col(left_key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(unmatched)


def lead_to_close_funnel(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per lead source: leads, converted, with an existing opportunity, won; and step rates."""
    opps = latest_by_key(opportunities, ["opportunity_id"]).select(
        F.col("opportunity_id").alias("o_id"), F.col("is_won").alias("o_won"))
    distinct_leads = one_row_per_key(leads, ["lead_id"])
    joined = left_join_skipping_null_keys(distinct_leads, opps, "converted_opportunity_id", "o_id")
    conv = F.col("is_converted").eqNullSafe(F.lit(True))
    has_opp = conv & F.col("o_id").isNotNull()
    counts = joined.groupBy("lead_source").agg(
        F.count("*").alias("leads"),
        F.count_if(conv).alias("converted"),
        F.count_if(has_opp).alias("with_opportunity"),
        F.count_if(has_opp & F.col("o_won").eqNullSafe(F.lit(True))).alias("won"))

    def rate(a: str, b: str) -> Column:
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return counts.select("lead_source", "leads", "converted", "with_opportunity", "won",
                         rate("converted", "leads").alias("conversion_rate"),
                         rate("with_opportunity", "converted").alias("opportunity_rate"),
                         rate("won", "with_opportunity").alias("win_rate"))


def quota_coverage_by_quarter(opp_fact: DataFrame, quota_base: int = 1_000_000, quota_step: int = 100_000,
                              quota_start: dt.date = SPINE_START, quota: DataFrame | None = None) -> DataFrame:
    """Open amount per close quarter divided by the quota: ``quota_base + quota_step x
    quarters since start``, or the ``quota`` table (``quarter``, ``quota``) when given."""
    open_deals = opp_fact.where((F.col("opportunity_status") == "Open") & F.col("close_date").isNotNull())
    per_q = open_deals.groupBy(quarter_start(F.col("close_date")).alias("quarter")).agg(
        F.count("*").alias("deals"),
        F.coalesce(F.sum("arr_usd"), F.lit(0)).cast("decimal(28,2)").alias("open_amount"))
    if quota is None:
        quarters = ((F.year("quarter") - quota_start.year) * 4
                    + (F.quarter("quarter") - ((quota_start.month - 1) // 3 + 1)))
        per_q = per_q.withColumn("quota", (F.lit(quota_base) + F.lit(quota_step) * quarters).cast("decimal(18,2)"))
    else:
        given = quota.select(F.col("quarter").alias("q_quarter"), F.col("quota").cast("decimal(18,2)").alias("quota"))
        per_q = per_q.join(given, per_q.quarter == given.q_quarter, "left").drop("q_quarter")
    return (per_q
            .select("quarter", "deals", "open_amount", "quota",
                    F.try_divide(F.col("open_amount").cast("double"), F.col("quota").cast("double")).alias("coverage")))


def pipeline_velocity(opp_fact: DataFrame) -> DataFrame:
    """Per close quarter: closed deals, won deals, won amount, mean won deal size,
    win rate (won over closed) and mean days to close of won deals."""
    closed = opp_fact.where(F.col("opportunity_status").isin("Won", "Lost") & F.col("close_date").isNotNull())
    won = F.col("opportunity_status") == "Won"
    per_q = closed.groupBy(quarter_start(F.col("close_date")).alias("quarter")).agg(
        F.count("*").alias("closed_deals"),
        F.count_if(won).alias("won_deals"),
        F.sum(F.when(won, F.col("arr_usd"))).cast("decimal(28,2)").alias("won_amount"),
        F.avg(F.when(won, F.col("arr_usd"))).cast("double").alias("avg_won_deal"),
        F.avg(F.when(won, F.col("days_to_close"))).cast("double").alias("avg_days_to_close"))
    return per_q.select("quarter", "closed_deals", "won_deals", "won_amount", "avg_won_deal",
                        (F.col("won_deals").cast("double") / F.col("closed_deals").cast("double")).alias("win_rate"),
                        "avg_days_to_close")


def avg_days_in_stage(stage_history: DataFrame, as_of: dt.date,
                      closed_stages: tuple[str, ...] = ("Closed Won", "Closed Lost")) -> DataFrame:
    """Mean days per open stage, from entering it to the next change (or ``as_of``).

    Each opportunity's distinct (date, stage) changes are collected as a sorted
    set, combined on the map side so repeated rows never cross the shuffle, and
    each change's successor is read from the array: one shuffle, no window.
    """
    per_opp = (stage_history.where(F.col("stage_name").isNotNull())
               .groupBy("opportunity_id")
               .agg(F.array_sort(F.collect_set(F.struct("entered_at", "stage_name"))).alias("changes")))
    stints = per_opp.select(F.posexplode("changes").alias("i", "c"), "changes").select(
        F.col("c.stage_name").alias("stage_name"),
        F.datediff(F.coalesce(F.try_element_at(F.col("changes"), F.col("i") + 2)["entered_at"], F.lit(as_of)),
                   F.col("c.entered_at")).alias("days"))
    return (stints.where(~F.col("stage_name").isin(*closed_stages))
            .groupBy("stage_name").agg(F.avg(F.col("days").cast("double")).alias("avg_days"),
                                       F.count("*").alias("stints")))


def at_risk_opportunities(opp_fact: DataFrame, as_of: dt.date, idle_days: int = 14) -> DataFrame:
    """Open deals whose last update is more than ``idle_days`` before ``as_of``."""
    idle = F.datediff(F.lit(as_of), F.col("updated_at"))
    return (opp_fact.where((F.col("opportunity_status") == "Open") & (idle > idle_days))
            .select("opportunity_id", "account_id", "account_name", "stage_name", "arr_usd", "updated_at",
                    idle.alias("days_idle")))


# ----------------------------------------------------------------------------- usage


def active_users(activity: DataFrame) -> DataFrame:
    """Distinct users active on each day and over the trailing 7 and 30 days.

    Each user's active days are collected as a sorted set: a map-side-combined
    aggregate shuffled once by user, with at most one entry per calendar day.
    A day d followed by the user's next active day n covers the targets
    [d, min(n - 1, d + w - 1)] of a w-day window. Those intervals become +1/-1
    events, summed per day and accumulated over the day series, so the cost is
    one pass over user-days, not user-days x 30.
    """
    events = activity.where(F.col("user_id").isNotNull()).select("user_id", F.to_date(F.col("ts")).alias("day"))
    return active_users_from_days(events)


def user_days(activity: DataFrame) -> DataFrame:
    """Distinct (user, calendar day of ``ts``) pairs of events with a user."""
    return (activity.where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date(F.col("ts")).alias("day")).distinct())


def active_users_from_days(user_days: DataFrame, first: dt.date | None = None,
                           last: dt.date | None = None) -> DataFrame:
    """``active_users`` from (user_id, day) rows; repeats are collapsed by the day set.

    With ``first`` and ``last`` only those days are returned, and only pairs from
    ``first - 29`` to ``last`` are needed to make them exact; the series then
    starts 30 days early so that activity just before ``first`` is counted.
    """
    if first is not None:
        user_days = user_days.where(F.col("day").between(F.lit(first - dt.timedelta(days=29)), F.lit(last)))
    per_user = user_days.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    spans = per_user.select(F.posexplode("days").alias("i", "day"), "days").select(
        "day", F.try_element_at(F.col("days"), F.col("i") + 2).alias("next_day"))
    return _active_from_spans(spans, first, last)


def _active_from_spans(spans: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Daily, weekly and monthly actives from (active day, the user's next active day) rows."""
    events = []
    for name, width in (("dau", 1), ("wau", 7), ("mau", 30)):
        end_excl = F.least(F.coalesce(F.col("next_day"), F.date_add("day", width)), F.date_add("day", width))
        events.append(F.struct(F.lit(name).alias("w"), F.col("day").alias("at"), F.lit(1).alias("d")))
        events.append(F.struct(F.lit(name).alias("w"), end_excl.alias("at"), F.lit(-1).alias("d")))
    deltas = (spans.select(F.explode(F.array(*events)).alias("e"))
              .groupBy(F.col("e.at").alias("at"))
              .agg(*[F.sum(F.when(F.col("e.w") == n, F.col("e.d")).otherwise(0)).alias(n)
                     for n in ("dau", "wau", "mau")],
                   F.max(F.when(F.col("e.d") == 1, F.col("e.at"))).alias("active_at")))
    if first is None:
        bounds = deltas.agg(F.min("active_at").alias("lo"), F.max("active_at").alias("hi"))
    else:
        bounds = deltas.sparkSession.range(1).select(
            F.lit(first - dt.timedelta(days=30)).alias("lo"), F.lit(last).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = days.join(deltas, days.day == deltas.at, "left")
    out = series.select("day", *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("long").alias(n)
                                 for n in ("dau", "wau", "mau")])
    return out if first is None else out.where(F.col("day") >= F.lit(first))


def approx_active_users(activity: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate daily, weekly and monthly actives from HyperLogLog sketches.

    One sketch per day is built with a map-side-combined aggregate, so user-days
    are never shuffled or deduplicated. A day's sketch is then copied to the 30
    target days it counts for (days x 30 small rows) and the sketches of each
    trailing window are unioned and estimated. With ``lg_config_k=16`` the
    relative standard error is about 0.4%.
    """
    daily = (activity.where(F.col("user_id").isNotNull())
             .groupBy(F.to_date(F.col("ts")).alias("day"))
             .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sk")))
    spread = daily.select("sk", F.posexplode(F.sequence("day", F.date_add("day", 29))).alias("off", "target"))
    windows = spread.groupBy("target").agg(
        F.hll_union_agg(F.when(F.col("off") < 7, F.col("sk"))).alias("wk"),
        F.hll_union_agg("sk").alias("mo"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    est = (days.join(daily, "day", "left").join(windows, days.day == windows.target, "left"))

    def estimate(c: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.col(c)), F.lit(0)).cast("long")

    return est.select("day", estimate("sk").alias("dau"), estimate("wk").alias("wau"), estimate("mo").alias("mau"))


def connections_by_workspace(usage_fact: DataFrame) -> DataFrame:
    """Latest snapshot's active and total connections per workspace and their ratio."""
    latest = usage_fact.groupBy("workspace_id").agg(
        F.max(F.struct("snapshot_date", "active_connections", "total_connections")).alias("s"))
    a, t = F.col("s.active_connections"), F.col("s.total_connections")
    return latest.select("workspace_id", F.col("s.snapshot_date").alias("snapshot_date"),
                         a.alias("active_connections"), t.alias("total_connections"),
                         F.when(t != 0, a.cast("double") / t.cast("double")).alias("active_ratio"))


def run_volume_trend(usage_fact: DataFrame, grain: str = "month") -> DataFrame:
    """Runs per period and growth on the period before (null when that period is absent or 0).

    The period column is named ``month`` whatever the grain (week, month, quarter, year).
    """
    per_month = usage_fact.groupBy(period_start(F.col("snapshot_date"), grain).alias("month")).agg(
        F.coalesce(F.sum("recipe_runs"), F.lit(0)).cast("long").alias("runs"))
    prev = per_month.select(next_period(F.col("month"), grain).alias("p_month"), F.col("runs").alias("p_runs"))
    joined = per_month.join(prev, per_month.month == prev.p_month, "left")
    return joined.select("month", "runs", F.when(F.col("p_runs") != 0, (F.col("runs") - F.col("p_runs")).cast("double")
                                                  / F.col("p_runs").cast("double")).alias("growth"))


def workspace_adoption(usage_fact: DataFrame) -> DataFrame:
    """Per workspace and calendar month: snapshots, mean active-to-total ratios of recipes
    and connections (snapshots with a positive total), runs, and runs growth on the
    calendar month before (null when that month has no snapshots or no runs)."""
    def ratio(a: str, t: str) -> Column:
        return F.avg(F.when(F.col(t) > 0, F.col(a).cast("double") / F.col(t).cast("double")))

    per = usage_fact.groupBy("workspace_id", month_start(F.col("snapshot_date")).alias("month")).agg(
        F.count("*").alias("snapshots"),
        ratio("active_recipes", "total_recipes").alias("recipe_adoption"),
        ratio("active_connections", "total_connections").alias("connection_adoption"),
        F.coalesce(F.sum("recipe_runs"), F.lit(0)).cast("long").alias("runs"))
    prev = per.select(F.col("workspace_id").alias("p_ws"), F.add_months("month", 1).alias("p_month"),
                      F.col("runs").alias("p_runs"))
    joined = per.join(prev, (per.workspace_id == prev.p_ws) & (per.month == prev.p_month), "left")
    growth = F.when(F.col("p_runs") != 0, (F.col("runs") - F.col("p_runs")).cast("double") / F.col("p_runs").cast("double"))
    return joined.select("workspace_id", "month", "snapshots", "recipe_adoption", "connection_adoption", "runs",
                         growth.alias("runs_growth"))


def top_connectors(activity: DataFrame, k: int = 10, action: str = "recipe_run") -> DataFrame:
    """The ``k`` connectors with most runs (repeated events once), ties by name."""
    runs = (activity.where((F.col("action") == action) & F.col("connector").isNotNull())
            .select("event_id", "connector").transform(lambda df: one_row_per_key(df, ["event_id"]))
            .groupBy("connector").agg(F.count("*").alias("runs")))
    top = runs.orderBy(F.col("runs").desc(), F.col("connector").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("runs").desc(), F.col("connector").asc()))
                      .cast("int").alias("rank"), "connector", "runs")


# ----------------------------------------------------------------------------- support


def current_tickets(tickets: DataFrame) -> DataFrame:
    """The current version of each ticket, with timings and the resolved flag."""
    return ticket_timings(latest_by_key(tickets.select(*TICKET_COLUMNS), ["ticket_id"]))


def ticket_volume(current: DataFrame) -> DataFrame:
    return current.groupBy("category").agg(F.count("*").alias("tickets"),
                                           F.count_if(F.col("is_resolved")).alias("resolved"))


def first_response_percentiles(current: DataFrame, group: str = "priority") -> DataFrame:
    """Interpolated P50 and P95 of first-response minutes per group; nulls skipped.

    Spark's exact ``percentile`` keeps a count per distinct value, and minute
    values are few compared with tickets, so memory stays bounded per group.
    """
    m = F.col("first_response_minutes")
    return (current.where(m.isNotNull()).groupBy(group).agg(
        F.count("*").alias("responses"),
        F.percentile(m, F.lit(0.5)).alias("p50_minutes"),
        F.percentile(m, F.lit(0.95)).alias("p95_minutes")))


def approx_first_response_percentiles(current: DataFrame, group: str = "priority",
                                      accuracy: int = 10000) -> DataFrame:
    """P50 and P95 from a quantile sketch: returned values are data values whose rank
    is within n/accuracy of the exact rank."""
    m = F.col("first_response_minutes")
    return (current.where(m.isNotNull()).groupBy(group).agg(
        F.count("*").alias("responses"),
        F.percentile_approx(m, 0.5, accuracy).cast("long").alias("p50_minutes"),
        F.percentile_approx(m, 0.95, accuracy).cast("long").alias("p95_minutes")))


def csat_trend(current: DataFrame, grain: str = "month") -> DataFrame:
    """Mean score and responses per creation period (periods with at least one score)."""
    return (current.where(F.col("csat_score").isNotNull())
            .groupBy(period_start(F.col("created_at"), grain).alias("month"))
            .agg(F.count("*").alias("responses"), F.avg(F.col("csat_score").cast("double")).alias("avg_csat")))


def escalation_rate(current: DataFrame, escalated: Column | None = None, grain: str = "month") -> DataFrame:
    """Share of tickets per creation period meeting ``escalated`` (default: Urgent priority)."""
    if escalated is None:
        escalated = F.lower(strip_ws(F.col("priority"))).eqNullSafe(F.lit("urgent"))
    return (current.groupBy(period_start(F.col("created_at"), grain).alias("month"))
            .agg(F.count("*").alias("tickets"), F.count_if(escalated).alias("escalated"))
            .select("month", "tickets", "escalated",
                    (F.col("escalated").cast("double") / F.col("tickets").cast("double")).alias("rate")))
