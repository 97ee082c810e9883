"""Stored daily users: who was active in which workspace on which day.

The table is far smaller than the events and answers distinct-user questions for any
range of days and any set of workspaces exactly, which stored counts can't: the
users of two workspaces or two months overlap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import month_start
from revlens.sources.stored import PartitionedTable


def store_user_days(activity: DataFrame, table: PartitionedTable) -> DataFrame:
    """Add the users of ``activity`` to a table partitioned by ``month`` and return the stored rows.

    Rows are (workspace_id, day, user_id, month), each once. Loading events again
    changes nothing, and only months with events in ``activity`` are written anew.
    """
    days = (activity.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("workspace_id", F.col("ts").cast("date").alias("day"), "user_id").distinct()
            .withColumn("month", month_start(F.col("day"))))
    if table.exists():
        months = table.partitions_of(days)
        days = table.read(months).unionByName(days).distinct()
    table.overwrite_partitions(days)
    return table.read() if table.exists() else days


def distinct_users(days: DataFrame, first: dt.date, last: dt.date, workspaces: Sequence[str] | None = None) -> int:
    """Users active from ``first`` through ``last``, in any of ``workspaces`` or in all."""
    chosen = days.where(F.col("month").between(month_start(F.lit(first)), F.lit(last)) & F.col("day").between(first, last))
    if workspaces is not None:
        chosen = chosen.where(F.col("workspace_id").isin(list(workspaces)))
    return chosen.agg(F.count_distinct("user_id")).first()[0]


def workspace_accounts(usage_fact: DataFrame) -> DataFrame:
    """The account of each workspace: that of its latest snapshot which names one."""
    return (usage_fact.where(F.col("account_id").isNotNull()).groupBy("workspace_id")
            .agg(F.max(F.struct("snapshot_date", "account_id"))["account_id"].alias("account_id")))


def active_users_by_account(days: DataFrame, accounts: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Distinct users per account and month, over the trailing months and since the first event.

    ``accounts`` maps workspace_id to account_id; workspaces without one share a null
    account. Each account has rows from its first month with users through the last
    month of the table. A user counts once per account, in however many workspaces.

    Each user's active months are one small set per account. What a month adds to the
    three counts follows from it and the user's next active month, so no user is
    counted by comparing months with each other.
    """
    user_months = (days.select("workspace_id", "user_id", "month").distinct().join(accounts, "workspace_id", "left")
                   .groupBy("account_id", "user_id").agg(F.array_sort(F.collect_set("month")).alias("months")))
    active = user_months.select("account_id", F.posexplode("months").alias("i", "month"), "months")
    # An active month covers itself and the months whose window it falls in, up to the next active one.
    following = F.try_element_at("months", F.col("i") + 2)
    until = F.least(F.add_months("month", trailing_months), following)
    changes = active.select("account_id", F.explode(F.array(
        F.struct(F.col("month").alias("month"), F.lit(1).alias("users"), F.lit(1).alias("recent"), (F.col("i") == 0).cast("int").alias("new")),
        F.struct(until.alias("month"), F.lit(0).alias("users"), F.lit(-1).alias("recent"), F.lit(0).alias("new")))).alias("c"))
    monthly = changes.groupBy("account_id", "c.month").agg(
        F.sum("c.users").alias("users"), F.sum("c.recent").alias("recent"), F.sum("c.new").alias("new"))
    # One row per account and month from here on.
    last = days.agg(F.max("month").alias("last"))
    spans = (monthly.where("users > 0").groupBy("account_id").agg(F.min("month").alias("first")).join(F.broadcast(last))
             .select("account_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    empty = [F.lit(0).cast("long").alias(c) for c in ("users", "recent", "new")]
    filled = (monthly.select("account_id", "month", "users", "recent", "new", F.lit(False).alias("asked"))
              .unionByName(spans.select("account_id", "month", *empty, F.lit(True).alias("asked")))
              .groupBy("account_id", "month").agg(*(F.sum(c).alias(c) for c in ("users", "recent", "new")),
                                                  F.bool_or("asked").alias("asked")))
    by_month = Window.partitionBy("account_id").orderBy("month")
    return (filled.select("account_id", "month", F.col("users").alias("active_users"),
                          F.sum("recent").over(by_month).alias(f"active_users_{trailing_months}m"),
                          F.sum("new").over(by_month).alias("active_users_to_date"), "asked")
            .where("asked").drop("asked"))
