"""User sessions kept current as activity events stream in.

A session is a run of one user's events with less than 30 minutes between
neighbours. A late event can extend an old session or link two, so closed
sessions are never final. The stream therefore keeps two tables by calendar week:
each event once, and the sessions within the week, which are worked out anew for
the weeks that a batch touches. Sessions that cross from one week into the next
are linked when the result is read.

Most events arrive soon after they happen and touch the current week alone. Those
that arrive more than ``LATENESS`` after it would make every batch rewrite old
weeks, so the stream puts them into a correction table. A second stream, with a
checkpoint of its own, brings all new corrections into their weeks in one go.
Every step gives the same tables when it is repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import epoch_micros
from revlens.functions.versions import one_row_per_key
from revlens.sources.stored import AppendOnlyTable, PartitionedTable
from revlens.streaming import file_stream, run_available
from revlens.streaming.activity import ACTIVITY_SCHEMA

GAP = "30 minutes"
LATENESS = "2 hours"
_RESULT = ("user_id string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, "
           "recipe_runs bigint, workspaces bigint")


def link_sessions(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join parts of sessions of the same ``keys`` that lie less than ``GAP`` apart.

    Parts (session_start, session_end, events, recipe_runs, workspaces as a set)
    must not overlap.
    """
    order = ", ".join(keys)
    numbered = parts.withColumn("_new", F.expr(
        f"coalesce(session_start >= lag(session_end) OVER (PARTITION BY {order} ORDER BY session_start)"
        f" + INTERVAL {GAP}, true)")).withColumn("_session", F.expr(
            f"count_if(_new) OVER (PARTITION BY {order} ORDER BY session_start)"))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("recipe_runs").alias("recipe_runs"),
        F.array_distinct(F.flatten(F.collect_list("workspaces"))).alias("workspaces")).drop("_session")


def week_sessions(events: DataFrame) -> DataFrame:
    """Sessions of distinct ``events`` within their weeks.

    Events in the same half-hour slot always share a session. They are counted per
    slot before anything is ordered, so a user with very many events costs no
    task more than 336 rows a week. The sessions lie together by week.
    """
    slots = events.groupBy("week", "user_id", F.window("ts", GAP)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"),
        F.count_if(F.col("action") == "recipe_run").alias("recipe_runs"),
        F.collect_set("workspace_id").alias("workspaces"))
    return link_sessions(slots.drop("window").repartitionByRange("week", "user_id"), ["week", "user_id"])


def merge_events(new: DataFrame, events: PartitionedTable, sessions: PartitionedTable) -> None:
    """Store the events of ``new`` that are not stored yet, and renew the sessions of their weeks.

    Rows are dealt by ranges of weeks, which serves to find repeated events, to link
    sessions and to write the weeks, so they move once and not once for each.
    """
    tagged = new.withColumn("week", F.trunc("ts", "week"))
    weeks = events.partitions_of(tagged)
    if not weeks:
        return
    if events.exists():
        tagged = events.read(weeks).select(tagged.columns).unionByName(tagged)
    dealt = tagged.repartitionByRange("week", "event_id")
    events.overwrite_partitions(one_row_per_key(dealt, ["event_id", "week"]), arranged=True)
    sessions.overwrite_partitions(week_sessions(events.read(weeks)), arranged=True)


def user_sessions_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                         base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the available activity files and corrections; returns all sessions known by then.

    Events without a user are left out, and a repeated event counts once.
    """
    events, sessions = (PartitionedTable(spark, f"{root}/{name}", "week") for name in ("session_events", "week_sessions"))
    corrections = AppendOnlyTable(spark, f"{root}/session_corrections")

    def handle(batch: DataFrame, batch_id: int) -> None:
        used = batch.where(F.col("user_id").isNotNull()).withColumn(
            "_late", F.coalesce(F.timestamp_micros(epoch_micros(F.col("ts"))) + F.expr(f"INTERVAL {LATENESS}")
                                < F.col("received_at"), F.lit(False)))
        kept = ["event_id", "user_id", "workspace_id", "action", "ts"]
        used.where("_late").select(kept).write.mode("append").parquet(corrections.path)
        merge_events(used.where("not _late").select(kept), events, sessions)

    run_available(file_stream(spark, source, ACTIVITY_SCHEMA, base_path, max_files_per_trigger), handle,
                  f"{checkpoint}/events", "user_sessions_stream")
    if corrections.exists():
        run_available(file_stream(spark, corrections.path, corrections.read().schema),
                      lambda batch, _: merge_events(batch, events, sessions), f"{checkpoint}/corrections",
                      "user_session_corrections")
    if not sessions.exists():
        return spark.createDataFrame([], _RESULT)
    return link_sessions(sessions.read().drop("week"), ["user_id"]).withColumn(
        "workspaces", F.size("workspaces").cast("long"))
