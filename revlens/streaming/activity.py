"""Daily, weekly and monthly active users kept current as activity events stream in.

Exact distinct counts cannot be kept by a streaming aggregation, so the stream
keeps the compact table of distinct (user, day) pairs instead, partitioned by
month. Each micro-batch merges its new pairs into their months (late events
land on the day of their ``ts``) and recomputes only the metric months that the
new days can change: from the month of the earliest new day through 29 days
after the latest, and any gap between them and the days known before. Both tables are rewritten
only in those months, so a batch costs what it touches, not the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators.dashboards import active_users_from_days, user_days
from revlens.sources.stored import PartitionedTable
from revlens.streaming import file_stream, run_available

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("workspace_id", T.StringType()), T.StructField("connector", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampType())])


def _month_end(d: dt.date) -> dt.date:
    nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def update_active_users(new_pairs: DataFrame, pairs: PartitionedTable, metric: PartitionedTable) -> None:
    """Merge new (user, day) pairs and refresh the metric months they can change."""
    bounds = new_pairs.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds["lo"] is None:
        return
    lo, hi = bounds["lo"], bounds["hi"]
    tagged = new_pairs.withColumn("month", F.trunc("day", "month"))
    if pairs.exists():
        months = pairs.partitions_of(tagged)
        old = pairs.read().where(F.col("month").isin(months)).select("user_id", "day", "month")
        tagged = old.unionByName(tagged).distinct()
    pairs.overwrite_partitions(tagged)
    r_lo, r_hi = lo, hi + dt.timedelta(days=29)
    last = hi
    if metric.exists():
        # Days without activity between the known range and the new days get rows too.
        seen = metric.read().agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
        if hi < seen["a"]:
            r_hi = max(r_hi, seen["a"])
        r_lo, last = min(lo, seen["b"] + dt.timedelta(days=1)), max(hi, seen["b"])
        first = min(lo, seen["a"])
    else:
        first = lo
    r_lo = max(dt.date(r_lo.year, r_lo.month, 1), first)
    r_hi = min(_month_end(r_hi), last)
    since = r_lo - dt.timedelta(days=29)
    window = (pairs.read().where(F.col("month").between(F.lit(dt.date(since.year, since.month, 1)), F.lit(r_hi)))
              .select("user_id", "day"))
    fresh = active_users_from_days(window, r_lo, r_hi).withColumn("month", F.trunc("day", "month"))
    metric.overwrite_partitions(fresh)


def active_users_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                        base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process available activity files; returns the current metric table."""
    pairs = PartitionedTable(spark, f"{root}/active_user_days", "month")
    metric = PartitionedTable(spark, f"{root}/active_users", "month")
    stream = file_stream(spark, source, ACTIVITY_SCHEMA, base_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_active_users(user_days(batch), pairs, metric)

    run_available(stream, handle, checkpoint, "active_users_stream")
    if not metric.exists():
        return spark.createDataFrame([], "day date, dau bigint, wau bigint, mau bigint")
    return metric.read().select("day", "dau", "wau", "mau")
