"""Streams over several landing files equal the batch jobs, and resume after a stop."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.operators import dashboards as D
from revlens.session import run_dir
from revlens.sources.tables import read_table
from revlens.streaming.activity import active_users_stream


def land_in_parts(df, folder, column, parts):
    """Write ``df`` as ``parts`` files ordered by ``column``, one at a time, into ``folder``."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(column)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def test_active_users_stream_resumes_and_matches_batch(spark, sf001):
    activity = read_table(spark, sf001, "user_activity")
    root = run_dir(spark, "stream_test")
    src = f"{root}/landing"
    land_in_parts(activity.where(F.col("received_at") < "2024-07-01"), src, "received_at", 2)
    active_users_stream(spark, src, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    land_in_parts(activity.where(F.col("received_at") >= "2024-07-01"), src, "received_at", 2)
    got = active_users_stream(spark, src, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    want = D.active_users(activity)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_late_days_refresh_only_their_months(spark, sf001):
    from revlens.sources.stored import PartitionedTable
    from revlens.streaming.activity import update_active_users
    activity = read_table(spark, sf001, "user_activity")
    pairs_all = D.user_days(activity)
    root = run_dir(spark, "late_days")
    pairs = PartitionedTable(spark, f"{root}/pairs", "month")
    metric = PartitionedTable(spark, f"{root}/metric", "month")
    update_active_users(pairs_all.where(F.dayofmonth("day") % 3 != 0), pairs, metric)
    update_active_users(pairs_all.where(F.dayofmonth("day") % 3 == 0), pairs, metric)
    got = metric.read().select("day", "dau", "wau", "mau")
    want = D.active_users(activity)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_sessions_link_whatever_the_order_of_arrival(spark):
    """Made-up events, delivered in three files: late ones extend and link sessions, across weeks too."""
    from revlens.streaming.activity import ACTIVITY_SCHEMA
    from revlens.streaming.sessions import user_sessions_stream
    at = dt.datetime.fromisoformat
    sunday, monday = "2024-03-03 23:", "2024-03-04 00:"
    events = [  # id, user, workspace, action, happened, hours until it is received
        [(1, "u", "A", "login", sunday + "40:00", 0), (2, "u", "B", "recipe_run", monday + "09:59.999999", 0),
         (3, "u", "A", "recipe_run", monday + "40:00", 0), (9, None, "A", "login", monday + "40:00", 0)],
        [(4, "v", "A", "login", monday + "00:00", 0), (5, "v", "A", "login", monday + "30:00", 0),
         (3, "u", "A", "recipe_run", monday + "40:00", 0)],
        [(6, "u", "C", "recipe_edit", monday + "20:00", 90), (7, "v", "A", "login", sunday + "30:00.000001", 0)]]
    root = run_dir(spark, "session_test")
    for number, part in enumerate(events):
        rows = [(i, u, w, None, a, at(t), at(t).replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=h))
                for i, u, w, a, t, h in part]
        spark.createDataFrame(rows, ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        got = user_sessions_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/ck")
        if number == 0:
            assert sorted(r["events"] for r in got.collect()) == [1, 2]
    assert spark.read.parquet(f"{root}/out/session_corrections").count() == 1
    assert sorted(map(tuple, got.collect())) == [
        ("u", at(sunday + "40:00"), at(monday + "40:00"), 4, 2, 3),
        ("v", at(sunday + "30:00.000001"), at(monday + "00:00"), 2, 0, 1),
        ("v", at(monday + "30:00"), at(monday + "30:00"), 1, 0, 1)]


def test_weeks_are_written_without_moving_their_rows_again(spark):
    """Made-up events of two weeks; the plans are those of the rows that get written."""
    from revlens.streaming.sessions import merge_events
    written = []

    class Table:
        def __init__(self, rows=None):
            self.rows = rows

        def partitions_of(self, df):
            return [r[0] for r in df.select("week").distinct().collect()]

        def exists(self):
            return False

        def read(self, weeks):
            return self.rows

        def overwrite_partitions(self, df, arranged=False):
            assert arranged
            self.rows = df
            written.append(df._jdf.queryExecution().executedPlan().toString())

    at = dt.datetime.fromisoformat
    new = spark.createDataFrame([(i, "u", "A", "login", at(f"2024-03-{1 + i:02} 10:00:00")) for i in range(9)],
                                "event_id long, user_id string, workspace_id string, action string, ts timestamp_ntz")
    merge_events(new, Table(), Table())
    assert written[0].count("Exchange") == 1 and "rangepartitioning" in written[0]
