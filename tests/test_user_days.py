"""Stored daily users and duplicate companies on small tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from revlens.operators import linkage as K
from revlens.operators import user_days as U
from revlens.sources.stored import PartitionedTable

EVENTS = [("w1", "ann", "2024-01-30"), ("w1", "ann", "2024-01-30"), ("w2", "ann", "2024-01-31"), ("w2", "bob", "2024-02-01"),
          ("w1", None, "2024-02-01"), ("w3", "ann", "2024-02-02"), ("w2", "ann", "2024-05-09"), ("w3", "eve", "2024-06-30")]


def events(spark, rows):
    return spark.createDataFrame(rows, "workspace_id string, user_id string, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_stored_days_answer_any_range_and_workspaces(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "month")
    U.store_user_days(events(spark, EVENTS[:3]), table)
    days = U.store_user_days(events(spark, EVENTS), table)
    assert days.count() == 6
    january, june = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    assert U.distinct_users(days, january, june) == 3
    assert U.distinct_users(days, january, june, ["w1", "w2"]) == 2
    assert U.distinct_users(days, dt.date(2024, 1, 31), dt.date(2024, 2, 1), ["w1"]) == 0
    accounts = spark.createDataFrame([("w1", "A"), ("w2", "A")], "workspace_id string, account_id string")
    got = {(r[0], r[1].month): tuple(r[2:]) for r in U.active_users_by_account(days, accounts).collect()}
    assert got == {("A", 1): (1, 1, 1), ("A", 2): (1, 2, 2), ("A", 3): (0, 2, 2), ("A", 4): (0, 1, 2), ("A", 5): (1, 1, 2),
                   ("A", 6): (0, 1, 2), (None, 2): (1, 1, 1), (None, 3): (0, 1, 1), (None, 4): (0, 1, 1), (None, 5): (0, 0, 1),
                   (None, 6): (1, 1, 2)}


def test_smallest_linked_reaches_the_end_of_a_chain(spark):
    links = spark.range(40).selectExpr("lpad(id, 3, '0') as a", "lpad(id + 1, 3, '0') as b").where("a <> '020'")
    got = {r["id"]: r["entity_id"] for r in K.smallest_linked(links).collect()}
    assert set(got.values()) == {"000", "021"} and got["020"] == "000" and got["040"] == "021"


def test_match_chances_separate_two_kinds_of_pairs():
    draw = np.random.default_rng(4)
    equal = draw.random((300, 6)) < 0.95
    other = draw.random((5000, 6)) < 0.15
    levels = np.vstack([equal, other]).astype(int)
    levels[draw.random(levels.shape) < 0.1] = -1
    chances = K.match_chances(levels, np.ones(len(levels)))
    assert (chances[:300] > 0.5).mean() > 0.94 and (chances[300:] > 0.5).mean() < 0.01


def test_records_with_missing_fields_do_not_meet(spark):
    fields = "record_id string, account_name string, created_at date, industry string, employee_count long, " \
             "billing_country string, billing_state string, account_type string, annual_revenue_usd long, owner_id string"
    day = dt.date(2024, 1, 1)
    rows = [(str(i), None, day, None, None, None, None, None, None, None) for i in range(5)]
    got = K.duplicate_accounts(spark.createDataFrame(rows, fields)).collect()
    assert sorted((r[0], r[1]) for r in got) == [(str(i), str(i)) for i in range(5)]
    assert K.duplicate_accounts(spark.createDataFrame([], fields)).count() == 0
