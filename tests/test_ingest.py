"""Usage ingestion: quarantine reasons, keep-latest upserts, batching and restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from revlens.operators import ingest as G
from revlens.session import run_dir
from revlens.sources.tables import read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def payload(**kw):
    base = {"workspace_id": "W1", "account_id": "A", "date": "2024-01-01", "active_recipes": 1, "total_recipes": 2,
            "active_connections": 3, "total_connections": 4, "recipe_runs": 5, "updated_at": "2024-01-02T00:00:00Z"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


# Made-up landed records for the test, several of them deliberately broken.
RECORDS = [
    ("r1", T0, payload()),
    ("r2", T0 + dt.timedelta(hours=1), payload(active_recipes=9, updated_at="2024-01-03T00:00:00Z")),
    ("r3", T0 + dt.timedelta(days=1), payload(active_recipes=7, updated_at="2024-01-03T00:00:00Z")),
    ("r3", T0 + dt.timedelta(days=1), payload(active_recipes=7, updated_at="2024-01-03T00:00:00Z")),
    ("r4", T0 + dt.timedelta(days=1), payload(workspace_id=...)),
    ("r5", T0 + dt.timedelta(days=1), payload(workspace_id="")),
    ("r6", T0 + dt.timedelta(days=2), payload(recipe_runs="12")),
    ("r7", T0 + dt.timedelta(days=2), payload(recipe_runs=1.5)),
    ("r8", T0 + dt.timedelta(days=2), payload()[:30]),
    ("r9", T0 + dt.timedelta(days=2), ""),
    ("r10", T0 + dt.timedelta(days=2), None),
    ("r11", T0 + dt.timedelta(days=3), payload(date="2024-02-30")),
    ("r12", T0 + dt.timedelta(days=3), payload(updated_at="yesterday")),
    ("r13", T0 + dt.timedelta(days=3), "[1, 2]"),
    ("r14", T0 + dt.timedelta(days=3), payload(workspace_id="W2", active_recipes=None, total_recipes=...)),
    ("r15", T0 + dt.timedelta(days=4), payload(active_recipes=1, updated_at="2024-01-01T00:00:00Z")),
]
GOOD = {"r1", "r2", "r3", "r14", "r15"}


def records(spark):
    return spark.createDataFrame(RECORDS, "record_id string, landed_at timestamp, payload string")


def test_quarantine_splits_good_and_bad(spark):
    good, bad = G.quarantine_bad_records(records(spark))
    assert {r.record_id for r in good.collect()} == GOOD
    reasons = {r.record_id: r.reason for r in bad.collect()}
    assert set(reasons) == {f"r{i}" for i in range(4, 14)} and all(reasons.values())
    w2 = good.where("record_id = 'r14'").first()
    assert w2.active_recipes is None and w2.total_recipes is None and w2.recipe_runs == 5


def expected_recipes():
    best = {}
    for rid, _, p in RECORDS:
        if rid in GOOD:
            d = json.loads(p)
            key = (d["workspace_id"], d["date"])
            cand = (d["updated_at"], rid, d.get("active_recipes"), d.get("total_recipes"))
            best[key] = max(best.get(key, cand), cand)
    return {k: (v[2], v[3]) for k, v in best.items()}


def test_batches_restarts_and_one_pass_agree(spark):
    one = G.UsageStore(spark, run_dir(spark, "ingest_one"))
    G.ingest_usage(records(spark), one)
    daily = G.UsageStore(spark, run_dir(spark, "ingest_daily"))
    results = G.ingest_usage(records(spark), daily, batch_days=1)
    assert len([r for r in results if r["loaded"] + r["rejected"]]) == 5
    audit_rows = daily.control.read().count()
    G.load_usage_batch(records(spark), daily, apply_mark=False)
    assert daily.control.read().count() == audit_rows
    a = {(r.workspace_id, r.date.isoformat()): (r.active_recipes, r.total_recipes) for r in G.recipes_view(one).collect()}
    b = {(r.workspace_id, r.date.isoformat()): (r.active_recipes, r.total_recipes) for r in G.recipes_view(daily).collect()}
    assert a == b == expected_recipes()
    assert G.recipes_view(daily).count() == len(expected_recipes())
    conns = {(r.workspace_id, r.date.isoformat()): (r.active_connections, r.total_connections)
             for r in G.connections_view(daily).collect()}
    assert set(conns) == set(expected_recipes()) and conns[("W1", "2024-01-01")] == (3, 4)
    control = daily.control.read().where(F.col("loaded") + F.col("rejected") > 0)
    assert control.count() >= 5 and daily.mark() == max(r[1] for r in RECORDS).replace(tzinfo=None)
    assert daily.quarantine.read().count() == 10


def test_stream_equals_batch_load_on_the_landing_table(spark, sf001):
    from revlens.plans.ingest import ingest_usage, ingest_usage_stream
    a = ingest_usage(spark, sf001)
    b = ingest_usage_stream(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.select("workspace_id", "date").distinct().count()
    assert read_table(spark, sf001, "usage_landing").count() > a.count()


def test_parsing_and_days_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Made-up landed records for the test.
    rows = [("z1", dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc), payload(updated_at="2024-01-02T00:00:00")),
            ("z2", dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc), payload(updated_at="2024-01-02T01:00:00+01:00"))]
    df = spark.createDataFrame(rows, "record_id string, landed_at timestamp, payload string")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = {r.record_id: (r.updated_at_utc, r.day) for r in G.parse_landed(df).select(
                "record_id", F.unix_seconds("updated_at").alias("updated_at_utc"),
                G.utc_day(F.col("landed_at")).alias("day")).collect()}
            assert got == {"z1": (1704153600, dt.date(2024, 1, 1)), "z2": (1704153600, dt.date(2024, 1, 1))}, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


# Made-up payloads: the fields of a good record with something odd around or within them.
@pytest.mark.parametrize("text, good", [
    (payload(meta={"a": {"b": {"c": [{"d": "}"}]}}}), True),
    (payload(tags=[{"a": 1}, {"a": [2, {}]}]), True),
    ("  " + payload() + "\n", True),
    (payload(workspace_id='a "quoted" one'), True),
    (payload(workspace_id=5, meta={"workspace_id": "W1"}), False),
    (payload(workspace_id=..., meta={"workspace_id": "W1"}), False),
    (payload(workspace_id={"workspace_id": "W1"}), False),
    (payload(meta={"a": float("nan")}), False),
    *[(payload() + rest, False) for rest in ("x", "]", "}", "{}", ",", ", 1", ",0]", "],0]", "]}")],
])
def test_any_json_object_is_accepted_and_nothing_else(spark, text, good):
    rows = spark.createDataFrame([("r", T0, text)], "record_id string, landed_at timestamp, payload string")
    assert G.quarantine_bad_records(rows)[not good].count() == 1
