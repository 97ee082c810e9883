"""Stored tables survive a stop at any step; streams and movements leave nothing out."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revlens.operators import ingest as G
from revlens.operators.dashboards import active_users_from_days, arr_movements
from revlens.operators.incremental import sync_schema
from revlens.sources import stored
from revlens.streaming.activity import update_active_users

MONTH_ROWS = "month date, n long"


def month_rows(spark, month, n):
    return spark.range(n).select(F.lit(month).cast("date").alias("month"), F.col("id").alias("n"))


@pytest.mark.parametrize("kind", ["whole", "partitioned"])
def test_a_stop_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch, kind):
    if kind == "whole":
        table = stored.StoredTable(spark, str(tmp_path))
        write = table.replace
    else:
        table = stored.PartitionedTable(spark, str(tmp_path), "month")
        write = table.overwrite_partitions
    write(month_rows(spark, dt.date(2024, 1, 1), 5))
    with monkeypatch.context() as m:
        m.setattr(stored, "_write_pointer", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            write(month_rows(spark, dt.date(2024, 1, 1), 9))
    assert table.read().count() == 5
    write(month_rows(spark, dt.date(2024, 1, 1), 9))
    assert table.read().count() == 9


def test_two_writers_of_one_version_do_not_overwrite_each_other(spark, tmp_path):
    stored._write_pointer(spark, str(tmp_path), 1, {"": "a"})
    with pytest.raises(RuntimeError):
        stored._write_pointer(spark, str(tmp_path), 1, {"": "b"})
    assert stored._read_pointer(spark, str(tmp_path)) == (1, {"": "a"})


def test_large_partitions_are_written_by_several_tasks(spark, tmp_path):
    table = stored.PartitionedTable(spark, str(tmp_path), "month")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64k")
    try:
        rows = month_rows(spark, dt.date(2024, 1, 1), 200_000).union(month_rows(spark, dt.date(2024, 2, 1), 3))
        table.overwrite_partitions(rows.repartition(8))
    finally:
        spark.conf.set(setting, before)
    files = [f.rsplit("/", 2)[1] for f in table.read().inputFiles()]
    assert files.count("_partition=2024-01-01") > 1 and files.count("_partition=2024-02-01") == 1
    assert table.read().count() == 200_003


@pytest.mark.parametrize("batches", [
    [["2024-01-29"], ["2024-02-02"]],
    [["2024-06-05"], ["2024-01-02"]],
    [["2024-01-10", "2024-03-20"], ["2024-02-01"], ["2024-07-01"]],
])
def test_streamed_active_users_equal_one_batch(spark, tmp_path, batches):
    pairs = stored.PartitionedTable(spark, f"{tmp_path}/pairs", "month")
    metric = stored.PartitionedTable(spark, f"{tmp_path}/metric", "month")

    def frame(days):
        return spark.createDataFrame([("u", dt.date.fromisoformat(d)) for d in days], "user_id string, day date")

    for days in batches:
        update_active_users(frame(days), pairs, metric)
    every = sorted(d for days in batches for d in days)
    first, last = dt.date.fromisoformat(every[0]), dt.date.fromisoformat(every[-1])
    want = active_users_from_days(frame(every), first, last)
    assert sorted(metric.read().select(want.columns).collect()) == sorted(want.collect())


def test_only_one_json_object_is_good(spark):
    ok = '{"workspace_id": "w{}\\\\", "date": "2024-01-01", "updated_at": "2024-01-01T00:00:00Z", "x": {"a": "}"}}'
    payloads = {"good": ok, "spaces": f" {ok} ", "junk": ok + " junk", "two": ok + ok, "single": ok.replace('"date"', "'date'")}
    rows = spark.createDataFrame([(k, dt.datetime(2024, 1, 1), v) for k, v in payloads.items()],
                                 "record_id string, landed_at timestamp, payload string")
    good, _ = G.quarantine_bad_records(rows)
    assert {r.record_id for r in good.collect()} == {"good", "spaces"}


def test_schema_change_never_drops_a_value(spark):
    old = spark.createDataFrame([("1",), (None,)], "v string")
    target = spark.createDataFrame([], "v int").schema
    assert [r.v for r in sync_schema(old, target).collect()] == [1, None]
    with pytest.raises(Exception, match="a stored value of v is no int"):
        sync_schema(spark.createDataFrame([("12,50",)], "v string"), target).collect()


def test_movements_add_up_with_negative_contracts(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    rows = [("a", m, Decimal(v)) for m, v in zip(months, (-5, -9, 4, 6, -1))]
    fact = spark.createDataFrame(rows, "account_id string, arr_month date, arr_usd decimal(18,6)")
    got = arr_movements(fact, months[0], months[-1]).orderBy("month").collect()
    assert [r.net_change_arr for r in got] == [12 * v for v in (-5, -4, 13, 2, -7)]
    for r in got:
        assert r.new_arr + r.expansion_arr + r.contraction_arr + r.churned_arr + r.credit_arr == r.net_change_arr
