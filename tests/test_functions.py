import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from revlens.functions import boundary_diff, cents_to_dollars, collapse_ws, div0, dollars_to_cents, latest_by_key, strip_ws
from revlens.functions.ranking import global_rank


def test_boundary_diff_counts_crossed_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 59, 59), dt.datetime(2024, 1, 1, 11, 0, 1)),
                                (dt.datetime(2024, 1, 31, 23, 0), dt.datetime(2024, 2, 1, 1, 0)),
                                (dt.datetime(2024, 1, 1, 11, 0, 1), dt.datetime(2024, 1, 1, 10, 59, 59)),
                                (None, dt.datetime(2024, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(*[boundary_diff(u, F.col("a"), F.col("b")).alias(u)
                       for u in ("minute", "hour", "day", "month")]).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 0), (120, 2, 1, 1), (-1, -1, 0, 0), (None, None, None, None)]


def test_div0_and_money_helpers(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 0), (None, 0), (Decimal("10.00"), 4), (Decimal("-1.005"), 1)],
                               "v decimal(18,3), d int")
    out = df.select(div0(F.col("v"), F.col("d")).alias("q"), dollars_to_cents(F.col("v")).alias("c")).collect()
    assert [float(r.q) if r.q is not None else None for r in out] == [0.0, None, 2.5, -1.005]
    assert [r.c for r in out] == [1000, None, 1000, -101]
    back = spark.createDataFrame([(12345,), (-5,), (None,)], "c long").select(cents_to_dollars(F.col("c")).alias("d"))
    assert [r.d for r in back.collect()] == [Decimal("123.45"), Decimal("-0.05"), None]


def test_white_space_helpers_cover_unicode_and_separators(spark):
    df = spark.createDataFrame([(" \x1c a \t b\x1f\n",)], "s string")
    row = df.select(strip_ws(F.col("s")).alias("s"), collapse_ws(strip_ws(F.col("s"))).alias("c")).first()
    assert row.s == "a \t b" and row.c == "a b"


def test_latest_by_key_orders_nulls_lowest_and_breaks_ties_by_columns(spark):
    rows = [("k1", dt.date(2024, 1, 1), "a", None), ("k1", dt.date(2024, 1, 2), "b", None),
            ("k1", None, "z", "z"), ("k2", dt.date(2024, 1, 1), "a", None), ("k2", dt.date(2024, 1, 1), "a", "x"),
            ("k3", None, "a", None), ("k3", None, None, "y")]
    df = spark.createDataFrame(rows, "id string, updated_at date, v string, w string")
    got = {r.id: (r.v, r.w) for r in latest_by_key(df, ["id"]).collect()}
    assert got == {"k1": ("b", None), "k2": ("a", "x"), "k3": ("a", None)}


def test_global_rank_is_dense_and_follows_order(spark):
    rows = [(i, f"id{i:04d}", i % 7 == 0) for i in range(500)]
    df = spark.createDataFrame(rows, "score int, id string, flag boolean").withColumn("score", F.col("score") % 13)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()], "rank", 5,
                         extra_counts={"flagged": F.col("flag")}, total_name="total").collect()
    expected = sorted(((r.score, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 501))
    assert [(r.score, r.id) for r in by_rank] == expected
    assert {r.total for r in ranked} == {500} and {r.flagged for r in ranked} == {sum(1 for r in rows if r[2])}
