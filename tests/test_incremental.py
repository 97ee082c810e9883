"""Incremental loads: cut-offs, schema alignment, idempotent upserts and refresh equals rebuild."""

import datetime as dt
from decimal import Decimal

from revlens.operators import incremental as I
from revlens.operators import marts as M
from revlens.session import run_dir
from revlens.sources.stored import KeyedTable, PartitionedTable, StoredTable
from revlens.sources.tables import read_table

D = dt.date


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_changed_since_excludes_the_cutoff_and_loads_all_on_empty(spark):
    df = spark.createDataFrame([(1, D(2024, 6, 27)), (2, D(2024, 6, 28)), (3, D(2024, 7, 1))], "id int, updated_at date")
    assert [r.id for r in I.changed_since(df, D(2024, 6, 30), 3).collect()] == [2, 3]
    assert [r.id for r in I.changed_since(df, D(2024, 6, 30), 0).collect()] == [3]
    assert I.changed_since(df, I.high_water_mark(df.where("id > 5")), 3).count() == 3


def test_sync_schema_adds_drops_and_retypes(spark):
    old = spark.createDataFrame([("k", "12.50", "x")], "id string, amount string, dropped string")
    new = spark.createDataFrame([("k", Decimal("1.00"), "n")], "id string, amount decimal(18,2), added string")
    aligned = I.sync_schema(old, new.schema)
    assert aligned.columns == ["id", "amount", "added"]
    assert aligned.first().asDict() == {"id": "k", "amount": Decimal("12.50"), "added": None}


def test_upsert_is_idempotent_and_never_deletes(spark):
    target = spark.createDataFrame([("a", 1, D(2024, 1, 1)), ("b", 1, D(2024, 1, 1))], "id string, v int, updated_at date")
    delta = spark.createDataFrame([("b", 2, D(2024, 2, 1)), ("b", 3, D(2024, 3, 1)), ("c", 1, D(2024, 3, 1))],
                                  "id string, v int, updated_at date")
    once = I.upsert_by_key(target, delta, ["id"])
    twice = I.upsert_by_key(once, delta, ["id"])
    assert sorted((r.id, r.v) for r in once.collect()) == [("a", 1), ("b", 3), ("c", 1)]
    assert same(once, twice)


def test_opportunity_and_arr_refresh_equal_full_rebuild(spark, sf001):
    opps, accounts, leads = (read_table(spark, sf001, n) for n in ("opportunities", "accounts", "leads"))
    contracts = read_table(spark, sf001, "contracts")
    cut = D(2024, 6, 30)
    t = KeyedTable(spark, f"{run_dir(spark, 'test_opps')}/t", ["opportunity_id"])
    I.refresh_fct_opportunities(opps.where(opps.updated_at <= cut), accounts, leads, t)
    got = I.refresh_fct_opportunities(opps, accounts, leads, t).drop("loaded_at")
    assert same(got.select(*[c for c in M.FCT_OPPORTUNITY_COLUMNS if c != "loaded_at"]),
                M.fct_opportunities(opps, accounts, leads).drop("loaded_at"))
    a = PartitionedTable(spark, f"{run_dir(spark, 'test_arr')}/t", "arr_month")
    for run_date in (D(2024, 1, 31), D(2024, 6, 30), D(2025, 3, 31)):
        got = I.refresh_fct_arr(contracts.where(contracts.updated_at <= run_date), accounts, a, run_date)
    cols = [c for c in M.FCT_ARR_COLUMNS if c != "loaded_at"]
    assert same(got.select(*cols), M.fct_arr(contracts, accounts, D(2025, 3, 31)).select(*cols))


def test_arr_refresh_replaces_a_shortened_contract(spark):
    schema = ("contract_id string, account_id string, opportunity_id string, contract_name string, contract_status string, "
              "start_date date, end_date date, total_contract_value decimal(18,2), created_at date, updated_at date, "
              "is_deleted boolean")
    accounts = spark.createDataFrame([], "account_id string, account_name string, account_type string, industry string, "
                                         "employee_count bigint, billing_country string, billing_state string, "
                                         "annual_revenue_usd decimal(18,2), owner_id string, created_at date, "
                                         "updated_at date, is_deleted boolean")
    v1 = [("c", "A", None, "c", "Activated", D(2023, 1, 1), D(2025, 1, 1), Decimal(2400), D(2023, 1, 1), D(2023, 1, 1), False)]
    v2 = [("c", "A", None, "c", "Activated", D(2023, 1, 1), D(2024, 1, 1), Decimal(1200), D(2023, 1, 1), D(2024, 6, 1), False)]
    t = PartitionedTable(spark, f"{run_dir(spark, 'test_short')}/t", "arr_month")
    I.refresh_fct_arr(spark.createDataFrame(v1, schema), accounts, t, D(2024, 3, 31))
    got = I.refresh_fct_arr(spark.createDataFrame(v2, schema), accounts, t, D(2025, 3, 31))
    assert got.count() == 12 and {r.arr_usd for r in got.collect()} == {Decimal(100)}


def test_accounts_are_never_broadcast_to_contracts(spark, sf001):
    """Every refresh would send all of them through Spark's driver again."""
    contracts, accounts = read_table(spark, sf001, "contracts"), read_table(spark, sf001, "accounts")
    plan = M.with_account_context(contracts, accounts)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_stored_table_switches_versions_atomically(spark):
    t = StoredTable(spark, f"{run_dir(spark, 'test_versions')}/t")
    assert not t.exists()
    first = t.replace(spark.range(3))
    second = t.replace(spark.range(5))
    assert first.count() == 3 and second.count() == 5 and t.read().count() == 5


def test_partitioned_table_rewrites_only_touched_partitions(spark):
    from pyspark.sql import functions as F
    t = PartitionedTable(spark, f"{run_dir(spark, 'test_parts')}/t", "m")
    assert not t.exists()
    t.overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "m int, v string"))
    t.overwrite_partitions(spark.createDataFrame([(2, "c")], "m int, v string"))
    assert t.exists()
    assert sorted((r.m, r.v) for r in t.read().collect()) == [(1, "a"), (2, "c")]
    assert t.partitions_of(t.read().where(F.col("m") > 1)) == [2]


def test_refreshes_continue_from_a_full_build(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("opportunities", "accounts", "leads", "contracts", "platform_usage")}
    cut, as_of, root = D(2024, 6, 30), D(2025, 3, 31), run_dir(spark, "test_resume")

    def run(seen, accounts, full):
        o, c, u = (seen(t[n]) for n in ("opportunities", "contracts", "platform_usage"))
        return I.refresh_revenue_facts(o, accounts, t["leads"], c, u, root, as_of, full_refresh=full)

    older_accounts = t["accounts"].where(t["accounts"].updated_at <= cut)
    run(lambda df: df.where(df.updated_at <= cut), older_accounts, True)
    resumed = run(lambda df: df, t["accounts"], False)
    rebuilt = run(lambda df: df, t["accounts"], True)
    changes = I.revenue_fact_changes(resumed, rebuilt).collect()
    assert {r.fact for r in changes} == set(I.REVENUE_FACTS)
    assert sum(r.changed for r in changes if r.fact == "fct_opportunities") > 0
    assert all(r.changed == r.added == r.removed == 0 for r in changes if r.fact == "fct_platform_usage")
    again = run(lambda df: df, t["accounts"], True)
    assert all(r.changed == r.added == r.removed == 0 for r in I.revenue_fact_changes(rebuilt, again).collect())
    columns = [c for c in M.FCT_ARR_COLUMNS if c != "loaded_at"]
    assert same(again["fct_arr"].select(*columns), M.fct_arr(t["contracts"], t["accounts"], as_of).select(*columns))


def test_new_source_columns_reach_the_opportunity_fact(spark, sf001):
    from pyspark.sql import functions as F
    opps, accounts, leads = (read_table(spark, sf001, n) for n in ("opportunities", "accounts", "leads"))
    table = KeyedTable(spark, f"{run_dir(spark, 'test_columns')}/t", ["opportunity_id"])
    cut = D(2024, 6, 30)
    first = I.refresh_fct_opportunities(opps.where(opps.updated_at <= cut).withColumn("region", F.lit("x")), accounts,
                                        leads, table)
    assert first.columns == [*M.FCT_OPPORTUNITY_COLUMNS, "region"]
    second = I.refresh_fct_opportunities(opps.withColumn("partner", F.lit("p")), accounts, leads, table)
    assert second.columns == [*M.FCT_OPPORTUNITY_COLUMNS, "partner"]
    assert {r.partner for r in second.select("partner").distinct().collect()} == {None, "p"}


def test_account_history_closes_periods_and_equals_one_run(spark, odd):
    rows = [("a", "x", None), ("a", "x", D(2024, 1, 1)), ("a", "y", D(2024, 2, 1)), ("a", "w", D(2024, 2, 1)),
            ("a", "y", D(2024, 3, 1)), ("a", None, D(2024, 7, 1)), ("b", "z", D(2024, 1, 1))]
    df = spark.createDataFrame(rows, "account_id string, name string, updated_at date")
    table = StoredTable(spark, f"{run_dir(spark, 'test_history')}/t")
    I.refresh_account_history(df.where("updated_at is null or updated_at < '2024-03-15'"), table)
    got = {tuple(r) for r in I.refresh_account_history(df, table).drop("last_seen").collect()}
    assert got == {("a", 1, "x", None, D(2024, 2, 1), False), ("a", 2, "y", D(2024, 2, 1), D(2024, 7, 1), False),
                   ("a", 3, None, D(2024, 7, 1), None, True), ("b", 1, "z", D(2024, 1, 1), None, True)}
    accounts = read_table(spark, odd, "accounts")
    whole = I.refresh_account_history(accounts, StoredTable(spark, f"{run_dir(spark, 'test_history')}/whole"))
    steps = StoredTable(spark, f"{run_dir(spark, 'test_history')}/steps")
    for until in ("2023-12-31", "2024-06-30", "2030-01-01"):
        last = I.refresh_account_history(accounts.where(f"updated_at is null or updated_at <= '{until}'"), steps)
    assert same(last, whole)


def test_a_small_upsert_leaves_most_buckets_in_place(spark):
    path = f"{run_dir(spark, 'test_buckets')}/t"
    rows = spark.range(4000).selectExpr("cast(id as string) as id", "id as v", "repeat(sha2(cast(id as string), 256), 4) as x")
    KeyedTable(spark, path, ["id"], bucket_bytes=40_000).replace(rows)
    more = rows.where("v < 3").withColumn("v", rows.v + 10_000)
    dealt = I.upsert_stored(KeyedTable(spark, path, ["id"], bucket_bytes=40_000), more)  # has outgrown its one bucket
    before, table = set(dealt.inputFiles()), KeyedTable(spark, path, ["id"], bucket_bytes=40_000)
    assert table.buckets > 5 and dealt.count() == 4000
    delta = spark.createDataFrame([("7", -7, "x"), ("new", -1, "x")], "id string, v long, x string")
    after = I.upsert_stored(table, delta)
    assert len(before & set(after.inputFiles())) >= table.buckets - 2
    assert after.count() == 4001 and after.where("v < 0").count() == 2
    assert after.where("v >= 10000").count() == 3


def test_months_that_do_not_change_keep_their_files(spark, sf001):
    contracts, accounts = read_table(spark, sf001, "contracts"), read_table(spark, sf001, "accounts")
    table = PartitionedTable(spark, f"{run_dir(spark, 'test_months')}/t", "arr_month")
    first = set(I.refresh_fct_arr(contracts, accounts, table, D(2025, 2, 28)).inputFiles())
    last = contracts.where("updated_at < '2025-03-01'")
    second = set(I.refresh_fct_arr(last, accounts, table, D(2025, 3, 31)).inputFiles())
    assert first < second and all("2025-03-01" in f for f in second - first)


def test_changed_partitions_sees_moved_nulls(spark):
    old = spark.createDataFrame([(1, "a", None), (2, None, "b")], "p int, x string, y string")
    new = spark.createDataFrame([(1, "a", None), (2, "b", None)], "p int, x string, y string")
    assert I.changed_partitions(old, new, "p") == [2]
    assert I.changed_partitions(old, new, "p", ignore=["x", "y"]) == []
