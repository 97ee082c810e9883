"""Marts on small made-up rows: contract months, fan-out, statuses and attribution."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F


from revlens.operators import marts as M
from revlens.operators.staging import ticket_timings

D = dt.date
CONTRACT_SCHEMA = ("contract_id string, account_id string, opportunity_id string, contract_name string, "
                   "contract_status string, start_date date, end_date date, total_contract_value decimal(18,2), "
                   "created_at date, updated_at date, is_deleted boolean")
ACCOUNT_SCHEMA = ("account_id string, account_name string, account_type string, industry string, employee_count bigint, "
                  "billing_country string, billing_state string, annual_revenue_usd decimal(18,2), owner_id string, "
                  "created_at date, updated_at date, is_deleted boolean")


def contract(cid, status, start, end, value, deleted=False, account="A1"):
    return (cid, account, None, cid, status, start, end, None if value is None else Decimal(value),
            D(2020, 1, 1), D(2020, 1, 1), deleted)


def test_contract_months_edges(spark):
    rows = [
        contract("c12", "Activated", D(2021, 4, 15), D(2022, 4, 15), "120000"),   # mid-month, 12 months
        contract("c0", "Signed", D(2021, 4, 1), D(2021, 4, 20), "500"),           # zero term: no months
        contract("cneg", "Activated", D(2022, 5, 1), D(2022, 1, 1), "100"),       # negative term
        contract("cnull", "Activated", D(2022, 5, 1), None, "100"),               # null end
        contract("cdraft", "Draft", D(2022, 5, 1), D(2023, 5, 1), "100"),         # excluded status
        contract("clower", "activated", D(2022, 5, 1), D(2023, 5, 1), "100"),     # case matters
        contract("cdel", "Activated", D(2022, 5, 1), D(2023, 5, 1), "100", deleted=None),
        contract("cearly", "Activated", D(2019, 7, 1), D(2020, 7, 1), "1200"),    # clipped by the spine start
        contract("clate", "Signed", D(2024, 10, 1), D(2025, 10, 1), "-1200"),     # clipped by as_of, negative
        contract("cthird", "Activated", D(2021, 1, 1), D(2021, 4, 1), "100.00"),  # rounding
    ]
    df = spark.createDataFrame(rows, CONTRACT_SCHEMA)
    months = M.contract_months(df, as_of=D(2025, 3, 31)).collect()
    by = {}
    for r in months:
        by.setdefault(r.contract_id, []).append(r)
    assert set(by) == {"c12", "cearly", "clate", "cthird"}
    assert len(by["c12"]) == 12 and sum(r.monthly_arr for r in by["c12"]) == Decimal("120000")
    assert min(r.arr_month for r in by["c12"]) == D(2021, 4, 1) and max(r.arr_month for r in by["c12"]) == D(2022, 3, 1)
    assert [r.arr_month for r in sorted(by["cearly"], key=lambda r: r.arr_month)][0] == D(2020, 1, 1)
    assert len(by["cearly"]) == 6
    assert len(by["clate"]) == 6 and {r.monthly_arr for r in by["clate"]} == {Decimal("-100")}
    assert {r.monthly_arr for r in by["cthird"]} == {Decimal("33.333333")}
    fact = {(r.contract_id, r.arr_month): r for r in M.fct_arr(df, spark.createDataFrame([], ACCOUNT_SCHEMA),
                                                                D(2025, 3, 31)).collect()}
    assert fact[("c12", D(2021, 4, 1))].is_new_arr and fact[("c12", D(2022, 3, 1))].is_churning_arr
    assert not any(r.is_new_arr for k, r in fact.items() if k[0] == "cearly")


def test_wide_table_fan_out_and_soft_deletes(spark):
    accounts = spark.createDataFrame([
        ("A1", "One", "Customer", "Tech", 10, None, None, None, None, D(2020, 1, 1), D(2020, 1, 1), False),
        ("A2", "Two", "Customer", "Tech", 10, None, None, None, None, D(2020, 1, 1), D(2020, 1, 1), False),
        ("A3", "Gone", "Customer", "Tech", 10, None, None, None, None, D(2020, 1, 1), D(2021, 1, 1), None),
        ("A3", "Was", "Customer", "Tech", 10, None, None, None, None, D(2020, 1, 1), D(2020, 1, 1), False),
    ], ACCOUNT_SCHEMA)
    leads = spark.createDataFrame([
        ("L1", "A1", True, "O1", "Web", "In", D(2020, 1, 1), D(2020, 2, 1), False),
        ("L1", "A1", True, "O1", "Web", "In", D(2020, 1, 1), D(2020, 2, 1), False),
        ("L2", "A1", True, None, "Web", "In", D(2020, 1, 1), D(2020, 2, 1), False),
        ("L3", "A1", False, None, "Web", "In", D(2020, 1, 1), None, False),
        ("L4", "A1", True, None, "Web", "In", D(2020, 1, 1), None, True),
    ], "lead_id string, account_id string, is_converted boolean, converted_opportunity_id string, lead_source string, "
       "lead_type string, lead_created_at date, converted_at date, is_deleted boolean")
    opp_schema = ("opportunity_id string, account_id string, opportunity_name string, opportunity_type string, "
                  "stage_name string, is_won boolean, is_closed boolean, close_date date, amount decimal(18,2), "
                  "created_at date, updated_at date, is_deleted boolean")
    opps = spark.createDataFrame([
        ("O1", "A1", "n", "New", "Closed Won", True, True, D(2020, 3, 1), Decimal(5), D(2020, 1, 1), D(2020, 3, 1), False),
        ("O1", "A1", "n", "New", "Prospecting", False, False, D(2020, 3, 1), Decimal(5), D(2020, 1, 1), D(2020, 1, 1), False),
        ("O2", "A1", "n", "New", "Closed Lost", False, True, D(2020, 3, 1), Decimal(5), D(2020, 1, 1), D(2020, 3, 1), False),
        ("O3", "A1", "n", "New", "Prospecting", None, None, None, None, D(2020, 1, 1), D(2020, 3, 1), False),
        ("O4", "AX", "n", "New", "Prospecting", None, None, None, None, D(2020, 1, 1), D(2020, 3, 1), False),
    ], opp_schema)
    contracts = spark.createDataFrame([contract("C1", "Activated", D(2020, 1, 1), D(2021, 1, 1), "10"),
                                       contract("C2", "Activated", D(2020, 1, 1), D(2021, 1, 1), "10")], CONTRACT_SCHEMA)
    wide = M.account_wide_table(accounts, leads, opps, contracts).collect()
    per = {}
    for r in wide:
        per[r.accountid] = per.get(r.accountid, 0) + 1
    assert per == {"A1": 2 * 3 * 2, "A2": 1}
    assert len({r.last_refreshed_at for r in wide}) == 1
    fact = {r.opportunity_id: r for r in M.fct_opportunities(opps, accounts, leads).collect()}
    assert {k: r.opportunity_status for k, r in fact.items()} == {"O1": "Won", "O2": "Lost", "O3": "Open", "O4": "Open"}
    assert fact["O1"].lead_id == "L1" and fact["O4"].account_name is None and fact["O1"].days_to_close == 60


def test_ticket_timings_count_boundaries(spark):
    df = spark.createDataFrame([
        ("T1", dt.datetime(2024, 1, 1, 9, 59, 30), dt.datetime(2024, 1, 1, 10, 22, 10), dt.datetime(2024, 1, 1, 13, 47, 0), "Resolved"),
        ("T2", dt.datetime(2024, 1, 1, 9, 0), None, None, "Closed"),
        ("T3", dt.datetime(2024, 1, 1, 9, 0), None, None, None),
        ("T4", dt.datetime(2024, 1, 1, 9, 0), None, None, "resolved "),
    ], "ticket_id string, created_at timestamp_ntz, first_response_at timestamp_ntz, resolved_at timestamp_ntz, status string")
    got = {r.ticket_id: r for r in ticket_timings(df).collect()}
    assert (got["T1"].first_response_minutes, got["T1"].resolution_hours, got["T1"].is_resolved) == (23, 4, True)
    assert [got[k].is_resolved for k in ("T2", "T3", "T4")] == [False, False, False]
    assert got["T2"].first_response_minutes is None


def test_month_spine(spark):
    months = [r.date_month for r in M.month_spine(spark, D(2020, 1, 1), D(2020, 3, 31)).collect()]
    assert months == [D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)]


def test_arr_movements_add_up_to_the_change_in_total(spark, sf001):
    from revlens.plans import revenue
    moves = {r.month: r for r in revenue.arr_movements(spark, sf001).collect()}
    totals = {}
    for r in revenue.fct_arr(spark, sf001).where("account_id IS NOT NULL").collect():
        totals[r.arr_month] = totals.get(r.arr_month, 0) + (r.arr_usd or 0)
    for month, r in moves.items():
        prev = totals.get(D(month.year - (month.month == 1), (month.month - 2) % 12 + 1, 1), 0)
        assert r.new_arr + r.expansion_arr + r.contraction_arr + r.churned_arr == r.net_change_arr
        assert r.net_change_arr == (totals.get(month, 0) - prev) * 12
        assert r.new_arr >= 0 and r.churned_arr <= 0 and r.contraction_arr <= 0


def test_wide_table_in_parts_equals_one_part(spark, odd):
    from revlens.plans import revenue
    parts = revenue.wide_parts(spark, odd)
    plain = parts.wide(F.lit(None).cast("timestamp"), rows_per_task=10**12)
    for per_task in (1, 3):
        split = parts.wide(F.lit(None).cast("timestamp"), rows_per_task=per_task)
        assert split.count() == plain.count()
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_wide_rows_of_an_account_heavy_in_leads_and_contracts(spark, sf001):
    from revlens.sources.tables import read_table

    def rows(table, key, n):
        one = read_table(spark, sf001, table).where("not is_deleted and account_id is not null").limit(1)
        one = one.withColumn("account_id", F.lit("A")).crossJoin(spark.range(n)).withColumn(key, F.concat(F.lit(key), "id"))
        return (one.withColumn("is_converted", F.lit(True)) if table == "leads" else one).drop("id")

    sides = (rows("accounts", "account_id", 1).withColumn("account_id", F.lit("A")), rows("leads", "lead_id", 40),
             rows("opportunities", "opportunity_id", 2), rows("contracts", "contract_id", 30))
    parts = M.WideParts(*sides)
    wide = parts.wide(rows_per_task=100)
    assert wide.count() == wide.select("leadid", "opportunityid", "contractid").distinct().count() == 40 * 2 * 30
    from revlens.operators import metrics as A
    assert A.converted_lead_rows(parts).count() == 40 * 2 * 30


def test_grains_plan_and_quota_tables(spark, sf001):
    from revlens.operators import dashboards as DB
    from revlens.plans import revenue, usage
    fact = usage.fct_platform_usage(spark, sf001)
    months = {r.month: r.runs for r in DB.run_volume_trend(fact).collect()}
    quarters = {r.month: r.runs for r in DB.run_volume_trend(fact, "quarter").collect()}
    assert sum(months.values()) == sum(quarters.values())
    assert all(m.month in (1, 4, 7, 10) for m in quarters)
    weeks = DB.run_volume_trend(fact, "week").collect()
    assert all(r.month.weekday() == 0 for r in weeks)
    plan = spark.createDataFrame([(D(2024, 1, 1), Decimal("123.00"))], "month date, planned_net_new_arr decimal(18,2)")
    rows = {r.month: r for r in DB.net_new_arr_vs_plan(spark, revenue.fct_arr(spark, sf001), D(2025, 3, 31),
                                                       plan=plan).collect()}
    assert rows[D(2024, 1, 1)].planned_net_new_arr == Decimal("123.00") and rows[D(2024, 2, 1)].planned_net_new_arr is None
    quota = spark.createDataFrame([(D(2024, 1, 1), 1000)], "quarter date, quota int")
    cov = {r.quarter: r for r in DB.quota_coverage_by_quarter(revenue.fct_opportunities(spark, sf001), quota=quota).collect()}
    if D(2024, 1, 1) in cov:
        assert cov[D(2024, 1, 1)].quota == Decimal("1000.00")


def test_materialize_model(spark, sf001):
    from revlens.plans import revenue
    from revlens.session import run_dir
    from revlens.sources.materialize import materialize_model
    dim = revenue.dim_accounts(spark, sf001)
    materialize_model(dim, "dim_accounts_view")
    assert spark.table("dim_accounts_view").count() == dim.count()
    stored = materialize_model(dim, "dim_accounts_table", "table", f"{run_dir(spark, 'mat')}/dim")
    assert stored.select("loaded_at").distinct().count() == 1 and spark.table("dim_accounts_table").count() == dim.count()


def test_lead_conversion_grains_and_literal_totals(spark, sf001):
    from revlens.operators import marts as MM
    from revlens.operators import metrics as A
    from revlens.plans import revenue
    from revlens.sources.tables import read_table
    accounts, leads = read_table(spark, sf001, "accounts"), read_table(spark, sf001, "leads")
    per_opp = MM.lead_conversion(accounts, leads, "opportunity")
    assert per_opp.count() == per_opp.select("opportunity_id").distinct().count()
    fact = {r.opportunity_id: r.lead_id for r in revenue.fct_opportunities(spark, sf001).collect()}
    for r in per_opp.collect():
        if r.opportunity_id in fact:
            assert fact[r.opportunity_id] == r.lead_id
    parts = revenue.wide_parts(spark, sf001)
    entity = {r.industry: r for r in A.fanout_safe_totals(parts).collect()}
    literal = {r.industry: r for r in A.fanout_safe_totals(parts, literal=True).collect()}
    assert all((literal[k].total_arr or 0) <= (entity[k].total_arr or 0) for k in entity)
    by_type = A.fanout_safe_totals(parts, groups=("industry", "account_type")).collect()
    assert sum(r.accounts for r in by_type) == sum(r.accounts for r in entity.values())


def test_rows_of_a_busy_account_are_made_by_several_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from revlens.operators import metrics
    monkeypatch.setattr(metrics, "COPIES_PER_PART", 10)
    rows = spark.createDataFrame([("x", 40, 25), ("y", None, 3), ("z", None, None)], "id string, a long, b long")
    made = metrics._repeated(rows, "a", "b", "id").select("id", F.spark_partition_id().alias("task"))
    tasks = made.groupBy("id").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"))
    got = {r["id"]: (r["n"], r["tasks"]) for r in tasks.collect()}
    assert got["x"][0] == 1000 and got["x"][1] > 1 and got["y"][0] == 3 and got["z"][0] == 1
