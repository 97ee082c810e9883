"""Every rule finds planted violations and passes clean rows."""

import datetime as dt

from revlens.operators import quality as Qa

D = dt.date


def test_not_null_gives_one_row_per_failing_column(spark):
    df = spark.createDataFrame([("o1", None, None), ("o2", "a", None), ("o3", "a", 1), ("o1", None, None)],
                               "opportunity_id string, account_id string, amount int")
    rows = sorted(tuple(r) for r in Qa.check_not_null(df, ["account_id", "amount"], ["opportunity_id"]).collect())
    assert rows == [("o1", "account_id"), ("o1", "account_id"), ("o1", "amount"), ("o1", "amount"), ("o2", "amount")]


def test_unique_accepted_and_relationships(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert [tuple(r) for r in Qa.check_unique(df, ["k"]).collect()] == [("a", 2)]
    vals = spark.createDataFrame([("Low",), ("urgent",), ("Low ",), (None,), ("urgent",)], "priority string")
    assert sorted(tuple(r) for r in Qa.check_accepted_values(vals, "priority", Qa.TICKET_PRIORITIES).collect()) == \
        [("Low ", 1), ("urgent", 2)]
    child = spark.createDataFrame([("o1", "A"), ("o2", "Z"), ("o3", None), ("o2", "Z")], "id string, account_id string")
    parent = spark.createDataFrame([("A",)], "account_id string")
    assert [tuple(r) for r in Qa.check_relationships(child, "account_id", parent, "account_id").collect()] == \
        [("o2", "Z"), ("o2", "Z")]
    assert Qa.check_relationships(child, "account_id", parent, "account_id", "id = 'o1'").count() == 0


def test_assertions(spark):
    arr = spark.createDataFrame([("c", D(2024, 1, 1), -1.0), ("c", D(2024, 2, 1), None), ("d", D(2024, 1, 1), 0.0)],
                                "contract_id string, arr_month date, arr_usd double")
    assert Qa.check_no_negative_arr(arr).count() == 1
    leads = spark.createDataFrame([("l1", True, D(2024, 1, 2), D(2024, 1, 1)), ("l2", None, D(2024, 1, 2), D(2024, 1, 1)),
                                   ("l3", True, D(2024, 1, 1), None)],
                                  "lead_id string, is_converted boolean, lead_created_at date, converted_at date")
    assert [r.lead_id for r in Qa.check_conversion_order(leads).collect()] == ["l1"]
    usage = spark.createDataFrame([("w", D(2024, 1, 1), 5, 4), ("w", D(2024, 1, 2), 5, None), ("w", D(2024, 1, 3), 4, 4)],
                                  "workspace_id string, snapshot_date date, active_recipes int, total_recipes int")
    assert Qa.check_active_lte_total(usage).count() == 1


def test_quality_report_covers_every_declared_rule(spark, sf001):
    from revlens.plans.quality import quality_report
    report = quality_report(spark, sf001).collect()
    declared = sum(len(r.not_null) + len(r.unique) + len(r.accepted) + len(r.relationships) for r in Qa.DECLARED_RULES)
    assert declared == 37 and len(report) == declared + 3
    assert {r.rule for r in report if not r.passed} >= {"unique:account_id", "accepted_values:priority"}
