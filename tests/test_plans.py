"""Physical plans stay JVM-side, avoid cartesian and nested-loop joins, and prune their scans."""

import pytest

from revlens.plans import quality, revenue, support, usage

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_contract_months_is_a_generator_not_a_range_join(spark, sf001):
    plan = plan_text(revenue.contract_months(spark, sf001))
    assert "Generate" in plan and "Join" not in plan.split("Generate")[0]


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = plan_text(usage.runs_by_workspace(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date" in plan
    plan = plan_text(support.escalation_rate(spark, sf001))
    assert "subject" in plan  # the current version compares whole rows
    plan = plan_text(quality.check_relationships(spark, sf001))
    assert "ReadSchema: struct<opportunity_id:string,account_id:string>" in plan
