"""Account states as of a date, stage survival and lead-source credit against plain versions."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import attribution as B
from revlens.operators import history as H
from revlens.plans import revenue as R
from revlens.session import run_dir
from revlens.operators.incremental import refresh_account_history
from revlens.sources.stored import StoredTable
from revlens.sources.tables import read_table

D = dt.date


def test_facts_meet_the_period_of_their_day(spark):
    history = spark.createDataFrame(
        [("a", 1, "first", D(2020, 5, 1), D(2021, 1, 1)), ("a", 2, "second", D(2021, 1, 1), D(2023, 7, 1)),
         ("a", 3, "third", D(2023, 7, 1), None), ("b", 1, "undated", None, D(2022, 1, 1)), ("b", 2, "later", D(2022, 1, 1), None)],
        "account_id string, version int, account_name string, valid_from date, valid_to date")
    days = {("a", D(1990, 1, 1)): ("first", True), ("a", D(2020, 4, 30)): ("first", True), ("a", D(2020, 5, 1)): ("first", False),
            ("a", D(2020, 12, 31)): ("first", False), ("a", D(2021, 1, 1)): ("second", False),
            ("a", D(2023, 6, 30)): ("second", False), ("a", D(2023, 7, 1)): ("third", False), ("a", D(2090, 1, 1)): ("third", False),
            ("b", D(1950, 1, 1)): ("undated", False), ("b", D(2022, 1, 1)): ("later", False),
            ("c", D(2022, 1, 1)): (None, None), (None, D(2022, 1, 1)): (None, None)}
    facts = spark.createDataFrame([("f", str(i), day, account, Decimal(1)) for i, (account, day) in enumerate(days)],
                                  "fact string, record_id string, fact_date date, account_id string, amount decimal(28,6)")
    got = H.with_account_state(facts, history, ("account_name",)).collect()
    assert len(got) == len(days)
    assert {(r.account_id, r.fact_date): (r.account_name, r.is_backdated) for r in got} == days


def test_states_are_never_broadcast(spark):
    """Their number follows the facts, so they can outgrow the memory of Spark's driver."""
    history = spark.createDataFrame([("a", 1, "first", D(2020, 5, 1), None)],
                                    "account_id string, version int, account_name string, valid_from date, valid_to date")
    facts = spark.createDataFrame([("f", "1", D(2021, 1, 1), "a", Decimal(1))],
                                  "fact string, record_id string, fact_date date, account_id string, amount decimal(28,6)")
    plan = H.with_account_state(facts, history, ("account_name",))._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and "SortMergeJoin" in plan


def test_no_fact_is_lost_and_states_equal_a_plain_lookup(spark, odd):
    got = R.facts_with_account_state(spark, odd).collect()
    history = refresh_account_history(read_table(spark, odd, "accounts"), StoredTable(spark, f"{run_dir(spark, 'test_state')}/h"))
    periods = {}
    for r in history.orderBy("version").collect():
        periods.setdefault(r.account_id, []).append(r)
    assert len(got) == R.fct_opportunities(spark, odd).count() + R.fct_arr(spark, odd).count()
    for r in got:
        mine = periods.get(r.account_id)
        if r.account_id is None or not mine:
            assert r.version is None and r.is_backdated is None
            continue
        at = [p for p in mine if (p.valid_from is None or p.valid_from <= r.fact_date)
              and (p.valid_to is None or r.fact_date < p.valid_to)]
        want = at[0] if at else mine[0]
        assert (r.version, r.account_name, r.is_deleted, r.is_backdated) == (
            want.version, want.account_name, want.is_deleted, not at)


def test_survival_of_a_worked_example(spark):
    as_of = D(2024, 1, 31)
    # Stage A: ended after 2, 2 and 5 days; open for 2 and 30 days. One deal enters and closes on a single day.
    rows = [("1", "A", D(2024, 1, 1)), ("1", "B", D(2024, 1, 3)), ("2", "A", D(2024, 1, 1)), ("2", "A", D(2024, 1, 1)),
            ("2", "Closed Won", D(2024, 1, 3)), ("3", "A", D(2024, 1, 1)), ("3", "B", D(2024, 1, 6)), ("3", "Closed Lost", D(2024, 1, 6)),
            ("4", "A", D(2024, 1, 29)), ("5", "A", D(2024, 1, 1)), ("5", "B", D(2024, 3, 1)), ("5", None, D(2024, 1, 2))]
    got = H.stage_survival(spark.createDataFrame(rows, "opportunity_id string, stage_name string, entered_at date"), as_of)
    got = {(r.stage_name, r.days): (r.at_risk, r.ended, round(r.survival, 9)) for r in got.collect()}
    assert got == {("A", 2): (5, 2, 0.6), ("A", 5): (2, 1, 0.3), ("B", 0): (2, 1, 0.5)}


def plain_attribution(deals, leads):
    """Every journey written out, and the chain solved by repeated steps."""
    journeys = []
    for account, day, won, amount in deals:
        path = [s for _, _, s in sorted((d, i, s) for a, i, d, s in set(leads) if a == account and d <= day)]
        if path and account is not None:
            journeys.append((path, won, amount or 0))
    counts = {}
    for path, won, _ in journeys:
        states = ["<start>", *path, "<won>" if won else "<lost>"]
        for a, b in zip(states, states[1:]):
            counts.setdefault(a, {}).setdefault(b, 0)
            counts[a][b] += 1

    def chance(removed=None):
        p = dict.fromkeys(counts, 0.0) | {"<won>": 1.0, "<lost>": 0.0}
        for _ in range(4000):
            for a, to in counts.items():
                p[a] = 0.0 if a == removed else sum(n * p[b] for b, n in to.items()) / sum(to.values())
        return p["<start>"]

    sources = {s for path, _, _ in journeys for s in path}
    whole = chance() if journeys else 0
    effects = {s: 1 - chance(s) / whole if whole else 0.0 for s in sources}
    total, scale = sum(a for _, won, a in journeys if won), sum(effects.values()) or 1
    return {s: (sum(won and s in path for path, won, _ in journeys), effects[s], total * effects[s] / scale) for s in sources}


@pytest.mark.parametrize("wins", [0.4, 0.0])
def test_credit_equals_written_out_journeys(spark, wins):
    draw = random.Random(3)
    days = [D(2024, 1, 1) + dt.timedelta(days=d) for d in range(12)]
    leads = [(draw.choice("abcd"), f"L{i:03}", draw.choice(days), draw.choice(["web", "Web", "event", "won", "call"]))
             for i in range(60)]
    leads += leads[:5]
    deals = [(draw.choice(["a", "b", "c", "x", None]), draw.choice(days), draw.random() < wins, draw.choice([None, 100, 250]))
             for _ in range(50)]
    facts = spark.createDataFrame([(a, d, "Won" if w else "Lost", v) for a, d, w, v in deals] + [("a", days[-1], "Open", 10**9)],
                                  "account_id string, opportunity_created_at date, opportunity_status string, arr_usd long")
    rows = spark.createDataFrame([*leads, (None, "L", days[0], "web")],
                                 "account_id string, lead_id string, lead_created_at date, lead_source string")
    got = {r.lead_source: (r.won_deals, r.removal_effect, r.credited_amount)
           for r in B.lead_source_attribution(facts, rows).collect()}
    want = plain_attribution(deals, leads)
    assert got.keys() == want.keys()
    for source, values in want.items():
        assert np.allclose(got[source], values), source


def test_a_null_source_is_a_source_and_credits_add_up(spark, sf001):
    got = R.lead_source_attribution(spark, sf001).toPandas()
    deals, leads = R.fct_opportunities(spark, sf001), read_table(spark, sf001, "leads")
    first = leads.groupBy("account_id").agg(F.min("lead_created_at").alias("first"))
    won = deals.where("opportunity_status = 'Won'").join(first, "account_id").where("first <= opportunity_created_at")
    assert got["credited_amount"].sum() == pytest.approx(float(won.agg(F.sum("arr_usd")).first()[0]))
    facts = spark.createDataFrame([("a", D(2024, 1, 2), "Won", 10)],
                                  "account_id string, opportunity_created_at date, opportunity_status string, arr_usd long")
    rows = spark.createDataFrame([("a", "1", D(2024, 1, 1), None)],
                                 "account_id string, lead_id string, lead_created_at date, lead_source string")
    assert [tuple(r) for r in B.lead_source_attribution(facts, rows).collect()] == [(None, 1, 1.0, 10.0)]
    assert B.lead_source_attribution(facts.limit(0), rows).count() == 0
