"""Discovered keys and foreign keys against a test of every column set."""

from itertools import combinations

import numpy as np
import pytest

from revlens.operators import rule_discovery as Rd
from revlens.plans import quality


def every_minimal_key(rows, columns):
    keys = []
    for size in range(1, len(columns) + 1):
        for some in combinations(range(len(columns)), size):
            if not any(set(k) <= set(some) for k in keys) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                keys.append(some)
    return sorted(tuple(columns[i] for i in k) for k in keys)


@pytest.mark.parametrize("seed, sample", [(1, 2), (2, 5), (3, 1000), (4, 3)])
def test_minimal_keys_equal_a_test_of_every_set(spark, seed, sample):
    draw = np.random.default_rng(seed)
    rows = sorted({tuple(r) for r in draw.integers(0, [3, 4, 9, 40, 2, 6], (70, 6)).tolist()})
    columns = list("abcdef")
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert Rd.minimal_keys(df, columns, sample_rows=sample) == every_minimal_key(rows, columns)


def test_rules_of_small_tables(spark):
    people = spark.createDataFrame([(1, "x", None), (2, "y", None), (3, "y", None)], "id long, name string, gone string")
    visits = spark.createDataFrame([(1, 1, None), (1, 2, 1), (2, 3, 2), (9, 4, 7), (3, 5, None), (None, 6, 3)], "who long, day int, other long")
    got = {tuple(r) for r in Rd.propose_quality_rules({"people": people, "visits": visits, "none": people.limit(0)}).collect()}
    assert got == {("not_null", "people", "id", None, None, 1.0), ("not_null", "people", "name", None, None, 1.0),
                   ("not_null", "visits", "day", None, None, 1.0), ("unique", "people", "id", None, None, 1.0),
                   ("unique", "visits", "day", None, None, 1.0)}
    most = {tuple(r)[2:] for r in Rd.propose_quality_rules({"people": people, "visits": visits}, 0.75).collect() if r[0] == "relationships"}
    assert most == {("who", "people", "id", 0.75), ("other", "people", "id", 0.75)}


def test_known_rules_are_found(spark, sf001):
    rules = {(r.rule, r.table_name, r.column_names, r.parent_table) for r in quality.propose_quality_rules(spark, sf001).collect()}
    assert {("unique", "dim_accounts", "account_id", None), ("unique", "fct_arr", "contract_id, arr_month", None),
            ("unique", "fct_platform_usage", "workspace_id, snapshot_date", None), ("not_null", "leads", "lead_id", None),
            ("relationships", "contracts", "account_id", "dim_accounts"),
            ("relationships", "fct_arr", "contract_id", "contracts")} <= rules
