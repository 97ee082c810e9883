"""Change points against every possible cut, and on series with planted shifts."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from revlens.operators.change_points import segment_starts, usage_change_points
from revlens.session import let_workers_import


def best_of_all_cuts(x):
    n, v = len(x), (np.diff(x) ** 2).mean() / 2 if len(x) > 1 else 0
    options = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            ends = [0, *cuts, n]
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(ends, ends[1:])) + 4 * v * np.log(n) * k
            options.append((round(cost, 6), k, [0, *cuts]))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cut_is_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    x = np.repeat(draw.integers(0, 40, 3), [3, 4, 3])[:draw.integers(1, 11)] + draw.integers(0, 3, 10)[:10][:1]
    x = (x + draw.integers(0, 4, len(x))).astype(float)
    assert segment_starts(x) == best_of_all_cuts(x) == segment_starts(2 * x)


@pytest.mark.parametrize("x, starts", [([5] * 9, [0]), ([7], [0]), ([0] * 20 + [90] * 20, [0, 20]), ([1, 2] * 30, [0])])
def test_steady_series_have_one_segment(x, starts):
    assert segment_starts(np.array(x, float)) == starts


def test_planted_shifts_are_found_to_the_day(spark):
    let_workers_import(spark)
    draw, first = np.random.default_rng(1), dt.date(2024, 1, 1)
    levels = {"steady": [50] * 200, "twice": [50] * 80 + [90] * 60 + [20] * 60}
    rows = [(w, first + dt.timedelta(days=i), int(v + draw.integers(-8, 9))) for w, xs in levels.items() for i, v in enumerate(xs)]
    rows += [("twice", first + dt.timedelta(days=500), None), ("none", first, None)]
    got = usage_change_points(spark.createDataFrame(rows, "workspace_id string, snapshot_date date, recipe_runs long")).collect()
    found = {(r.workspace_id, r.segment): ((r.first_date - first).days, r.days) for r in got}
    assert found == {("steady", 1): (0, 200), ("twice", 1): (0, 80), ("twice", 2): (80, 60), ("twice", 3): (140, 60)}
    assert [r.change is None for r in got if r.workspace_id == "twice"] == [True, False, False]
