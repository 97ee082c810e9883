"""Lasting changes of level in daily series, by optimal segmentation.

A series is cut so that the squared differences from each segment's mean, plus a
penalty per cut, are least over all ways to cut it. The penalty follows the usual
day-to-day noise of the series itself, so large and small workspaces are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "workspace_id string, segment int, first_date date, last_date date, days long, mean_runs double, change double"


def segment_starts(values: np.ndarray, factor: float = 4.0) -> list[int]:
    """Where the segments of the best cut begin.

    Works from the end: the best cut of the values from i on is a first segment and
    the best cut of the rest. Of equal costs, fewer segments win, then earlier breaks.
    """
    n = len(values)
    if n < 2:
        return [0]
    x = values - np.round(values.mean())  # small numbers keep their sums exact
    penalty = factor * np.log(n) * (np.diff(x) ** 2).mean() / 2
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    same = 1e-10 * max(squares[-1] - sums[-1] ** 2 / n, 1e-300)
    cost, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = -penalty  # the last segment needs no cut after it
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + penalty + cost[ends]
        best = np.flatnonzero(total <= total.min() + same)
        best = best[count[ends[best]] == count[ends[best]].min()][0]
        cost[i], count[i], following[i] = total[best], count[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def usage_change_points(usage_fact: DataFrame) -> DataFrame:
    """Segments of lasting level in the recipe runs of every workspace, numbered by date.

    ``usage_fact`` has one row per workspace and day. Null counts are left out and gaps
    ignored. ``change`` is the difference from the mean of the segment before. A steady
    workspace has one segment. A series is as long as the days it covers, so it fits a task.
    """
    series = (usage_fact.where(F.col("recipe_runs").isNotNull()).groupBy("workspace_id")
              .agg(F.array_sort(F.collect_list(F.struct("snapshot_date", "recipe_runs"))).alias("s"))
              .select("workspace_id", F.col("s.snapshot_date").alias("dates"), F.col("s.recipe_runs").alias("runs")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for workspace, dates, runs in batch.itertuples(index=False):
                values, before = np.asarray(runs, float), None
                starts = segment_starts(values)
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
                    mean = float(values[a:b].mean())
                    rows.append((workspace, number, dates[a], dates[b - 1], b - a, mean, None if before is None else mean - before))
                    before = mean
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")])

    return series.mapInPandas(cut, SEGMENTS)
