"""Credit for won deals shared among all lead sources that led to them.

The leads an account had when a deal was created form the deal's journey: from a
start through the leads' sources, in order, to won or lost. Over all journeys these
steps are a Markov chain. A source's credit follows its removal effect: how much
less likely a journey ends in a win if every visit to the source ended it.

Journeys are never written out. The deals of an account share the beginnings of
their journeys, so a step between two leads counts once for every deal created on
or after the day of the later one. Those counts are running sums over the days of an
account, and a busy account with many leads and many deals costs their sum, not
their product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States of the chain that are no lead source.
START, WON, LOST = "start", "won", "lost"


def journey_steps(deals: DataFrame, leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps (source, target, steps) over all journeys, and per source the won deals that met it and their amount.

    ``deals`` holds account_id, day (of creation), won and amount; ``leads`` holds
    account_id, lead_id, day and lead_source. States are structs of a kind (null for
    lead sources) and a source, so that a null source is a state too. The second
    table's row without a kind of source (``kind`` = won) is the total of all won journeys.
    """
    state = F.struct(F.lit(None).cast("string").alias("kind"), F.col("lead_source").alias("source"))
    leads = leads.where(F.col("account_id").isNotNull() & F.col("day").isNotNull()).select(
        "account_id", "day", "lead_id", state.alias("state")).distinct()
    deals = (deals.where(F.col("account_id").isNotNull() & F.col("day").isNotNull()).groupBy("account_id", "day")
             .agg(F.count("*").alias("deals"), F.count_if("won").alias("won"),
                  F.sum(F.when(F.col("won"), F.coalesce("amount", F.lit(0)))).alias("amount")))
    lead_days = leads.groupBy("account_id", "day").agg(
        F.min(F.struct("lead_id", "state"))["state"].alias("first"), F.max(F.struct("lead_id", "state"))["state"].alias("last"))

    # One row per account and day with a lead or a deal: how many deals came from then on, and the last lead up to then.
    back = Window.partitionBy("account_id").orderBy(F.desc("day"))
    forth = Window.partitionBy("account_id").orderBy("day")
    days = (lead_days.join(deals, ["account_id", "day"], "full")
            .withColumn("deals_since", F.coalesce(F.sum("deals").over(back), F.lit(0)))
            .withColumn("won_since", F.coalesce(F.sum("won").over(back), F.lit(0)))
            .withColumn("before", F.last("last", ignorenulls=True).over(forth.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("latest", F.coalesce("last", "before")))

    def end(kind: str):
        return F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("source"))

    between = days.where("first is not null").select(
        F.coalesce("before", end(START)).alias("source"), F.col("first").alias("target"), F.col("deals_since").alias("steps"))
    met = days.where("latest is not null and deals is not null")
    ends = met.select("latest", F.explode(F.array(
        F.struct(end(WON).alias("target"), F.col("won").alias("steps")),
        F.struct(end(LOST).alias("target"), (F.col("deals") - F.col("won")).alias("steps")))).alias("e")).select(
        F.col("latest").alias("source"), "e.target", "e.steps")
    since = days.select("account_id", "day", "deals_since", "won_since")
    # Further leads of one day follow each other within that day.
    by_lead = Window.partitionBy("account_id", "day").orderBy("lead_id")
    within = (leads.withColumn("source", F.lag("state").over(by_lead)).where("source is not null")
              .groupBy("account_id", "day", "source", F.col("state").alias("target")).agg(F.count("*").alias("n"))
              .join(since, ["account_id", "day"]).select("source", "target", (F.col("n") * F.col("deals_since")).alias("steps")))
    steps = (between.unionByName(ends).unionByName(within).where("steps > 0")
             .groupBy("source", "target").agg(F.sum("steps").alias("steps")))
    won = (leads.groupBy("account_id", "state").agg(F.min("day").alias("day")).join(since, ["account_id", "day"])
           .where("deals_since > 0").groupBy("state")
           .agg(F.sum("won_since").alias("won_deals"), F.lit(None).cast("double").alias("amount")))
    total = met.agg(F.sum("won").alias("won_deals"), F.sum("amount").cast("double").alias("amount"))
    return steps, won.unionByName(total.select(end(WON).alias("state"), "won_deals", "amount"))


def removal_effects(steps: pd.DataFrame, sources: list) -> np.ndarray:
    """By how much the chance of a win falls, as a share of it, if entering each of ``sources`` meant a loss.

    ``steps`` (source, target, steps) are the counted steps of a chain in which every journey ends.
    """
    place = {state: i for i, state in enumerate([START, *sources])}
    chances, wins = np.zeros((len(place), len(place))), np.zeros(len(place))
    for source, target, count in steps.itertuples(index=False):
        if target in place:
            chances[place[source], place[target]] += count
        elif target == WON:
            wins[place[source]] += count
    leaving = np.zeros(len(place))
    np.add.at(leaving, [place[s] for s in steps["source"]], steps["steps"].to_numpy(float))
    leaving[leaving == 0] = 1
    # Expected visits to each state from each other one; a win from the start is lost if it passes the source.
    visits = np.linalg.inv(np.eye(len(place)) - chances / leaving[:, None])
    win = visits @ (wins / leaving)
    if win[0] == 0:
        return np.zeros(len(sources))
    return (visits[0] / np.diag(visits) * win)[1:] / win[0]


def lead_source_attribution(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """The won amount shared among lead sources by their removal effects.

    ``deals`` are rows of the opportunity fact; those won or lost count if their account
    had a lead by the day they were created. ``leads`` are all leads, also unconverted
    and deleted ones. Returns lead_source, won_deals (won journeys with the source),
    removal_effect and credited_amount; credits add up to the amount of the won journeys.
    Without a won journey both are 0.

    The counted steps between sources are the only rows that reach the driver, at most
    the square of the number of sources.
    """
    spark = deals.sparkSession
    decided = deals.where(F.col("opportunity_status").isin("Won", "Lost")).select(
        "account_id", F.col("opportunity_created_at").alias("day"), (F.col("opportunity_status") == "Won").alias("won"),
        F.col("arr_usd").alias("amount"))
    steps, met = journey_steps(decided, leads.select("account_id", "lead_id", F.col("lead_created_at").alias("day"), "lead_source"))

    def name(state):  # lead sources are 1-tuples, so that none is taken for a start or an end
        return state["kind"] or (state["source"],)

    counted = pd.DataFrame([(name(r["source"]), name(r["target"]), r["steps"]) for r in steps.collect()],
                           columns=["source", "target", "steps"])
    won = {name(r["state"]): r for r in met.collect()}
    amount = won.pop(WON)["amount"] or 0.0
    sources = sorted(won, key=lambda s: (s[0] is None, s[0] or ""))
    effects = removal_effects(counted, sources)
    shares = effects / effects.sum() if effects.sum() > 0 else effects
    return spark.createDataFrame(
        [(s[0], int(won[s]["won_deals"]), float(e), float(share * amount)) for s, e, share in zip(sources, effects, shares)],
        "lead_source string, won_deals long, removal_effect double, credited_amount double")
