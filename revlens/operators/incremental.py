"""Incremental loads: high-water marks, schema alignment and keyed upserts on parquet.

Stored targets are partitioned by month or dealt into buckets of their key. A run
writes the partitions that change beside the old ones and then switches the
pointer, so its cost follows the delta, and a run that stops half-way changes
nothing and can simply be rerun. The high-water mark is read as one scalar on the
driver and applied as a literal filter, which lets parquet skip row groups by
their statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.versions import latest_by_key
from revlens.operators.marts import (FCT_ARR_COLUMNS, FCT_OPPORTUNITY_COLUMNS, SPINE_START, arr_rows,
                                     current_contracts, enrich_opportunities, month_start, with_account_context)
from revlens.operators.staging import OPPORTUNITY_COLUMNS, USAGE_COLUMNS
from revlens.session import reliable_checkpoint
from revlens.sources.stored import KeyedTable, PartitionedTable, StoredTable


def high_water_mark(target: DataFrame | None, column: str = "updated_at"):
    """Greatest ``column`` of the target, or None for a missing or empty target."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def changed_since(source: DataFrame, mark, lookback_days: int = 3, column: str = "updated_at") -> DataFrame:
    """Rows with ``column`` strictly after ``mark`` minus the lookback; everything when ``mark`` is None."""
    if mark is None:
        return source
    cutoff = mark - dt.timedelta(days=lookback_days)
    return source.where(F.col(column) > F.lit(cutoff))


def sync_schema(target: DataFrame, new_schema: T.StructType) -> DataFrame:
    """Align stored rows to a new schema: new columns are null, removed ones dropped, types followed.

    A value that cannot follow its type change fails the load, whatever the session's ANSI setting.
    """
    have = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for f in new_schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            followed = F.col(f.name).try_cast(f.dataType)
            lost = followed.isNull() & F.col(f.name).isNotNull()
            cols.append(F.when(lost, F.raise_error(F.lit(f"a stored value of {f.name} is no {f.dataType.simpleString()}"))
                               .cast(f.dataType)).otherwise(followed).alias(f.name))
    return target.select(*cols)


def upsert_by_key(target: DataFrame, delta: DataFrame, keys: Sequence[str], dedupe: bool = True,
                  order_col: str = "updated_at") -> DataFrame:
    """Replace target rows whose key is in the delta and insert the rest; nothing is deleted.

    The delta is first reduced to one row per key (its current version). Both
    sides are hash-partitioned on the key once; the anti-join and the union
    keep that layout.
    """
    if dedupe:
        delta = latest_by_key(delta, keys, order_col)
    aligned = sync_schema(target, delta.schema)
    key_rows = delta.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = aligned[k].eqNullSafe(key_rows[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = aligned.join(key_rows, cond, "left_anti")
    return kept.unionByName(delta)


def upsert_stored(target: KeyedTable, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` (one row per key) into a stored table and return the stored rows.

    Only buckets that hold a key of the delta are read back and written anew. All
    are if the columns have changed or the table has outgrown its buckets.
    """
    if not target.exists():
        return target.replace(delta)
    stored = target.read()

    def columns(df: DataFrame) -> list:
        return [(f.name, f.dataType) for f in df.schema.fields]

    if columns(stored) != columns(delta) or target.buckets_wanted() > 2 * target.buckets:
        return target.replace(upsert_by_key(stored, delta, target.keys, dedupe=False))
    if target.buckets > 1:
        delta = reliable_checkpoint(delta)  # read for its buckets and for its rows
    touched = target.partitions_of(delta)
    target.overwrite_partitions(upsert_by_key(target.read(touched), delta, target.keys, dedupe=False))
    return target.read()


def new_source_columns(source: DataFrame) -> list[str]:
    """Columns of an opportunity source that the standard extract does not have."""
    known = {*OPPORTUNITY_COLUMNS, "opportunity_type", "is_deleted"}
    return [c for c in source.columns if c not in known]


def refresh_fct_opportunities(source: DataFrame, accounts: DataFrame, leads: DataFrame, target: KeyedTable,
                              lookback_days: int = 3, loaded_at: Column | None = None, full_refresh: bool = False,
                              carry: Sequence[str] | None = None) -> DataFrame:
    """One run of the opportunity fact; returns the stored result.

    ``carry`` names source columns that the fact keeps under their own names
    while the source has them; by default these are the columns that the
    standard extract lacks. A carried column is null in rows stored before it
    appeared, and leaves the fact when it leaves the source. ``full_refresh``
    rebuilds every row, so that renamed accounts, late lead attribution and
    deletions reach old deals.
    """
    stored = target.read() if target.exists() and not full_refresh else None
    wanted = new_source_columns(source) if carry is None else carry
    carried = [c for c in source.columns if c in wanted and c not in FCT_OPPORTUNITY_COLUMNS]
    delta = changed_since(source, high_water_mark(stored), lookback_days)
    current = latest_by_key(delta, ["opportunity_id"])
    rows = enrich_opportunities(current, accounts, leads, loaded_at if loaded_at is not None else _run_time(), carried)
    return target.replace(rows) if stored is None else upsert_stored(target, rows)


def refresh_fct_platform_usage(source: DataFrame, target: PartitionedTable, lookback_days: int = 3,
                               loaded_at: Column | None = None, full_refresh: bool = False) -> DataFrame:
    """One run of the usage fact keyed by (workspace_id, snapshot_date).

    The target is partitioned by snapshot month. Only the months the delta
    touches are read back, merged and rewritten, so a daily run costs the size
    of its delta's months, not of the whole fact. ``full_refresh`` replaces all
    months. Returns the stored fact.
    """
    stored = target.read() if target.exists() and not full_refresh else None
    delta = changed_since(source.select(*USAGE_COLUMNS), high_water_mark(stored), lookback_days)
    rows = (latest_by_key(delta, ["workspace_id", "snapshot_date"])
            .withColumn("loaded_at", loaded_at if loaded_at is not None else _run_time())
            .withColumn(target.partition_col, month_start(F.col("snapshot_date"))))
    if stored is not None:
        months = target.partitions_of(rows)
        if not months:
            return stored.select(*USAGE_COLUMNS, "loaded_at")
        old = stored.where(F.col(target.partition_col).isin(months))
        rows = upsert_by_key(old, rows, ["workspace_id", "snapshot_date"], dedupe=False)
    target.overwrite_partitions(rows, keep_others=not full_refresh)
    return (target.read() if target.exists() else rows).select(*USAGE_COLUMNS, "loaded_at")


def refresh_fct_arr(source: DataFrame, accounts: DataFrame, target: PartitionedTable, as_of: dt.date,
                    lookback_days: int = 3, spine_start: dt.date = SPINE_START,
                    loaded_at: Column | None = None, full_refresh: bool = False) -> DataFrame:
    """One run of the contract-month fact, partitioned by ``arr_month``; the target also stores ``updated_at``.

    Selected contracts get all their stored months replaced by months built from
    their current row: those updated after the mark minus the lookback, those
    whose stored months reach the last stored month (still running), and those
    whose term extends past the last stored month (they may have months that did
    not exist yet at the previous as-of date, including contracts that had not
    started). Unselected contracts keep their rows untouched. ``full_refresh``
    selects every contract.

    Most selected contracts only run on: their rows of past months come out as they
    are stored. Months in which nothing but the load time would change stay in
    place; the others are written anew.
    """
    loaded_at = loaded_at if loaded_at is not None else _run_time()
    stored = target.read() if target.exists() and not full_refresh else None
    current = current_contracts(source)
    if stored is None:
        rows = arr_rows(with_account_context(current, accounts), as_of, spine_start, loaded_at, keep_updated_at=True)
        target.overwrite_partitions(rows, keep_others=False)
        return target.read() if target.exists() else rows
    bounds = stored.agg(F.max("updated_at").alias("mark"), F.max("arr_month").alias("last")).first()
    running = target.read([bounds["last"]]).select(F.col("contract_id").alias("_rid")).distinct()
    # Both sides lie by contract already, so a merge moves no more rows and sends no ids through the driver.
    selected = current.join(running.hint("merge"), current.contract_id == running._rid, "left").where(
        (F.col("updated_at") > F.lit(bounds["mark"] - dt.timedelta(days=lookback_days)))
        | (F.add_months(month_start(F.col("end_date")), -1) > F.lit(bounds["last"]))
        | F.col("_rid").isNotNull()).drop("_rid")
    # One row per selected contract, read for its id and for its months.
    selected = reliable_checkpoint(with_account_context(selected, accounts))
    rows = arr_rows(selected, as_of, spine_start, loaded_at, keep_updated_at=True)
    ids = selected.select(F.col("contract_id").alias("_sid"))
    replaced = stored.join(ids, stored.contract_id == ids._sid, "left_semi")
    months = changed_partitions(replaced, rows, "arr_month", ignore=["loaded_at"])
    if months:
        old = target.read(months)
        kept = old.join(ids, old.contract_id == ids._sid, "left_anti")
        target.overwrite_partitions(kept.unionByName(rows.where(F.col("arr_month").isin(months))), replaced=months)
    return target.read() if target.exists() else rows


def changed_partitions(old: DataFrame, new: DataFrame, partition: str, ignore: Sequence[str] = ()) -> list:
    """Values of ``partition`` for which ``old`` and ``new`` (both without repeated rows) differ in any other column.

    Rows are hashed twice and the hashes combined per partition, where equal rows
    cancel out; only the partition values reach the driver.
    """
    compared = [c for c in new.columns if c not in ignore]
    # Hashing skips nulls, so the pattern of nulls is hashed too.
    row = [*compared, F.concat(*[F.isnull(c).cast("int").cast("string") for c in compared])]
    hashes = [F.xxhash64(F.lit(i), *row).alias(f"h{i}") for i in range(2)]
    sides = old.select(partition, *hashes, F.lit(-1).alias("n")).unionByName(
        new.select(partition, *hashes, F.lit(1).alias("n")))
    return [r[0] for r in sides.groupBy(partition).agg(
        F.bit_xor("h0").alias("x0"), F.bit_xor("h1").alias("x1"), F.sum("n").alias("n"))
        .where("x0 <> 0 or x1 <> 0 or n <> 0").collect()]


# Per stored revenue fact: its columns, key, the date that places a row in a month, and the amount it adds up.
REVENUE_FACTS = {
    "fct_opportunities": (FCT_OPPORTUNITY_COLUMNS, ["opportunity_id"], "opportunity_created_at", "arr_usd"),
    "fct_arr": (FCT_ARR_COLUMNS, ["contract_id", "arr_month"], "arr_month", "arr_usd"),
    "fct_platform_usage": ([*USAGE_COLUMNS, "loaded_at"], ["workspace_id", "snapshot_date"], "snapshot_date",
                           "recipe_runs"),
}


def refresh_revenue_facts(opportunities: DataFrame, accounts: DataFrame, leads: DataFrame, contracts: DataFrame,
                          usage: DataFrame, root: str, as_of: dt.date, full_refresh: bool = False) -> dict[str, DataFrame]:
    """Refresh the three revenue facts stored under ``root`` and return them by name.

    A full build and the incremental runs after it share these tables: the first
    run, or one with ``full_refresh``, builds them whole. The facts do not read
    each other, so their jobs are submitted together.
    """
    spark = opportunities.sparkSession
    runs = {
        "fct_opportunities": lambda path: refresh_fct_opportunities(
            opportunities, accounts, leads, KeyedTable(spark, path, ["opportunity_id"]), full_refresh=full_refresh),
        "fct_arr": lambda path: refresh_fct_arr(
            contracts, accounts, PartitionedTable(spark, path, "arr_month"), as_of, full_refresh=full_refresh),
        "fct_platform_usage": lambda path: refresh_fct_platform_usage(
            usage, PartitionedTable(spark, path, "snapshot_month"), full_refresh=full_refresh),
    }
    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        started = {name: pool.submit(run, f"{root}/{name}") for name, run in runs.items()}
        return {name: job.result() for name, job in started.items()}


def revenue_fact_totals(facts: dict[str, DataFrame]) -> DataFrame:
    """Rows and amount of each stored fact per month, to reconcile one load with another."""
    out = None
    for name, fact in facts.items():
        _, _, date, amount = REVENUE_FACTS[name]
        totals = (fact.groupBy(month_start(F.col(date)).alias("month"))
                  .agg(F.count("*").alias("row_count"),
                       F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,6)").alias("amount"))
                  .select(F.lit(name).alias("fact"), "month", "row_count", "amount"))
        out = totals if out is None else out.unionByName(totals)
    return out


def revenue_fact_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows per fact and month that a load left unchanged, changed, added or removed.

    Rows are matched by the fact's key and compared in all columns but the load
    time. A changed row counts in its new month. Both sides are grouped by the key
    together, so each row is shuffled once.
    """
    out = None
    for name in after:
        columns, keys, date, _ = REVENUE_FACTS[name]
        row = F.struct(*[c for c in columns if c != "loaded_at"])
        sides = (before[name].select(*keys, row.alias("old"), F.lit(None).cast(after[name].select(row).schema[0].dataType)
                                     .alias("new"))
                 .unionByName(after[name].select(*keys, F.lit(None).cast(before[name].select(row).schema[0].dataType)
                                                 .alias("old"), row.alias("new"))))
        pairs = sides.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        old, new = F.col("old"), F.col("new")
        counts = (pairs.groupBy(month_start(F.coalesce(new, old)[date]).alias("month"))
                  .agg(F.count_if(old.eqNullSafe(new)).alias("unchanged"),
                       F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("changed"),
                       F.count_if(old.isNull()).alias("added"),
                       F.count_if(new.isNull()).alias("removed"))
                  .select(F.lit(name).alias("fact"), "month", "unchanged", "changed", "added", "removed"))
        out = counts if out is None else out.unionByName(counts)
    return out


def refresh_account_history(source: DataFrame, target: StoredTable, lookback_days: int = 3) -> DataFrame:
    """One run of the account history (type 2): one row per period in which an account's columns stay the same.

    Of rows with equal account and ``updated_at`` the greatest counts. A new
    period starts where any other column differs from the version before; rows
    without ``updated_at`` come first. A run reads the versions after the stored
    mark minus the lookback (and undated ones), merges them with the stored
    periods of the accounts they belong to, and keeps all other accounts' rows as
    they are. History that the source no longer holds stays. The stored table
    also has ``last_seen``, the account's latest ``updated_at``, as the mark.
    """
    stored = target.read() if target.exists() else None
    mark = high_water_mark(stored, "last_seen")
    state = [c for c in source.columns if c not in ("account_id", "updated_at")]
    fresh = source
    if mark is not None:
        fresh = source.where(F.col("updated_at").isNull()
                             | (F.col("updated_at") > F.lit(mark - dt.timedelta(days=lookback_days))))
    versions = fresh.select("account_id", "updated_at", *state, F.col("updated_at").alias("last_seen"))
    kept = None
    if stored is not None:
        touched = fresh.select("account_id").distinct()
        kept = stored.join(touched, "account_id", "left_anti")
        versions = versions.unionByName(stored.join(touched, "account_id", "left_semi").select(
            "account_id", F.col("valid_from").alias("updated_at"), *state, "last_seen"))
    one = latest_by_key(versions, ["account_id", "updated_at"])
    account = Window.partitionBy("account_id")
    by_time = account.orderBy(F.col("updated_at").asc_nulls_first())
    starts = (one.withColumn("last_seen", F.max("last_seen").over(account))
              .withColumn("_before", F.lag(F.struct(*state)).over(by_time))
              .where(~F.struct(*state).eqNullSafe(F.col("_before"))))
    periods = starts.select(
        "account_id", F.row_number().over(by_time).alias("version"), *state,
        F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to"), "last_seen")
    periods = periods.select("account_id", "version", *state, "valid_from", "valid_to",
                             F.col("valid_to").isNull().alias("is_current"), "last_seen")
    return target.replace(periods if kept is None else kept.unionByName(periods))


def _run_time() -> Column:
    """One run time fixed on the Spark driver, so every task and retry stamps the same value."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
