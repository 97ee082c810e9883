"""Loading landed usage records: parsing with quarantine, daily tables, marks and audit.

Landed records carry one JSON payload each. Parsing is a single ``from_json``
in permissive mode with a corrupt-record column, so a bad payload becomes a
quarantined row with a reason and never stops the batch. Good records are
folded into two daily tables (recipes, connections) keyed by workspace and
date, keeping the record with the greatest ``updated_at`` (ties to the greatest
record id); that rule is associative, so loading batch by batch, replaying a
batch or loading everything at once all give the same tables. The daily tables
are partitioned by month and a batch rewrites only the months it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.versions import one_row_per_key
from revlens.session import reliable_checkpoint
from revlens.sources.stored import AppendOnlyTable, PartitionedTable, StoredTable

COUNTERS = ("active_recipes", "total_recipes", "active_connections", "total_connections", "recipe_runs")

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("workspace_id", T.VariantType()), T.StructField("account_id", T.StringType()),
     T.StructField("date", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField("updated_at", T.StringType()), T.StructField("_corrupt", T.StringType())])

GOOD_COLUMNS = ["record_id", "landed_at", "workspace_id", "account_id", "date", *COUNTERS, "updated_at"]

RECIPES = ["workspace_id", "date", "active_recipes", "total_recipes", "updated_at"]
CONNECTIONS = ["workspace_id", "date", "active_connections", "total_connections", "updated_at"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType())])

CONTROL_SCHEMA = T.StructType([
    T.StructField("pipeline", T.StringType()), T.StructField("batch_day", T.DateType()),
    T.StructField("high_water_mark", T.TimestampType()), T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("run_at", T.TimestampType())])

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_instant(text: Column) -> Column:
    """An ISO-8601 instant; text without a zone designator is read as UTC."""
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` starts with a JSON value and holds nothing after it.

    The parser stops after the first value. Put into an array, that value must be
    its only element, and with a further element there must be two: a comma after
    the value breaks the first rule, a closing bracket the second.
    """
    def elements(end: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit("["), text, F.lit(end)), "array<string>", _JSON_OPTIONS))

    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def parse_landed(records: DataFrame) -> DataFrame:
    """Parsed fields plus ``reason`` (null for good records). Repeated record ids count once."""
    distinct = one_row_per_key(records, ["record_id"])
    p = F.from_json(F.col("payload"), PAYLOAD_SCHEMA,
                    _JSON_OPTIONS | {"columnNameOfCorruptRecord": "_corrupt"})
    parsed = distinct.select("record_id", "landed_at", "payload", p.alias("j"))
    text = F.regexp_replace(F.coalesce(F.col("payload"), F.lit("")), r"^\s+|\s+$", "")
    date = F.col("j.date")
    updated = F.col("j.updated_at")
    ws = F.when(F.schema_of_variant("j.workspace_id") == "STRING", F.try_variant_get("j.workspace_id", "$", "string"))
    reason = (F.when(F.col("payload").isNull() | (text == ""), F.lit("empty payload"))
              .when(~text.startswith("{") | F.col("j").isNull(), F.lit("not a JSON object"))
              .when(~is_one_json_value(F.col("payload")), F.lit("text after the JSON object, or unparseable JSON"))
              .when(F.col("j._corrupt").isNotNull(), F.lit("unparseable JSON or non-integer counter"))
              .when(ws.isNull() | (ws == ""), F.lit("missing workspace_id"))
              .when(date.isNull() | ~date.rlike(_DATE_RE) | F.try_to_date(date, "yyyy-MM-dd").isNull(),
                    F.lit("invalid date"))
              .when(updated.isNull() | ~updated.rlike(_INSTANT_RE) | utc_instant(updated).isNull(),
                    F.lit("invalid updated_at")))
    return parsed.select(
        "record_id", "landed_at", "payload",
        ws.alias("workspace_id"), F.col("j.account_id").alias("account_id"),
        F.try_to_date(date, "yyyy-MM-dd").alias("date"),
        *[F.col(f"j.{c}").alias(c) for c in COUNTERS],
        utc_instant(updated).alias("updated_at"),
        reason.alias("reason"))


def quarantine_bad_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with a reason). Good plus quarantined equals the distinct records."""
    parsed = parse_landed(records)
    good = parsed.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("record_id", "landed_at", "payload", "reason")
    return good, bad


def keep_latest(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key: greatest ``updated_at``, ties to the greatest ``record_id``. A map-side-combined aggregate."""
    packed = F.struct(F.col("updated_at").alias("_u"), F.col("record_id").alias("_r"),
                      *[F.col(c).alias(c) for c in columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max(packed).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in columns if c not in keys], F.col("_v._r").alias("record_id"))


def usage_daily_tables(usage_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recipes and connections tables from the usage fact (one row per workspace and day).

    ``updated_at`` becomes the instant at 00:00 UTC of that date.
    """
    midnight = F.timestamp_seconds(F.unix_date(F.col("updated_at")).cast("long") * 86400)
    base = usage_fact.select("workspace_id", F.col("snapshot_date").alias("date"), *COUNTERS[:4],
                             midnight.alias("updated_at"))
    return base.select(*RECIPES), base.select(*CONNECTIONS)


class UsageStore:
    """The stored tables of the usage load under one folder."""

    def __init__(self, spark, root: str, pipeline: str = "usage_daily"):
        self.pipeline = pipeline
        self.recipes = PartitionedTable(spark, f"{root}/usage_recipes_daily", "month")
        self.connections = PartitionedTable(spark, f"{root}/usage_connections_daily", "month")
        self.quarantine = AppendOnlyTable(spark, f"{root}/usage_quarantine")
        self.control = StoredTable(spark, f"{root}/usage_control")

    def mark(self):
        """Greatest landed_at loaded so far, or None before the first load."""
        if not self.control.exists():
            return None
        return self.control.read().where(F.col("pipeline") == self.pipeline).agg(F.max("high_water_mark")).first()[0]


def _merge_latest(table: PartitionedTable, good: DataFrame, columns: list[str]) -> None:
    """Fold good records into the daily table, rewriting only the months they touch."""
    rows = good.select(*columns, "record_id").withColumn("month", F.trunc(F.col("date"), "month"))
    months = table.partitions_of(rows)
    if not months:
        return
    if table.exists():
        old = table.read().where(F.col("month").isin(months)).select(*columns, "record_id", "month")
        rows = old.unionByName(rows)
    merged = keep_latest(rows, ["workspace_id", "date"], columns)
    table.overwrite_partitions(merged.withColumn("month", F.trunc(F.col("date"), "month")))


def load_usage_batch(records: DataFrame, store: UsageStore, apply_mark: bool = True) -> dict:
    """Load one batch of landed records past the stored mark; returns the audit figures.

    Order of writes: quarantine, recipes, connections, then the control row. The
    mark advances only after the data is written, so a stop at any point leaves
    either the old mark (and the batch is replayed harmlessly) or the new one.
    Audit rows are one per UTC day of ``landed_at`` in the batch. A stream passes
    ``apply_mark=False``: its checkpoint already tracks progress, and a landing
    file that arrives out of order must still be loaded.
    """
    mark = store.mark()
    pending = records if (mark is None or not apply_mark) else records.where(F.col("landed_at") > F.lit(mark))
    parsed = reliable_checkpoint(parse_landed(pending))
    good = parsed.where(F.col("reason").isNull()).select(*GOOD_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("record_id", "landed_at", "payload", "reason")
    days = (parsed.groupBy(utc_day(F.col("landed_at")).alias("batch_day"))
            .agg(F.max("landed_at").alias("high_water_mark"),
                 F.count_if(F.col("reason").isNull()).alias("loaded"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected")))
    audit = days.collect()
    if not audit:
        return {"mark": mark, "loaded": 0, "rejected": 0}
    store.quarantine.append_new(bad, ["record_id"])
    _merge_latest(store.recipes, good, RECIPES)
    _merge_latest(store.connections, good, CONNECTIONS)
    run_time = dt.datetime.now(dt.timezone.utc)
    spark = records.sparkSession
    rows = [(store.pipeline, r["batch_day"], r["high_water_mark"], r["loaded"], r["rejected"], run_time)
            for r in audit]
    new_rows = spark.createDataFrame(rows, CONTROL_SCHEMA)
    if store.control.exists():
        # A replayed batch finds its audit rows (same day and mark) already stored.
        old = store.control.read()
        new_rows = new_rows.join(old.select("pipeline", "batch_day", "high_water_mark"),
                                 ["pipeline", "batch_day", "high_water_mark"], "left_anti")
        control = old.unionByName(new_rows)
    else:
        control = new_rows
    store.control.replace(control)
    loaded, rejected = sum(r["loaded"] for r in audit), sum(r["rejected"] for r in audit)
    return {"mark": max(r["high_water_mark"] for r in audit), "loaded": loaded, "rejected": rejected}


def ingest_usage(records: DataFrame, store: UsageStore, batch_days: int | None = None) -> list[dict]:
    """Load all pending landed records, in batches of ``batch_days`` UTC days of ``landed_at``
    (all pending days in one batch when None). Returns the audit figures of each batch."""
    results = []
    while True:
        mark = store.mark()
        pending = records if mark is None else records.where(F.col("landed_at") > F.lit(mark))
        if batch_days is None:
            batch = pending
        else:
            first = pending.agg(F.min(utc_day(F.col("landed_at")))).first()[0]
            if first is None:
                return results
            batch = pending.where(utc_day(F.col("landed_at")) < F.lit(first + dt.timedelta(days=batch_days)))
        res = load_usage_batch(batch, store)
        results.append(res)
        if batch_days is None or res["loaded"] + res["rejected"] == 0:
            return results


def _daily_view(table: PartitionedTable, columns: list[str]) -> DataFrame:
    """The stored daily rows; none before the first good record."""
    if table.exists():
        return table.read().select(*columns)
    types = ["string", "date", "long", "long", "timestamp"]
    return table.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(columns, types)))


def recipes_view(store: UsageStore) -> DataFrame:
    return _daily_view(store.recipes, RECIPES)


def connections_view(store: UsageStore) -> DataFrame:
    return _daily_view(store.connections, CONNECTIONS)
