"""Usage-ingestion jobs over a folder holding the landed records and usage snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import ingest as G
from revlens.operators import marts as M
from revlens.session import reliable_checkpoint, run_dir
from revlens.sources.stored import AppendOnlyTable, StoredTable
from revlens.sources.tables import Tables

log = logging.getLogger(__name__)


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed good records; bad ones are written with a reason to a quarantine table.

    The landing records are parsed once and checkpointed; both outputs read that.
    """
    parsed = reliable_checkpoint(G.parse_landed(Tables(spark, folder).usage_landing))
    good = parsed.where(F.col("reason").isNull()).select(*G.GOOD_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select("record_id", "landed_at", "payload", "reason")
    stored = StoredTable(spark, f"{run_dir(spark, 'quarantine')}/usage_quarantine").replace(bad)
    log.warning("quarantined %d landed usage records", stored.count())
    return good


def usage_daily_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily recipes and connections tables; return them joined by workspace and date."""
    recipes, connections = G.usage_daily_tables(M.fct_platform_usage(Tables(spark, folder).platform_usage))
    root = run_dir(spark, "usage_daily")
    r = StoredTable(spark, f"{root}/usage_recipes_daily").replace(recipes)
    c = StoredTable(spark, f"{root}/usage_connections_daily").replace(connections).drop("updated_at")
    return r.join(c, ["workspace_id", "date"]).select(
        "workspace_id", "date", "active_recipes", "total_recipes", "active_connections", "total_connections",
        "updated_at")


def ingest_usage(spark: SparkSession, folder: str, root: str | None = None,
                 batch_days: int | None = None) -> DataFrame:
    """Load all landed records past the stored mark into the daily tables; returns the recipes table.

    ``root`` holds the tables and the control table between runs (a fresh folder
    when omitted). A catch-up over many days runs as one set-based pass with one
    audit row per UTC landing day; ``batch_days`` splits it into sequential batches.
    """
    store = G.UsageStore(spark, root or run_dir(spark, "ingest_usage"))
    for res in G.ingest_usage(Tables(spark, folder).usage_landing, store, batch_days):
        log.warning("usage load: mark %s, loaded %d, rejected %d", res["mark"], res["loaded"], res["rejected"])
    if not store.recipes.exists():
        return spark.createDataFrame([], "workspace_id string, date date, active_recipes bigint, "
                                         "total_recipes bigint, updated_at timestamp")
    return G.recipes_view(store)


def landing_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Stream path for table ``name`` of ``folder``: the folder itself, or a one-file glob anchored at ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return f"{folder.rstrip('/')}/{name}.parquet", None
    return f"{folder.rstrip('/')}/{name}.parq[u]et", folder


def ingest_usage_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from revlens.streaming.usage import ingest_usage_stream as run
    base = root or run_dir(spark, "ingest_usage_stream")
    src, base_path = landing_source(spark, folder, "usage_landing")
    return run(spark, src, G.UsageStore(spark, base), f"{base}/_checkpoint", base_path)


def active_users_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from revlens.streaming.activity import active_users_stream as run
    base = root or run_dir(spark, "active_users_stream")
    src, base_path = landing_source(spark, folder, "user_activity")
    return run(spark, src, base, f"{base}/_checkpoint", base_path)


def user_sessions_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sessions of every user from the activity stream, with late events brought in from the correction table."""
    from revlens.streaming.sessions import user_sessions_stream as run
    base = root or run_dir(spark, "user_sessions_stream")
    src, base_path = landing_source(spark, folder, "user_activity")
    return run(spark, src, base, f"{base}/_checkpoint", base_path)


def score_query_log_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    from revlens.streaming.query_log import score_query_log_stream as run
    base = root or run_dir(spark, "score_query_log_stream")
    src, base_path = landing_source(spark, folder, "query_history")
    return run(spark, src, AppendOnlyTable(spark, f"{base}/query_scores"), f"{base}/_checkpoint", base_path)
