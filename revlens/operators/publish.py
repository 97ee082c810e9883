"""Publishing verified queries into a table keyed by file path.

Each scored query gets one status: ``skipped`` (not eligible), ``error``
(eligible but without an id or text), ``updated`` (its path is already stored)
or ``pushed`` (new). A dry run writes nothing and previews the first 300
characters of each file. The upsert replaces stored rows by path and never
deletes; it reads and writes only the buckets of the paths published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.versions import latest_by_key
from revlens.operators import query_log as Q
from revlens.operators.incremental import upsert_stored
from revlens.session import reliable_checkpoint
from revlens.sources.stored import KeyedTable

PREVIEW_CHARS = 300

VERIFIED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("query_id", T.StringType()),
    T.StructField("total_score", T.IntegerType()), T.StructField("content", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])


def publish_verified_queries(scored: DataFrame, table: KeyedTable, scored_at: str, dry_run: bool = False,
                             folder: str = "verified_queries") -> DataFrame:
    """Report one status row per scored query; unless ``dry_run``, upsert the published files."""
    current = table.read() if table.exists() else scored.sparkSession.createDataFrame([], VERIFIED_SCHEMA)
    stored_paths = current.select(F.col("path").alias("stored_path")).distinct()
    invalid = (F.col("query_id").isNull() | (F.col("query_id") == "")
               | F.col("query_text").isNull() | (F.col("query_text") == ""))
    candidates = scored.select(
        "query_id", "total_score", "vqr_eligible", "prompt", "query_text", "execution_status", "signals",
        F.when(F.col("vqr_eligible") & ~invalid, Q.path_column(folder)).alias("path"),
        F.when(F.col("vqr_eligible") & ~invalid, Q.render_content(scored_at)).alias("content"))
    joined = candidates.join(stored_paths, candidates.path == stored_paths.stored_path, "left")
    status = (F.when(~F.col("vqr_eligible"), F.lit("skipped"))
              .when(F.col("path").isNull(), F.lit("error"))
              .when(F.lit(dry_run), F.lit("dry_run"))
              .when(F.col("stored_path").isNotNull(), F.lit("updated"))
              .otherwise(F.lit("pushed")))
    preview = F.when(F.lit(dry_run) & F.col("path").isNotNull(),
                     F.concat(F.substring("content", 1, PREVIEW_CHARS), F.lit("...")))
    report = joined.select("query_id", "total_score", "path", status.alias("status"), preview.alias("preview"),
                           "content")
    if dry_run:
        return report.drop("content")
    # Scored and rendered once: the write and the returned report read the same rows.
    report = reliable_checkpoint(report)
    published = (report.where(F.col("status").isin("pushed", "updated"))
                 .select("path", "query_id", "total_score", "content",
                         F.lit(scored_at).cast("timestamp").alias("scored_at")))
    upsert_stored(table, latest_by_key(published, ["path"], "query_id"))
    return report.drop("content")
