"""Structured Streaming jobs.

Each job reads new files of a landing folder with ``trigger(availableNow=True)``,
processes what has arrived and stops. Progress lives in a checkpoint folder on
shared storage, so a rerun after a stop resumes from the last committed batch.
Every micro-batch is written with ``foreachBatch`` into versioned tables using
idempotent rules (keep-latest upserts, anti-joins on keys), so a batch replayed
after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream over ``path`` (a folder or a glob; ``base_path`` anchors a glob)."""
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available through ``handler(batch_df, batch_id)`` and stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
