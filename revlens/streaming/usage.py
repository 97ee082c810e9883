"""The usage load as a stream over landed record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.operators.ingest import UsageStore, load_usage_batch, recipes_view
from revlens.streaming import file_stream, run_available

LANDING_SCHEMA = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", T.StringType())])


def ingest_usage_stream(spark: SparkSession, landing: str, store: UsageStore, checkpoint: str,
                        base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed usage records as they arrive; returns the recipes table after the run.

    Each micro-batch is parsed, its bad records quarantined, and its good records
    upserted into the recipes and connections tables before the control mark
    advances.
    """
    stream = file_stream(spark, landing, LANDING_SCHEMA, base_path, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_usage_batch(batch, store, apply_mark=False)

    run_available(stream, handle, checkpoint, "ingest_usage_stream")
    return recipes_view(store)
