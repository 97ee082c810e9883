"""Materialising a model: as a temporary view, or as a stored table with a load time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.stored import StoredTable


def materialize_model(df: DataFrame, name: str, mode: str = "view", path: str | None = None,
                      load_time_column: str | None = "loaded_at") -> DataFrame:
    """Publish ``df`` under ``name``.

    ``mode="view"`` registers a temporary view (nothing is computed). ``mode="table"``
    writes a new version of the stored table at ``path`` (a full refresh),
    stamping one load time fixed on the Spark driver, and registers the view
    on the stored rows.
    """
    if mode == "view":
        df.createOrReplaceTempView(name)
        return df
    if mode != "table":
        raise ValueError(f"unknown mode {mode!r}")
    if not path:
        raise ValueError("a table needs a path")
    if load_time_column:
        df = df.withColumn(load_time_column, F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
    stored = StoredTable(df.sparkSession, path).replace(df)
    stored.createOrReplaceTempView(name)
    return stored
