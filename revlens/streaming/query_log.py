"""Scoring queries continuously as they are appended to the query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from revlens.sources.stored import AppendOnlyTable
from revlens.streaming import file_stream, run_available

LOG_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()), T.StructField("prompt", T.StringType()),
    T.StructField("query_text", T.StringType()), T.StructField("execution_status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()), T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("rows_produced", T.LongType()), T.StructField("bytes_scanned", T.LongType()),
    T.StructField("warehouse_name", T.StringType())])
