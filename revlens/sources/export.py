"""JSON Lines export of score records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON object per row, nested lists kept, null fields written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", "false").json(path)
