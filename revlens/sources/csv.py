"""CSV extracts: typed seed tables and query logs.

Both readers declare every type (no inference) and keep text exactly as written:
leading and trailing spaces, quotes, line breaks inside quoted fields and
non-Latin letters survive; only an empty unquoted field is null. ``multiLine``
CSV cannot be split inside a file, so large extracts should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("account_name", T.StringType()),
    T.StructField("account_type", T.StringType()), T.StructField("industry", T.StringType()),
    T.StructField("employee_count", T.LongType()), T.StructField("billing_country", T.StringType()),
    T.StructField("billing_state", T.StringType()), T.StructField("annual_revenue_usd", T.DecimalType(18, 2)),
    T.StructField("owner_id", T.StringType()), T.StructField("created_at", T.DateType()),
    T.StructField("updated_at", T.DateType()), T.StructField("is_deleted", T.BooleanType()),
])

_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
            "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession):
    # nullValue unset: an empty unquoted field is null while a quoted "" stays empty text.
    return spark.read.options(**_OPTIONS).option("nullValue", None)


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header row, read without inferring any type."""
    return _reader(spark).option("inferSchema", "false").csv(path).columns


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType = ACCOUNTS_SCHEMA) -> DataFrame:
    """Read headed CSV files with a declared schema. Columns follow the header; a header
    column the schema does not declare is an error."""
    declared = {f.name: f for f in schema.fields}
    cols = header_columns(spark, path)
    unknown = [c for c in cols if c not in declared]
    if unknown:
        raise ValueError(f"undeclared columns in {path}: {unknown}")
    ordered = T.StructType([declared[c] for c in cols])
    return _reader(spark).option("enforceSchema", "false").schema(ordered).csv(path)


LOG_REQUIRED = ("query_id", "query_text")


def read_query_history(spark: SparkSession, path: str) -> DataFrame:
    """The scorer's four fields from a CSV query log, selected by header name.

    ``query_id`` and ``query_text`` are required. A missing prompt column gives empty
    text and a missing status column ``UNKNOWN``; so do null or empty values.
    Other columns are ignored.
    """
    cols = header_columns(spark, path)
    missing = [c for c in LOG_REQUIRED if c not in cols]
    if missing:
        raise ValueError(f"query log {path} lacks required columns {missing}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    raw = _reader(spark).option("enforceSchema", "false").schema(schema).csv(path)

    def text(c: str, default: str):
        if c not in cols:
            return F.lit(default)
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(default)).otherwise(F.col(c))

    return raw.select(F.col("query_id"), text("prompt", "").alias("prompt"),
                      text("query_text", "").alias("query_text"),
                      text("execution_status", "UNKNOWN").alias("execution_status"))
