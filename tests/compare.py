"""Comparing a Spark result with a DuckDB statement over the same parquet tables.

Used by the test suite to check jobs against their reference SQL. Values are
normalised (decimals and floats to rounded floats, dates and times to ISO text,
nested values to JSON-like text) and rows compared as sorted multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = ["accounts", "leads", "opportunities", "stage_history", "contracts", "platform_usage",
          "user_activity", "usage_landing", "support_tickets", "query_history", "semantic_models",
          "questions"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, places)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, places)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(df, folder: str, sql: str, drop: tuple[str, ...] = (), places: int = 6) -> list[str]:
    """Differences between the Spark frame and the SQL result; empty when they agree."""
    keep = [c for c in df.columns if c not in drop]
    spark_rows = normalise([tuple(r) for r in df.select(*keep).collect()], places)
    cols, rows = duckdb_rows(folder, sql)
    idx = [cols.index(c) for c in keep if c in cols]
    problems = []
    missing = [c for c in keep if c not in cols]
    if missing:
        problems.append(f"columns missing from SQL: {missing}")
        return problems
    duck_rows = normalise([tuple(r[i] for i in idx) for r in rows], places)
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} vs {len(duck_rows)}")
    sa, sb = set(spark_rows), set(duck_rows)
    only_spark = [r for r in spark_rows if r not in sb][:3]
    only_sql = [r for r in duck_rows if r not in sa][:3]
    if only_spark or only_sql:
        problems.append(f"only in Spark: {only_spark}; only in SQL: {only_sql}")
    elif spark_rows != duck_rows:
        problems.append("same rows with different multiplicities")
    return problems
