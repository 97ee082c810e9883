"""Runnable jobs. Each takes a SparkSession and the folder holding the source
tables, and returns the job's result as a lazy DataFrame (jobs that store tables
write them and return what they read back)."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the source tables.

    These independent formulations serve as test oracles for the Spark jobs.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
