"""Intermediate tables of the corpus operators, kept on the folder every executor shares."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below ``spark.checkpoint.dir``.

    A session without that setting gets a temporary folder if it runs locally;
    on a cluster it is an error, because executors would not see each other's files.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        shared = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", shared)
    return f"{shared.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the written rows.

    Later steps read the files, so a lost executor never makes them recompute ``df``.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let_workers_import(spark: SparkSession) -> None:
    """Let the Python workers of a local session find this library wherever the session was started.

    On a cluster the library is installed on the nodes or sent with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local["):
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        spark.sparkContext.environment.setdefault("PYTHONPATH", root)
