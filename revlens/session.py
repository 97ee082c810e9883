"""Session settings and the shared work folder.

Jobs that write tables (stored marts, incremental targets, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is expected to be on shared storage reachable by every executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Let Spark remove the checkpoint files it wrote once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "revlens") -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: stored tables and stream checkpoints
    must live on storage every executor and a restarted driver can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/revlens/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """``df.checkpoint(eager=True)`` into the shared folder, whose name the context learns
    from ``spark.checkpoint.dir`` when it was set after start-up."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)


def let_workers_import(spark: SparkSession) -> None:
    """Let the Python workers of a local session find this library wherever the session was started.

    On a cluster the library is installed on the nodes or sent with ``--py-files``.
    """
    if spark.sparkContext.master.startswith("local["):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        spark.sparkContext.environment.setdefault("PYTHONPATH", root)
