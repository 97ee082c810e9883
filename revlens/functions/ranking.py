"""Global ranking without funnelling all rows into one task.

``row_number()`` over a window with no partition moves the whole frame into a
single task. Here the frame is range-partitioned on the ordering (Spark samples
the keys to balance the ranges), sorted within each partition, and each row's
position inside its partition is read from ``monotonically_increasing_id``,
which numbers rows in partition order. A table with one row per partition
(its size is bounded by the partition count, not by the data) turns those local
positions into global ranks through cumulative partition sizes. The ordering
must be total (end it with a unique key) for ranks to be deterministic.

The partitioned, sorted frame is read twice (for partition sizes and for the
rows), so it is materialised once with a reliable ``checkpoint()`` into the
session's checkpoint folder: both reads then see the same partitions even if
range sampling or adaptive planning would differ between two computations,
and a lost executor recovers from the checkpoint files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import reliable_checkpoint


def global_rank(df: DataFrame, order: list[Column], rank_name: str = "rank", partitions: int | None = None,
                extra_counts: dict[str, Column] | None = None, total_name: str | None = None) -> DataFrame:
    """``df`` with a 1-based ``rank_name`` following ``order``.

    ``extra_counts`` adds, on every row, the number of rows of the whole frame
    where each given boolean column is true; ``total_name`` adds the row count.
    """
    extra_counts = extra_counts or {}
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flags = [c.alias(f"_x_{name}") for name, c in extra_counts.items()]
    ordered = (df.select("*", *flags).repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ordered = reliable_checkpoint(ordered)
    sizes = ordered.groupBy("_pid").agg(
        F.count("*").alias("_n"),
        *[F.count_if(F.col(f"_x_{name}")).alias(f"_c_{name}") for name in extra_counts])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        F.col("_pid").alias("_opid"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *([F.sum("_n").over(everything).alias(total_name)] if total_name else []),
        *[F.sum(f"_c_{name}").over(everything).alias(name) for name in extra_counts])
    joined = ordered.join(F.broadcast(offsets), ordered["_pid"] == offsets["_opid"])
    keep = [c for c in df.columns]
    return joined.select((F.col("_offset") + F.col("_pos") + 1).cast("int").alias(rank_name), *keep,
                         *([total_name] if total_name else []), *extra_counts.keys())
