"""Stored tables on parquet.

Parquet has no MERGE and a table cannot be overwritten while it is being read.
A stored table is therefore a folder of immutable data folders plus numbered
pointer files, each naming the folders that make up one version. A writer builds
the new data completely and then creates the next pointer; nothing that a pointer
names is ever changed. Readers take the highest pointer, so a run stopped at any
step leaves the previous version current, and a rerun starts from it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_POINTERS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def _read_pointer(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """The number and content (partition value -> data folder) of the highest pointer; (0, {}) if there is none."""
    fs, folder = _fs(spark, f"{table}/{_POINTERS}")
    if not fs.exists(folder):
        return 0, {}
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    numbers = [int(name) for name in names if name.isdigit()]
    if not numbers:
        return 0, {}
    stream = fs.open(_fs(spark, f"{table}/{_POINTERS}/{max(numbers):012d}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def _write_pointer(spark: SparkSession, table: str, number: int, content: dict[str, str]) -> None:
    """Create pointer ``number``: a hidden file is written whole and then renamed to a name that is still free."""
    target = f"{table}/{_POINTERS}/{number:012d}"
    fs, hidden = _fs(spark, f"{table}/{_POINTERS}/.{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(json.dumps(content).encode("utf-8")))
    finally:
        out.close()
    _, final = _fs(spark, target)
    if fs.exists(final) or not fs.rename(hidden, final):
        raise RuntimeError(f"another run has written version {number} of {table}")


class StoredTable:
    """A parquet table at ``path`` with all-or-nothing replacement."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return bool(_read_pointer(self.spark, self.path)[1])

    def read(self) -> DataFrame:
        _, content = _read_pointer(self.spark, self.path)
        if not content:
            raise FileNotFoundError(f"no stored version at {self.path}")
        return self.spark.read.parquet(f"{self.path}/{content['']}")

    def read_or_empty(self, schema) -> DataFrame:
        """The stored rows, or an empty frame of ``schema`` when nothing is stored yet."""
        if self.exists():
            return self.read()
        return self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version, switch to it and return the stored rows."""
        number, _ = _read_pointer(self.spark, self.path)
        version = f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{version}")
        _write_pointer(self.spark, self.path, number + 1, {"": version})
        return self.read()


class PartitionedTable:
    """A parquet table partitioned by one column whose runs rewrite only the partitions they touch.

    Large facts that receive small, recent deltas (usage snapshots, daily usage
    tables) are stored this way: a run reads only the affected partitions, merges
    its delta into them, and writes them anew beside the old ones. The next
    pointer then names the new folders for these partitions and the old folders
    for the rest. A run stopped before that changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_col = partition_col

    def exists(self) -> bool:
        """True once at least one partition has been stored."""
        return bool(_read_pointer(self.spark, self.path)[1])

    def read(self, partitions: list | None = None) -> DataFrame:
        """The stored rows, or those of some partition values; only their files are listed and read."""
        _, content = _read_pointer(self.spark, self.path)
        if not content:
            raise FileNotFoundError(f"no stored partition at {self.path}")
        every = [f"{self.path}/{folder}" for folder in content.values()]
        if partitions is None:
            return self.spark.read.parquet(*every)
        names = {self._name(value) for value in partitions}
        chosen = [f"{self.path}/{folder}" for name, folder in content.items() if name in names]
        return self.spark.read.parquet(*chosen) if chosen else self.spark.read.parquet(every[0]).limit(0)

    @staticmethod
    def _name(value) -> str:
        """The partition's name in pointers and folders."""
        return "null" if value is None else str(value)

    def _partition(self) -> Column:
        """The partition that a row belongs to."""
        return F.col(self.partition_col)

    def partitions_of(self, df: DataFrame) -> list:
        """The distinct partition values of ``df`` (bounded by the partition count, e.g. months)."""
        return [r[0] for r in df.select(self.partition_col).distinct().collect()]

    def overwrite_partitions(self, df: DataFrame, keep_others: bool = True, replaced: list | None = None,
                             arranged: bool = False) -> None:
        """Replace the partitions present in ``df``; every other partition is left as it is,
        or leaves the table when ``keep_others`` is false. Partitions named in ``replaced``
        leave it too if ``df`` has no row for them.

        The rows are rebalanced by partition, so that a large partition is written
        by several tasks and a small one by a single task. ``arranged`` rows lie together
        by partition already and are written without moving them again.
        """
        number, content = _read_pointer(self.spark, self.path)
        version, folder_col = f"v-{uuid.uuid4().hex}", "_partition"
        value = F.coalesce(self._partition().cast("string"), F.lit("null"))
        rows = df.withColumn(folder_col, value)
        ((rows if arranged else rows.hint("rebalance", F.col(folder_col)))
         .write.mode("errorifexists").partitionBy(folder_col).parquet(f"{self.path}/{version}"))
        fs, written = _fs(self.spark, f"{self.path}/{version}")
        prefix = f"{folder_col}="
        names = [status.getPath().getName() for status in fs.listStatus(written)]
        new = {name[len(prefix):]: f"{version}/{name}" for name in names if name.startswith(prefix)}
        gone = {self._name(value) for value in replaced or []}
        kept = {name: folder for name, folder in content.items() if keep_others and name not in gone}
        if kept | new != content:
            _write_pointer(self.spark, self.path, number + 1, kept | new)


class KeyedTable(PartitionedTable):
    """A parquet table dealt into hash buckets of its key, so that an upsert rewrites only the buckets it touches.

    The number of buckets follows the size of the table: a full write chooses it
    for buckets of about ``bucket_bytes``, and a table that has outgrown its
    buckets is due for a full write. Small tables have a single bucket.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], bucket_bytes: int = 256 << 20):
        super().__init__(spark, path, keys[0])
        self.keys, self.bucket_bytes = list(keys), bucket_bytes
        names = list(_read_pointer(spark, self.path)[1])
        self.buckets = int(names[0].split("-")[0]) if names else 1

    def _partition(self) -> Column:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
        return F.concat(F.lit(f"{self.buckets}-"), bucket.cast("string"))

    def partitions_of(self, df: DataFrame) -> list:
        """The buckets that the keys of ``df`` belong to."""
        if self.buckets == 1:
            return ["1-0"]
        return [r[0] for r in df.select(self._partition()).distinct().collect()]

    def buckets_wanted(self) -> int:
        """How many buckets suit the stored size."""
        # Spark knows the size from listing the files.
        size = int(str(self.read()._jdf.queryExecution().analyzed().stats().sizeInBytes())) if self.exists() else 0
        return max(1, -(-size // self.bucket_bytes))

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole table, dealt into as many buckets as its present size asks for."""
        self.buckets = self.buckets_wanted()
        self.overwrite_partitions(df, keep_others=False)
        return self.read() if self.exists() else df.limit(0)


class AppendOnlyTable:
    """A parquet table that only grows, for records that never change once written.

    Writers append rows whose keys are not stored yet; checking the keys reads
    one column. A replayed batch finds its keys present and appends nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        fs, hpath = _fs(self.spark, self.path)
        return fs.exists(hpath) and any(st.getPath().getName().endswith(".parquet") for st in fs.listStatus(hpath))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def append_new(self, df: DataFrame, keys: list[str]) -> None:
        """Append the rows of ``df`` whose keys are not stored yet."""
        if self.exists():
            stored = self.read().select(*keys)
            df = df.join(stored, keys, "left_anti")
        df.write.mode("append").parquet(self.path)
