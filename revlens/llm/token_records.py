"""Token ids as length-delimited binary records with an offset index.

Each document becomes one record: the payload's length (8 bytes), the length's
masked CRC-32C, the payload, and the payload's masked CRC-32C, all little-endian;
this is the framing of TFRecord files. The payload holds the document's ids and
the end id as unsigned integers of 2 bytes, or 4 for vocabularies beyond 65,536.

Documents are range-partitioned by ``doc_id``, and each task writes one file in
that order. A Parquet index beside the files names every record's file, offset
and id count, so a shuffled reader fetches any record with one seek. A retried
or duplicated task writes a file of its own name; the index, which Spark commits
once, names only the files that count.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.checksums import masked_crc32c
from revlens.llm.tokenizing import encoder

INDEX_SCHEMA = ("doc_id long, file_number int, file string, record_offset long, record_bytes long, "
                "id_bytes int, first_id long, n_tokens long")
READ_SCHEMA = "doc_id long, file_number int, first_id long, n_tokens long, ids binary"


def arrow_address(folder: str) -> str:
    """``folder`` as Arrow addresses it; Spark names some stores by connectors that Arrow does not know."""
    kind, _, rest = folder.partition(":")
    if kind in ("s3a", "s3n"):
        return f"s3:{rest}"
    if kind in ("wasb", "wasbs"):
        return f"abfs{kind[4:]}:{rest.replace('.blob.', '.dfs.', 1)}"
    if kind == "dbfs":  # mounted on every node
        return f"/dbfs/{rest.lstrip('/')}"
    return folder


def _open(folder: str):
    """The file system and path of ``folder``, whichever store it names."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(arrow_address(folder))


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, payload, its checksum."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc32c(length)), payload,
                     struct.pack("<I", masked_crc32c(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; raises ValueError if a length or checksum is wrong."""
    if len(record) < 16:
        raise ValueError("a record has at least 16 bytes")
    length, length_crc = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if length_crc != masked_crc32c(record[:8]) or length != len(payload):
        raise ValueError("the record's length is damaged")
    if struct.unpack("<I", record[-4:])[0] != masked_crc32c(payload):
        raise ValueError("the record's ids are damaged")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the texts of ``docs`` (doc_id, text) below ``folder`` and return the stored index.

    A null text counts as empty and holds the end id alone. Rows with a null or
    repeated ``doc_id`` each get their own record (nulls first). Other columns
    are ignored; an empty table gives an empty index.
    """
    records = f"{folder.rstrip('/')}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer), TaskContext.get().partitionId()
        out, name, at, first = None, f"{number:06d}-{uuid.uuid4().hex}.tokens", 0, 0
        end = np.array([end_id], encode.dtype).tobytes()
        try:
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    payload = encode.encode(text.as_py()).tobytes() + end
                    record, n = frame(payload), len(payload) // encode.dtype.itemsize
                    if out is None:
                        store, path = _open(records)
                        store.create_dir(path, recursive=True)
                        out = store.open_output_stream(f"{path}/{name}")
                    out.write(record)
                    rows.append((doc, number, name, at, len(record), encode.dtype.itemsize, first, n))
                    at, first = at + len(record), first + n
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), _types(INDEX_SCHEMA))], names=_names(INDEX_SCHEMA))
        finally:
            if out is not None:
                out.close()

    index = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, INDEX_SCHEMA))
    index.write.parquet(f"{folder.rstrip('/')}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the records below ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder.rstrip('/')}/index")


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that ``index`` names, in any order, and check them.

    Returns doc_id, file_number, first_id (ids before it in its file), n_tokens
    and ids (little-endian unsigned 32-bit integers).
    """
    records = f"{folder.rstrip('/')}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(records)
        name, source = None, None
        try:
            for batch in batches:
                ids = []
                cols = {k: batch.column(k).to_pylist() for k in ("file", "record_offset", "record_bytes", "id_bytes")}
                for file, at, size, width in zip(*cols.values()):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, store.open_input_file(f"{path}/{file}")
                    payload = unframe(source.read_at(size, at))
                    ids.append(np.frombuffer(payload, f"<u{width}").astype("<u4").tobytes())
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("file_number"), batch.column("first_id"), counts,
                     pa.array(ids, pa.binary())], names=_names(READ_SCHEMA))
        finally:
            if source is not None:
                source.close()

    return index.mapInArrow(read, READ_SCHEMA)


def token_record_digest(index: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files: where its ids start among all ids, how many they are, and their CRC-32.

    Only one count per file is summed across files.
    """
    files = index.groupBy("file_number").agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_number", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    docs = read_token_records(index, folder).select(
        "doc_id", "file_number", "first_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return docs.join(starts, "file_number").select(
        "doc_id", (F.col("file_start") + F.col("first_id")).alias("start"), "n_tokens", "ids_crc32")


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return [kinds[field.split()[1]] for field in schema.split(", ")]


