"""Raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept; ``run`` stores what each returns before the next one reads
it, so a stopped run or a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.quality_classifier import keep_good_documents
from revlens.llm.queries import byte_bpe_file
from revlens.llm.storage import let_workers_import, stored, work_folder
from revlens.llm.toxicity import keep_harmless_documents
from revlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Every row is judged by its own text, whatever its id; a null text counts as empty.
    """
    let_workers_import(spark)
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def keep_harmless(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents with toxic passages; every row is judged by its own text, whatever its id."""
    let_workers_import(spark)
    return keep_harmless_documents(docs, read_table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group; documents without words all stay.

    Rows get keys of their own, stored with them so that they never change. Null
    and repeated ids therefore neither protect a copy nor cost another text its place.
    """
    let_workers_import(spark)
    key = "_row"
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), work_folder(spark, "near-duplicate-rows"))
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    copies = groups.filter("not kept").select(F.col("doc_id").alias(key))
    return rows.join(copies, key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every remaining document in training sequences."""
    let_workers_import(spark)
    return pack_documents(docs, byte_bpe_file())


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_harmless),
    ("near duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's rows."""
    docs, target = read_table(spark, sf_dir, "documents"), work_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{target}/{number}")
    return docs
