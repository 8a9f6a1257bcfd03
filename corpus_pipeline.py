"""From raw documents to packed training sequences.

Each stage is a function of (session, documents, folder of tables).  Its
result is written as a Parquet table, and the next stage starts from that, so
a failed run can go on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folioflow.llm.line_dedup import without_repeated_lines
from folioflow.llm.quality_classifier import good_documents
from folioflow.llm.sequence_packing import pack
from folioflow.llm.simhash_dedup import without_near_duplicates
from folioflow.llm.source_mixing import mixed_documents
from folioflow.llm.tokens import text_encoder
from folioflow.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(spark, docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return without_repeated_lines(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return without_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as their source's target wants them."""
    return mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of 1024."""
    return pack(spark, docs, text_encoder(spark))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    path = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
