"""How many tokens a corpus holds under any context limit, from one exact histogram of document lengths.

A document's length is the number of its token ids.  The histogram has one
row per length that occurs, so it stays small however many documents there
are; sums over its longer and shorter rows answer totals, quantiles and what
truncation keeps, for every limit.  Null and empty texts have length 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioflow.llm.tokens import text_encoder


def length_histogram(docs: DataFrame, encoder: Broadcast, group: str = "source") -> DataFrame:
    """Documents per ``group`` value (null is a value) and token length.

    Columns: the group, ``n_tokens``, ``documents``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.value
        for batch in batches:
            lengths = [len(encode(text)) // 4 for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64())], names)

    names = [group, "n_tokens"]
    kind = docs.schema[group].dataType.simpleString()
    lengths = docs.select(group, "text").mapInArrow(count, f"`{group}` {kind}, n_tokens long")
    return lengths.groupBy(group, "n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame, group: str = "source") -> DataFrame:
    """What each context limit that equals a document length keeps of its group.

    Adds to the histogram: ``documents_within`` (no longer than the limit),
    ``share_within`` (the same as a share, so the least limit with a share of
    q or more is the q-quantile), ``total_tokens`` of the group, and
    ``tokens_kept`` when every document is cut at the limit.
    """
    rising = Window.partitionBy(group).orderBy("n_tokens")
    every = Window.partitionBy(group)
    tokens = F.col("n_tokens") * F.col("documents")
    longer = F.sum("documents").over(every) - F.col("documents_within")
    return (
        histogram.withColumn("documents_within", F.sum("documents").over(rising))
        .withColumn("share_within", F.col("documents_within") / F.sum("documents").over(every))
        .withColumn("total_tokens", F.sum(tokens).over(every))
        .withColumn("tokens_kept", F.sum(tokens).over(rising) + longer * F.col("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int], group: str = "source") -> DataFrame:
    """Tokens kept per group at each of the given limits, whether or not a document has that length."""
    kept = [F.sum(F.least("n_tokens", F.lit(n)) * F.col("documents")).alias(f"kept_{n}") for n in limits]
    return histogram.groupBy(group).agg(F.sum(F.col("n_tokens") * F.col("documents")).alias("total_tokens"), *kept)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals of every source of ``documents`` under each context limit."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return context_totals(length_histogram(docs, text_encoder(spark)))
