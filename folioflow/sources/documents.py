"""Landed snapshot documents: listing, de-duplication and landing checks.

A landed document is ``(doc_id, portfolio_id, object_key, landed_at, body)``
with ``object_key = <prefix>/<capture key>``.  The prefix names the dataset;
the capture key starts with the snapshot date.  A key can land more than
once; the latest copy (latest ``landed_at``, then greatest ``doc_id``) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioflow.functions.formatting import instant_of_local_minute
from folioflow.functions.parsing import key_name, key_prefix, snapshot_date

# Object-key prefixes and the dataset each one holds.
DATASET_PREFIXES = {
    "market-data-html-raw": "marketdata",
    "summary-data-html-raw": "summarydata",
    "transactions-html-raw": "transactions",
    "interest-html-raw": "interest",
    "loan-details-html-raw": "loandetails",
    "cmc-holdings": "cmc_holdings",
}
HTML_DATASETS = ("marketdata", "summarydata", "transactions", "interest", "loandetails")

CAPTURE_ZONE = "Australia/Melbourne"


def dataset_of(object_key) -> F.Column:
    """Dataset named by the key's prefix; NULL for other prefixes."""
    mapping = F.create_map(*[x for k, v in DATASET_PREFIXES.items() for x in (F.lit(k), F.lit(v))])
    return mapping[key_prefix(object_key)]


def classify(docs: DataFrame) -> DataFrame:
    """Add ``dataset``, ``file_name`` and ``file_date``; keep dated keys of known datasets."""
    return (
        docs.withColumn("dataset", dataset_of("object_key"))
        .withColumn("file_name", key_name("object_key"))
        .withColumn("file_date", snapshot_date(key_name("object_key")))
        .filter(F.col("dataset").isNotNull() & F.col("file_date").isNotNull())
    )


def latest_copies(docs: DataFrame) -> DataFrame:
    """One row per ``(portfolio_id, object_key)``: the latest landed copy.

    Superseded copies are found from the narrow columns and removed, so the
    bodies of the others need not move.
    """
    key = ["portfolio_id", "object_key"]
    landed = docs.select(*key, "landed_at", F.col("doc_id").alias("old"))
    repeated = landed.groupBy(*key).agg(
        F.count("*").alias("copies"), F.max(F.struct("landed_at", "old")).alias("last")
    )
    superseded = (
        landed.join(repeated.filter("copies > 1"), key)
        .filter(F.struct("landed_at", "old") < F.col("last"))
        .select("old")
    )
    return docs.join(superseded, F.col("doc_id") == F.col("old"), "left_anti")


def scan_snapshot_files(docs: DataFrame) -> DataFrame:
    """Every landed snapshot document once per key, with dataset and snapshot date."""
    return latest_copies(classify(docs)).select(
        "portfolio_id", "object_key", "dataset", "file_name", "file_date", "doc_id", "landed_at", "body"
    )


def landing_duplicates(docs: DataFrame) -> DataFrame:
    """Keys that landed more than once, with copy count, landing span and whether bodies differ."""
    keyed = docs.filter(~F.col("object_key").endswith("/")).withColumn("body", F.sha2("body", 256))
    return (
        keyed.groupBy("portfolio_id", "object_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            (F.min("body") != F.max("body")).alias("bodies_differ"),
        )
        .filter(F.col("copies") >= 2)
    )


def capture_instant(name, zone: str = CAPTURE_ZONE) -> F.Column:
    """Instant of a capture key's local minute ``yyyy-MM-dd--HH-mm`` in ``zone``.

    The AM/PM marker is ignored; an ambiguous local time takes the earlier instant.
    """
    return instant_of_local_minute(name, zone)


def late_landings(docs: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Documents that landed more than ``threshold_hours`` after their capture."""
    dated = classify(docs).withColumn("captured_at", capture_instant(F.col("file_name")))
    lag = (F.unix_micros("landed_at") - F.unix_micros("captured_at")) / F.lit(3_600_000_000.0)
    return (
        dated.withColumn("lag_hours", lag)
        .filter(F.col("lag_hours") > F.lit(threshold_hours))
        .select("doc_id", "portfolio_id", "object_key", "captured_at", "landed_at", "lag_hours")
    )


def latest_snapshot_files(scanned: DataFrame) -> DataFrame:
    """Each day's latest document per portfolio and dataset, and how many it supersedes."""
    return (
        scanned.groupBy("portfolio_id", "dataset", "file_date")
        .agg(
            F.max_by(F.struct("object_key", "doc_id"), F.col("file_name")).alias("k"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "portfolio_id",
            "dataset",
            "file_date",
            F.col("k.object_key").alias("object_key"),
            F.col("k.doc_id").alias("doc_id"),
            (F.col("n") - 1).cast("int").alias("superseded"),
        )
    )
