"""Tables that streams keep: what a repeated, interrupted or late batch does to them, and how much they store."""

import os
import random

import pytest
from pyspark.sql import functions as F

from folioflow.plans import jobs, stream_jobs
from folioflow.sinks.tables import merge_partitions
from folioflow.streaming.state import UpsertLog

ROWS = "key long, seen long, place int, value string"


def stored_bytes(path):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(path) for f in files if f.endswith(".parquet"))


def test_log_keeps_the_latest_version_of_each_key(spark, tmp_path):
    """Random batches, some run twice and some with late versions or keys without rows, against a dictionary."""
    rng, log, want = random.Random(6), UpsertLog(str(tmp_path), ["key"], ["seen"]), {}
    assert log.read(spark) is None
    for batch in range(14):
        keys = {key: rng.randrange(100) for key in rng.sample(range(12), rng.randrange(1, 6))}
        rows = [(key, seen, i, f"{batch}-{i}") for key, seen in keys.items() for i in range(rng.randrange(4))]
        for _ in range(rng.choice([1, 1, 2])):
            log.write_batch(batch, spark.createDataFrame(rows, ROWS), spark.createDataFrame([*keys.items()], "key long, seen long"))
        for key, seen in keys.items():
            if (seen, batch) > want.get(key, ((-1, -1), None))[0]:
                want[key] = (seen, batch), [r for r in rows if r[0] == key]
        found = log.read(spark)
        found = [] if found is None else [tuple(r) for r in found.select("key", "seen", "place", "value").collect()]
        assert sorted(found) == sorted(r for _, own in want.values() for r in own)
    assert log._generation(spark)[0] > 1


def test_stored_size_follows_the_current_rows(spark, tmp_path):
    log, sizes = UpsertLog(str(tmp_path), ["key"], []), []
    rows = spark.range(3000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("value")).toDF("key", "value").coalesce(1)
    for batch in range(10):
        log.write_batch(batch, rows, rows.select("key"))
        sizes.append(stored_bytes(tmp_path))
    assert log.read(spark).count() == 3000
    assert sizes[-1] < 6 * sizes[0] and sizes[-1] < 1.1 * max(sizes[3:6])


def messages(spark, rows):
    return spark.createDataFrame(rows, "as_of string, portfolio_id long, message string")


@pytest.fixture
def outbox(spark, tmp_path):
    path = str(tmp_path / "outbox")
    merge_partitions(messages(spark, [("2024-12-30", 1, "old"), ("2024-12-31", 1, "a"), ("2024-12-31", 2, "b")]), path, ["as_of"], ["portfolio_id"])
    return path


def read(spark, path):
    return {(str(r.as_of), r.portfolio_id): r.message for r in spark.read.parquet(path).collect()}


def test_merge_changes_only_its_keys(spark, outbox):
    before = set(spark.read.parquet(outbox).inputFiles())
    merge_partitions(messages(spark, [("2024-12-31", 2, "b")]), outbox, ["as_of"], ["portfolio_id"])
    assert set(spark.read.parquet(outbox).inputFiles()) == before  # nothing new, nothing written
    merge_partitions(messages(spark, [("2024-12-31", 2, "new"), ("2024-12-31", 3, "c")]), outbox, ["as_of"], ["portfolio_id"])
    assert read(spark, outbox) == {("2024-12-30", 1): "old", ("2024-12-31", 1): "a", ("2024-12-31", 2): "new", ("2024-12-31", 3): "c"}


def test_merge_survives_a_stop_while_partitions_are_replaced(spark, outbox, tmp_path):
    backup, change = str(tmp_path / "backup"), messages(spark, [("2024-12-31", 2, "new")])
    want = read(spark, outbox) | {("2024-12-31", 2): "new"}
    merge_partitions(change, outbox, ["as_of"], ["portfolio_id"], backup, batch=7)
    assert read(spark, outbox) == want
    # As if the run had stopped after the old partition went and before the new one came.
    messages(spark, [("2024-12-31", 9, "other")]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(outbox)
    merge_partitions(change, outbox, ["as_of"], ["portfolio_id"], backup, batch=7)
    assert read(spark, outbox) == want | {("2024-12-31", 9): "other"}


def test_streamed_reports_join_the_outbox_of_the_daily_report(spark, sf0001, tmp_path):
    outbox = str(tmp_path / "outbox")
    earlier = jobs.daily_report(spark, sf0001, as_of=jobs.DEFAULT_AS_OF.replace(day=30), outbox=outbox).count()
    foreign = spark.createDataFrame([(-5, "made up", "for this test", jobs.DEFAULT_AS_OF)], "portfolio_id long, subject string, message string, as_of date")
    foreign.write.mode("append").partitionBy("as_of").parquet(outbox)
    streamed = stream_jobs.incremental_report(spark, sf0001, str(tmp_path / "state"), outbox=outbox)
    n = streamed.count()
    stored = spark.read.parquet(outbox)
    assert n == earlier > 0
    assert stored.count() == earlier + n + 1
    assert stored.groupBy("as_of", "portfolio_id").count().where("count > 1").isEmpty()
    files = set(stored.inputFiles())
    stream_jobs.incremental_report(spark, sf0001, str(tmp_path / "state"), outbox=outbox)
    stream_jobs.incremental_report(spark, sf0001, str(tmp_path / "new-state"), outbox=outbox)  # every row again
    assert set(spark.read.parquet(outbox).inputFiles()) == files
