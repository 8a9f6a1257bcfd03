"""Incremental jobs end equal to their batch counterparts, late files included."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from compare import assert_same_rows, rows_of_spark
from folioflow.operators import curate_docs, holdings
from folioflow.plans import jobs, stream_jobs
from folioflow.sources import documents
from folioflow.streaming import refresh


def _split(src_dir, dst_dir, name, parts, order=None):
    """Table ``name`` as ``parts`` files of one table folder, in row order (or ``order``), oldest first."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        files.append((os.path.join(dst_dir, f"{name}.parquet", f"part-{i}.parquet"), table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return files


def _land(files):
    for path, part in files:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(part, path)
        time.sleep(0.05)


def test_incremental_ingest_equals_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    files = _split(sf0001, folder, "snapshot_docs", 3, order=[("landed_at", "ascending"), ("doc_id", "ascending")])
    _land(files[:2])
    first = stream_jobs.incremental_ingest(spark, folder, state, files_per_batch=1).count()
    _land(files[2:])
    out = stream_jobs.incremental_ingest(spark, folder, state, files_per_batch=1)
    docs = spark.read.parquet(os.path.join(sf0001, "snapshot_docs.parquet"))
    batch = curate_docs.curate_marketdata_html(curate_docs.parsed_documents(documents.scan_snapshot_files(docs)))
    want = rows_of_spark(batch)
    assert first <= len(want)
    assert_same_rows(rows_of_spark(out), want, batch.columns)
    again = stream_jobs.incremental_ingest(spark, folder, state, files_per_batch=1)
    assert_same_rows(rows_of_spark(again), want, batch.columns)


def test_incremental_broker_ingest_equals_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    files = _split(sf0001, folder, "snapshot_docs", 2, order=[("landed_at", "ascending"), ("doc_id", "ascending")])
    _land(files)
    out = stream_jobs.incremental_broker_ingest(spark, folder, state, files_per_batch=1)
    docs = spark.read.parquet(os.path.join(sf0001, "snapshot_docs.parquet"))
    batch = curate_docs.read_broker_csv(documents.scan_snapshot_files(docs)).select(*out.columns)
    assert_same_rows(rows_of_spark(out), rows_of_spark(batch), out.columns)


def test_incremental_bank_holdings_equals_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    parts = {t: _split(sf0001, folder, t, 2) for t in jobs.REPORT_TABLES}
    _land([p[0] for p in parts.values()])
    stream_jobs.incremental_bank_holdings(spark, folder, state)
    _land([p[1] for p in parts.values()])
    out = stream_jobs.incremental_bank_holdings(spark, folder, state)
    cells = {t: spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in jobs.REPORT_TABLES}
    batch = holdings.bank_holdings(
        cells["market_rows"], cells["broker_rows"], cells["summary_rows"], cells["loan_rows"]
    ).select(*out.columns)
    assert_same_rows(rows_of_spark(out), rows_of_spark(batch), out.columns)


def test_incremental_report_equals_batch_report(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    pq.write_table(pq.read_table(os.path.join(sf0001, "portfolios.parquet")), os.path.join(folder, "portfolios.parquet"))
    parts = {t: _split(sf0001, folder, t, 2) for t in jobs.REPORT_TABLES}
    _land([p[0] for p in parts.values()])
    stream_jobs.incremental_report(spark, folder, state)
    _land([p[1] for p in parts.values()])
    out = stream_jobs.incremental_report(spark, folder, state)
    batch = jobs.daily_report(spark, sf0001)
    assert_same_rows(rows_of_spark(out), rows_of_spark(batch), out.columns)


def test_transform_writes_all_curated_tables(spark, sf0001):
    from folioflow.plans import docs_jobs

    folder = tempfile.mkdtemp(prefix="transform-")
    out = docs_jobs.transform_snapshots(spark, sf0001, folder)
    assert set(out) == {"quarantine_documents", "failed_documents", "marketdata", "interest", "loandetails", "summarydata", "transactions"}
    single = docs_jobs.curate_interest_html(spark, sf0001)
    assert_same_rows(rows_of_spark(out["interest"]), rows_of_spark(single), single.columns)
    rejected = docs_jobs.reject_unparseable_docs(spark, sf0001)
    assert_same_rows(rows_of_spark(out["quarantine_documents"]), rows_of_spark(rejected), rejected.columns)


def test_ingest_with_nothing_landed_is_empty(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    # an empty table file stands for a landing folder before the first capture
    empty = pq.read_table(os.path.join(sf0001, "snapshot_docs.parquet")).slice(0, 0)
    pq.write_table(empty, os.path.join(folder, "snapshot_docs.parquet"))
    out = stream_jobs.incremental_ingest(spark, folder, state)
    assert out.count() == 0
    assert out.columns[:4] == ["portfolio_id", "object_key", "file_date", "row_no"]


def test_bank_holdings_when_tables_arrive_in_different_runs(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    parts = {t: _split(sf0001, folder, t, 1)[0] for t in jobs.REPORT_TABLES}
    # schemas must be readable from the start; empty files stand for tables with nothing landed yet
    for t, (path, table) in parts.items():
        if t != "market_rows":
            _land([(path, table.slice(0, 0))])
    _land([parts["market_rows"]])
    stream_jobs.incremental_bank_holdings(spark, folder, state)
    _land([(p.replace("part-0", "part-1"), tb) for t, (p, tb) in parts.items() if t != "market_rows"])
    out = stream_jobs.incremental_bank_holdings(spark, folder, state)
    cells = {t: spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in jobs.REPORT_TABLES}
    batch = holdings.bank_holdings(
        cells["market_rows"], cells["broker_rows"], cells["summary_rows"], cells["loan_rows"]
    ).select(*out.columns)
    assert_same_rows(rows_of_spark(out), rows_of_spark(batch), out.columns)


def test_second_transform_replaces_the_first(spark, sf0001, tmp_path):
    from folioflow.plans import docs_jobs
    from folioflow.sinks.tables import publish, read_published

    target = str(tmp_path / "curated")
    assert read_published(spark, target, "marketdata") is None
    first = docs_jobs.transform_snapshots(spark, sf0001, target)
    second = docs_jobs.transform_snapshots(spark, sf0001, target)
    assert read_published(spark, target, "marketdata").inputFiles() == second["marketdata"].inputFiles()
    assert first["marketdata"].count() == second["marketdata"].count() > 0
    broken = spark.range(3).selectExpr("raise_error('made up for this test') AS x")
    try:
        publish(spark, target, {"marketdata": spark.range(1), "interest": broken})
    except Exception as error:
        assert "made up" in str(error)
    assert read_published(spark, target, "marketdata").inputFiles() == second["marketdata"].inputFiles()


def test_undated_keys_do_not_stop_the_report_stream(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    for t in [*jobs.REPORT_TABLES, "portfolios"]:
        table = pq.read_table(os.path.join(sf0001, f"{t}.parquet"))
        if t == "loan_rows":  # a folder marker, made up for this test
            marker = table.slice(0, 1).set_column(table.column_names.index("file_name"), "file_name", [[".folder-marker"]])
            table = pa.concat_tables([table, marker.cast(table.schema)])
        pq.write_table(table, os.path.join(folder, f"{t}.parquet"))
    out = stream_jobs.incremental_report(spark, folder)
    batch = jobs.daily_report(spark, folder)
    assert_same_rows(rows_of_spark(out), rows_of_spark(batch), out.columns)


def test_refresh_keeps_no_batch_in_memory(spark, sf0001, tmp_path):
    seen = []

    def compute(history, touched):
        seen.append(spark._jsparkSession.sharedState().cacheManager().isEmpty())
        return touched

    refresh.refresh_by_portfolio(spark, sf0001, str(tmp_path), ["loan_rows"], compute, lambda *_: None)
    assert seen and all(seen)


def test_refresh_broadcasts_the_portfolios_that_got_rows(spark, tmp_path):
    folder, plans = str(tmp_path / "tables"), []
    spark.range(50_000).selectExpr("id % 3 as portfolio_id", "uuid() as file_name").write.parquet(f"{folder}/loan_rows.parquet")

    def compute(history, touched):
        plans.append(history["loan_rows"]._jdf.queryExecution().sparkPlan().toString())
        return touched

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")  # far less than the history, far more than three numbers
    try:
        refresh.refresh_by_portfolio(spark, folder, str(tmp_path / "state"), ["loan_rows"], compute, lambda *_: None)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and all("BroadcastHashJoin" in plan for plan in plans), plans
