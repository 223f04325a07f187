"""Streaming jobs: final results equal the batch answers, also across restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from txrisk.sources.tables import TRANSACTION_SCHEMA
from txrisk.streaming import jobs as S

CASES = [
    (S.stream_ingest_transactions, S.STREAM_INGEST_TRANSACTIONS_SQL),
    (S.stream_daily_volume, S.STREAM_DAILY_VOLUME_SQL),
    (S.stream_customer_running_totals, S.STREAM_CUSTOMER_RUNNING_TOTALS_SQL),
    (S.stream_fraud_alerts, S.STREAM_FRAUD_ALERTS_SQL),
    (S.score_requests_stream, S.SCORE_REQUESTS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_stream_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="stream-")
    assert_same(job(spark, data_dir, output_path=out), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_several_files_in_any_order_give_the_same(spark, small_dir, job, sql):
    # The same rows in four files that overlap in time and repeat each other.
    table = "scoring_requests" if job is S.score_requests_stream else "transactions"
    rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    key = F.xxhash64(*rows.columns)
    landing = tempfile.mkdtemp(prefix="files-")
    for i in (3, 1, 0, 2):
        part = rows.where((F.pmod(key, F.lit(4)) == i) | (F.pmod(key, F.lit(40)) == 7))
        part.coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
    out = tempfile.mkdtemp(prefix="stream-")
    got = job(spark, small_dir, output_path=out, source_path=os.path.join(landing, "*"))
    assert_same(got, duck(small_dir), sql)


def test_compacted_table_reads_the_same(spark):
    from txrisk.streaming.sinks import append_updates, compact, next_batch_id, read_current

    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    versions = [[("a", 1, "x"), ("b", 2, "x")], [("a", 0, "old")], [("b", 3, "new"), ("c", 1, "x")]]

    def read():
        return sorted(map(tuple, read_current(spark, path, ["k"], "v").collect()))

    assert read_current(spark, path, ["k"], "v") is None and compact(spark, path, ["k"], "v") is None
    for i, rows in enumerate(versions):
        append_updates(spark.createDataFrame(rows, "k string, v int, t string"), path, ["k"], "v", next_batch_id(spark, path))
        before = read()
        if i < 2:
            assert compact(spark, path, ["k"], "v") == i and compact(spark, path, ["k"], "v") is None
        assert read() == before
    assert read() == [("a", 1, "x"), ("b", 3, "new"), ("c", 1, "x")]


def _row(tid, ing, amount, text="2025-11-01T10:00:00Z", customer="C1", fraud=0):
    base = dt.datetime(2025, 11, 1, 10, 0, 0)
    return (
        tid, "B1", "A1", "S1", customer, "UGX", 256, "PRV-1", "PRD-01", "airtime", "CH-1",
        amount, abs(amount) if amount == amount else amount, text, 2, fraud, base + dt.timedelta(minutes=ing),
    )


def test_scores_and_alerts_ignore_copies_across_restarts(spark, small_dir):
    # Requests and deliveries made up for the test; copies land in later files.
    landing = tempfile.mkdtemp(prefix="requests-")
    req_schema = "record_id long, received_at timestamp_ntz, body string"
    t0 = dt.datetime(2026, 2, 1, 9, 0, 0)
    batches = [
        [(1, t0, '{"features":{"num__Amount":1.0}}'), (2, t0, "{}")],
        [(1, t0, '{"features":{"num__Amount":1.0}}'), (3, t0 + dt.timedelta(minutes=5), '{"features":{"num__Value":"2"}}')],
    ]
    out = tempfile.mkdtemp(prefix="scores-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, req_schema).coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
        got = S.score_requests_stream(spark, small_dir, output_path=out, source_path=os.path.join(landing, "*"))
    ids = sorted(r["record_id"] for r in got.collect())
    assert ids == [1, 2, 3]
    assert {r["record_id"]: r["status"] for r in got.collect()}[2] == "rejected"

    deliveries = tempfile.mkdtemp(prefix="deliveries-")
    alerts_out = tempfile.mkdtemp(prefix="alerts-")
    volume_out = tempfile.mkdtemp(prefix="volume-")
    files = [
        [_row("F1", 1, 10.0, fraud=1), _row("F2", 2, 5.0)],
        [_row("F1", 1, 10.0, fraud=1), _row("F1", 9, 12.0, fraud=1)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.parquet(os.path.join(deliveries, f"p{i}"))
        src = os.path.join(deliveries, "*")
        alerts = S.stream_fraud_alerts(spark, "", output_path=alerts_out, source_path=src)
        volume = S.stream_daily_volume(spark, "", output_path=volume_out, source_path=src)
    assert sorted((r["TransactionId"], r["Amount"]) for r in alerts.collect()) == [("F1", 10.0), ("F1", 12.0)]
    day = volume.collect()
    assert len(day) == 1 and day[0]["rows"] == 3 and day[0]["total_amount"] == 27.0 and day[0]["fraud"] == 2


def test_hourly_windows_drop_rows_behind_the_watermark(spark):
    # Deliveries made up for the test, in three arrival files.  The last file
    # brings a row for the 10:00 window after the watermark (latest event
    # minus one hour) has passed that window's end: it is dropped, and the
    # finalised window keeps its count.
    import time

    landing = tempfile.mkdtemp(prefix="hourly-")
    out = tempfile.mkdtemp(prefix="hourly-out-")
    files = [
        [
            _row("H1", 1, 1.0, text="2025-11-01 10:05:00"),
            _row("H3", 3, 4.0, text="2025-11-01 12:30:00"),
            _row("H3", 3, 4.0, text="2025-11-01 12:30:00"),
        ],
        [_row("H5", 5, 16.0, text="2025-11-01 11:40:00")],
        [_row("H4", 4, 8.0, text="2025-11-01 10:55:00")],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
        time.sleep(1.1)  # distinct modification times fix the arrival order
    got = S.stream_hourly_windows_with_watermark(spark, "", output_path=out, source_path=os.path.join(landing, "*"))
    windows = {r["window_start"].hour: (r["rows"], r["total_amount"], r["finalised"]) for r in got.collect()}
    assert windows == {10: (1, 1.0, True), 11: (1, 16.0, False), 12: (1, 4.0, False)}


def test_hourly_windows_read_many_files_in_few_batches(spark):
    # Deliveries made up for the test, each in a file of its own.
    landing, out = (tempfile.mkdtemp(prefix=p) for p in ("hourly-", "hourly-out-"))
    rows = [_row(f"M{i}", 1, 1.0, text="2025-11-01 10:05:00") for i in range(24)]
    spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(24, "TransactionId").write.option(
        "maxRecordsPerFile", 1
    ).parquet(os.path.join(landing, "p"))
    got = S.stream_hourly_windows_with_watermark(spark, "", output_path=out, source_path=os.path.join(landing, "*"), steps=3)
    assert [(r["rows"], r["total_amount"]) for r in got.collect()] == [(24, 24.0)]
    assert sum(name.startswith("batch=") for name in os.listdir(f"{out}/windows")) <= 6
