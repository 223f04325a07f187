"""Streaming jobs over the transaction and scoring-request tables.

Each job runs its query until every available file is processed
(``availableNow``; pass ``trigger={"processingTime": ...}`` and
``wait=False`` to keep it running) and returns the resulting table read
back as a batch ``DataFrame``.  Progress lives in ``<output>/_checkpoint``;
running a job again with the same output folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import event_time, nan_to_null
from txrisk.operators import requests as Q
from txrisk.plans.ingest import CURRENT_COLUMNS, prepared_deliveries
from txrisk.plans.scoring import serving_model
from txrisk.session import scratch_path, work_dir
from txrisk.sources.tables import SCORING_REQUEST_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA, table_path
from txrisk.streaming.sinks import append_updates, read_current, write_batch
from txrisk.streaming.sources import instant, is_directory, stored_bytes, table_stream, wall_clock

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Micro-batches in which the windowed job reads what is there when it starts.
WATERMARK_STEPS = 16

QUARANTINE_COLUMNS = TRANSACTION_COLUMNS + ["reason"]


def _run(query_builder, checkpoint: str, trigger: dict | None, wait: bool):
    """Start the query with its state on executor disks, not in their heaps."""
    spark = SparkSession.active()
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)  # a query keeps what it starts with
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if wait:
        query.awaitTermination()
    return query


def _deliveries(spark: SparkSession, data_dir: str, source_path: str | None, **options) -> DataFrame:
    return table_stream(spark, data_dir, "transactions", TRANSACTION_SCHEMA, source_path=source_path, **options)


def _without_copies(stream: DataFrame, keys: list[str], arrived: str, arrival_delay: str | None) -> DataFrame:
    """Drop repeated rows (equal ``keys``).

    By default the state remembers every row ever seen, because files of a
    table come in no particular order of arrival time.  For a feed known to
    arrive in order up to ``arrival_delay`` (such as ``"6 hours"``), that much
    memory is enough; rows that come later than that are dropped.
    """
    if arrival_delay is None:
        return stream.dropDuplicates(keys)
    marked = stream.withColumn("__arrived", instant(arrived)).withWatermark("__arrived", arrival_delay)
    return marked.dropDuplicates([*keys, "__arrived"]).drop("__arrived")


def _distinct_deliveries(stream: DataFrame, arrival_delay: str | None) -> DataFrame:
    return _without_copies(stream, ["TransactionId", "ingested_at"], "ingested_at", arrival_delay)


def stream_ingest_transactions(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    source_path: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
) -> DataFrame:
    """Upsert each micro-batch into the current table; quarantine bad times.

    The current table keeps, per TransactionId, the delivery with the
    greatest ingested_at among rows with a valid event time; late rows are
    applied whatever their delay.  The quarantine keeps each distinct bad
    row once.
    """
    base = output_path or scratch_path(spark, "stream-ingest")
    work_dir(spark)
    prepared = prepared_deliveries(_deliveries(spark, data_dir, source_path))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("event_time").isNotNull()).select(*CURRENT_COLUMNS)
        append_updates(good, f"{base}/current", ["TransactionId"], "ingested_at", batch_id)
        bad = batch.where(F.col("event_time").isNull()).select(*TRANSACTION_COLUMNS).withColumn(
            "reason", F.when(F.col("TransactionStartTime").isNull(), "missing_time").otherwise("bad_time")
        )
        append_updates(bad, f"{base}/quarantine", ["TransactionId", "ingested_at"], "ingested_at", batch_id)
        batch.unpersist()

    _run(prepared.writeStream.foreachBatch(apply), f"{base}/_checkpoint", trigger, wait)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields)
    current = _current(spark, f"{base}/current", ["TransactionId"], "ingested_at", f"{ddl}, event_time timestamp_ntz")
    return current.select(*CURRENT_COLUMNS)


def _current(spark: SparkSession, path: str, keys: list[str], order: str, ddl: str) -> DataFrame:
    """The merged table at ``path``, or an empty one with the columns of ``ddl``."""
    current = read_current(spark, path, keys, order)
    return spark.createDataFrame([], ddl) if current is None else current


def _appended(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows written to ``path``, with the columns of ``ddl``."""
    empty = spark.createDataFrame([], ddl)
    return spark.read.parquet(path).select(*empty.columns) if is_directory(spark, path) else empty


def stream_daily_volume(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    source_path: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
    arrival_delay: str | None = None,
) -> DataFrame:
    """Per event day: distinct deliveries, their amount total and fraud count.

    Days are state keys without a watermark, so a row counts into its own
    day however late it arrives; the changed days of each micro-batch are
    upserted into the result table.
    """
    base = output_path or scratch_path(spark, "stream-daily-volume")
    work_dir(spark)
    rows = _distinct_deliveries(_deliveries(spark, data_dir, source_path), arrival_delay).withColumn(
        "event_time", event_time("TransactionStartTime")
    )
    daily = rows.where(F.col("event_time").isNotNull()).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("total_amount"),
        F.count_if(F.col("FraudResult") == 1).alias("fraud"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_updates(batch.withColumn("__batch", F.lit(batch_id)), f"{base}/daily", ["day"], "__batch", batch_id)

    _run(daily.writeStream.outputMode("update").foreachBatch(apply), f"{base}/_checkpoint", trigger, wait)
    ddl = "day date, rows bigint, total_amount double, fraud bigint, __batch bigint"
    return _current(spark, f"{base}/daily", ["day"], "__batch", ddl).drop("__batch")


def stream_customer_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    source_path: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
    arrival_delay: str | None = None,
) -> DataFrame:
    """Running per-customer deliveries, amount total, last event and arrival time."""
    base = output_path or scratch_path(spark, "stream-customer-totals")
    work_dir(spark)
    rows = _distinct_deliveries(_deliveries(spark, data_dir, source_path), arrival_delay).withColumn(
        "event_time", event_time("TransactionStartTime")
    )
    totals = rows.where(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("total_amount"),
        F.max("event_time").alias("last_time"),
        F.max("ingested_at").alias("last_ingested"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_updates(batch.withColumn("__batch", F.lit(batch_id)), f"{base}/totals", ["CustomerId"], "__batch", batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(apply), f"{base}/_checkpoint", trigger, wait)
    ddl = (
        "CustomerId string, rows bigint, total_amount double, last_time timestamp_ntz, "
        "last_ingested timestamp_ntz, __batch bigint"
    )
    return _current(spark, f"{base}/totals", ["CustomerId"], "__batch", ddl).drop("__batch")


def stream_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    source_path: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
    arrival_delay: str | None = None,
) -> DataFrame:
    """One alert per distinct confirmed-fraud delivery, to an append-only sink.

    The file sink commits each micro-batch exactly once; copies of a
    delivery are removed by the de-duplication state, so a copy arriving
    later raises no second alert while a correction (new ingested_at) does.
    """
    base = output_path or scratch_path(spark, "stream-fraud-alerts")
    alerts = (
        _distinct_deliveries(_deliveries(spark, data_dir, source_path).where(F.col("FraudResult") == 1), arrival_delay)
        .select(
            "TransactionId",
            "ingested_at",
            "CustomerId",
            nan_to_null("Amount").alias("Amount"),
            event_time("TransactionStartTime").alias("event_time"),
        )
    )
    _run(alerts.writeStream.format("parquet").option("path", f"{base}/alerts"), f"{base}/_checkpoint", trigger, wait)
    ddl = "TransactionId string, ingested_at timestamp_ntz, CustomerId string, Amount double, event_time timestamp_ntz"
    return _appended(spark, f"{base}/alerts", ddl)


def stream_hourly_windows_with_watermark(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    source_path: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
    delay: str = "1 hour",
    steps: int = WATERMARK_STEPS,
) -> DataFrame:
    """Hourly event-time counts and amounts with a one-hour watermark.

    The watermark is the latest event time seen minus ``delay``.  Once it
    passes a window's end the window is final: its state is released and
    rows for it that arrive later are dropped.  (Spark applies a new
    watermark to late rows one micro-batch after computing it, so a row can
    still count in the batch where the watermark first moves past it.)
    Copies of a delivery count once.  Each window's row carries
    ``finalised``: whether the watermark had passed its end when the stream
    stopped.

    The watermark moves between micro-batches only.  What is there at the
    start is read in about ``steps`` of them, or file by file if there are
    fewer files, so a table of very many files doesn't pay for a batch each.
    """
    base = output_path or scratch_path(spark, "stream-hourly-windows")
    work_dir(spark)
    batch_bytes = max(1, stored_bytes(spark, source_path or table_path(data_dir, "transactions")) // steps)
    rows = (
        _deliveries(spark, data_dir, source_path, batch_bytes=batch_bytes)
        .withColumn("event_time", event_time("TransactionStartTime"))
        .where(F.col("event_time").isNotNull())
        .withColumn("__event", instant("event_time"))
        .withWatermark("__event", delay)
        .dropDuplicates(["TransactionId", "ingested_at", "__event"])
    )
    hourly = rows.groupBy(F.window("__event", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("total_amount"),
        F.max("__event").alias("__latest"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            wall_clock(F.col("w.start")).alias("window_start"),
            wall_clock(F.col("w.end")).alias("window_end"),
            "rows",
            "total_amount",
            F.lit(batch_id).alias("__batch"),
        )
        append_updates(out, f"{base}/windows", ["window_start"], "__batch", batch_id)
        latest = batch.agg(F.max("__latest")).first()[0]
        if latest is not None:
            spark.createDataFrame([(batch_id, latest)], "batch long, latest timestamp").write.mode(
                "overwrite"
            ).parquet(f"{base}/progress/batch={batch_id}")

    _run(hourly.writeStream.outputMode("update").foreachBatch(apply), f"{base}/_checkpoint", trigger, wait)
    ddl = "window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, total_amount double, __batch bigint"
    windows = _current(spark, f"{base}/windows", ["window_start"], "__batch", ddl).drop("__batch")
    if not is_directory(spark, f"{base}/progress"):
        return windows.withColumn("finalised", F.lit(False))
    latest = spark.read.parquet(f"{base}/progress").agg(F.max("latest")).first()[0]
    mark = wall_clock(F.lit(latest) - F.expr(f"INTERVAL {delay}"))
    return windows.withColumn("finalised", F.col("window_end") <= mark)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    model_uri: str | None = None,
    output_path: str | None = None,
    source_path: str | None = None,
    trigger: dict | None = None,
    wait: bool = True,
    arrival_delay: str | None = None,
) -> DataFrame:
    """Score requests as they arrive with the model fixed at start.

    A re-delivered record_id (an identical copy) is dropped by the
    de-duplication state (see :func:`_without_copies` for ``arrival_delay``).
    Scores and rejects go to separate tables, one folder per micro-batch.
    """
    base = output_path or scratch_path(spark, "stream-scores")
    uri, weights = serving_model(spark, data_dir, model_uri)
    stream = table_stream(spark, data_dir, "scoring_requests", SCORING_REQUEST_SCHEMA, source_path=source_path)
    distinct = _without_copies(stream, ["record_id"], "received_at", arrival_delay)
    results = Q.scored(Q.evaluate_requests(distinct, weights), uri)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("status") == "scored"), f"{base}/scores", batch_id)
        write_batch(batch.where(F.col("status") == "rejected"), f"{base}/rejects", batch_id)
        batch.unpersist()

    _run(results.writeStream.foreachBatch(apply), f"{base}/_checkpoint", trigger, wait)
    ddl = "record_id bigint, status string, reason string, risk_probability double, predicted_class int, model_uri string"
    return _appended(spark, f"{base}/scores", ddl).unionByName(_appended(spark, f"{base}/rejects", ddl))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the final result after the whole table has
# been read.

from txrisk.plans.ingest import UPSERT_CURRENT_TRANSACTIONS_SQL
from txrisk.plans.oracle_sql_parts import PARSED_TX_SQL
from txrisk.plans.scoring import SCORE_REQUESTS_BATCH_SQL

STREAM_INGEST_TRANSACTIONS_SQL = UPSERT_CURRENT_TRANSACTIONS_SQL

SCORE_REQUESTS_STREAM_SQL = SCORE_REQUESTS_BATCH_SQL

_DISTINCT_DELIVERIES_SQL = f"SELECT DISTINCT ON (TransactionId, ingested_at) * FROM ({PARSED_TX_SQL})"

STREAM_DAILY_VOLUME_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS rows, coalesce(sum(Amount), 0) AS total_amount,
       count(*) FILTER (WHERE FraudResult = 1) AS fraud
FROM ({_DISTINCT_DELIVERIES_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""

STREAM_CUSTOMER_RUNNING_TOTALS_SQL = f"""
SELECT CustomerId, count(*) AS rows, coalesce(sum(Amount), 0) AS total_amount,
       max(event_time) AS last_time, max(ingested_at) AS last_ingested
FROM ({_DISTINCT_DELIVERIES_SQL}) WHERE CustomerId IS NOT NULL GROUP BY 1
"""

STREAM_FRAUD_ALERTS_SQL = f"""
SELECT TransactionId, ingested_at, CustomerId, Amount, event_time
FROM ({_DISTINCT_DELIVERIES_SQL}) WHERE FraudResult = 1
"""
