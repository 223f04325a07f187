"""Data-quality checks on raw transaction deliveries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions import event_time, nan_to_null, seconds_between
from txrisk.plans.oracle_sql_parts import EVENT_TIME_SQL, PARSED_TX_SQL
from txrisk.sources import read_transactions

QUALITY_CHECKS = [
    "null_customer",
    "missing_time",
    "bad_time",
    "null_amount",
    "null_value",
    "value_mismatch",
    "exact_repeat",
    "correction",
    "late",
    "category_spelling",
    "currency_spelling",
]


def _row_checks(tx: DataFrame, late_after: _dt.timedelta) -> dict:
    t = event_time("TransactionStartTime")
    amount, value = nan_to_null("Amount"), nan_to_null("Value")
    return {
        "null_customer": F.col("CustomerId").isNull(),
        "missing_time": F.col("TransactionStartTime").isNull(),
        "bad_time": F.col("TransactionStartTime").isNotNull() & t.isNull(),
        "null_amount": amount.isNull(),
        "null_value": value.isNull(),
        "value_mismatch": amount.isNotNull() & value.isNotNull() & (value != F.abs(amount)),
        "late": t.isNotNull() & ((F.col("ingested_at") - t) > F.lit(late_after)),
        "category_spelling": F.col("ProductCategory") != F.lower(F.trim(F.col("ProductCategory"))),
        "currency_spelling": F.col("CurrencyCode") != F.upper(F.trim(F.col("CurrencyCode"))),
    }


def transaction_quality_report(
    spark: SparkSession, data_dir: str, late_after: _dt.timedelta = _dt.timedelta(hours=24)
) -> DataFrame:
    """Rows failing each data-quality check; every check listed, even at 0.

    One scan: rows are first aggregated per delivery (TransactionId,
    ingested_at) with their row-level check counts, which also yields the
    copy and correction counts; a second, much smaller aggregate finishes.
    """
    tx = read_transactions(spark, data_dir)
    checks = _row_checks(tx, late_after)
    per_delivery = tx.groupBy("TransactionId", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    first = F.min("ingested_at").over(Window.partitionBy("TransactionId"))
    per_delivery = per_delivery.withColumn("is_correction", F.col("ingested_at") > first)
    totals = per_delivery.agg(
        *[F.sum(name).alias(name) for name in checks],
        F.sum(F.col("copies") - 1).alias("exact_repeat"),
        F.sum(F.when(F.col("is_correction"), F.col("copies")).otherwise(0)).alias("correction"),
    )
    stack = F.array(
        *[
            F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("rows"))
            for name in QUALITY_CHECKS
        ]
    )
    return totals.select(F.inline(stack))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, with whether the amount changed.

    Null and NaN amounts count as one value, "missing".  Rows equal in
    TransactionId and ingested_at are identical, so rows are first reduced to
    one row per delivery with its copy count; the per-transaction step then
    needs no distinct aggregate: two or more amounts exist exactly when the
    least and greatest amount keys differ.
    """
    tx = read_transactions(spark, data_dir)
    amount = nan_to_null("Amount")
    key = F.when(amount.isNull(), F.lit("missing")).otherwise(amount.cast("string"))
    per_delivery = tx.groupBy("TransactionId", "ingested_at").agg(
        F.count(F.lit(1)).alias("copies"), F.min(key).alias("lo"), F.max(key).alias("hi")
    )
    per_tx = per_delivery.groupBy("TransactionId").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        (F.min("lo") != F.max("hi")).alias("amount_changed"),
    )
    return per_tx.where(F.col("deliveries") >= 2).select(
        "TransactionId",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "versions",
        "first_ingested",
        "last_ingested",
        "amount_changed",
    )


def late_arrivals(
    spark: SparkSession, data_dir: str, lag: _dt.timedelta = _dt.timedelta(hours=24)
) -> DataFrame:
    """Rows whose arrival came more than ``lag`` after their event time."""
    tx = read_transactions(spark, data_dir).select(
        "TransactionId", "ingested_at", event_time("TransactionStartTime").alias("event_time")
    )
    late = tx.where(
        F.col("event_time").isNotNull() & ((F.col("ingested_at") - F.col("event_time")) > F.lit(lag))
    )
    return late.withColumn("delay_seconds", seconds_between("event_time", "ingested_at"))


def amount_value_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose Value is not the absolute Amount (fees or bad feeds)."""
    tx = read_transactions(spark, data_dir)
    amount, value = nan_to_null("Amount"), nan_to_null("Value")
    return tx.where(amount.isNotNull() & value.isNotNull() & (value != F.abs(amount))).select(
        "TransactionId",
        "ingested_at",
        "Amount",
        "Value",
        (F.col("Value") - F.abs(F.col("Amount"))).alias("difference"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

TRANSACTION_QUALITY_REPORT_SQL = f"""
WITH t AS ({PARSED_TX_SQL}),
d AS (SELECT TransactionId, ingested_at, count(*) AS copies FROM t GROUP BY ALL),
f AS (SELECT TransactionId, min(ingested_at) AS first FROM t GROUP BY ALL),
c AS (
  SELECT
    count(*) FILTER (WHERE CustomerId IS NULL) AS null_customer,
    count(*) FILTER (WHERE TransactionStartTime IS NULL) AS missing_time,
    count(*) FILTER (WHERE TransactionStartTime IS NOT NULL AND event_time IS NULL) AS bad_time,
    count(*) FILTER (WHERE Amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE Value IS NULL) AS null_value,
    count(*) FILTER (WHERE Amount IS NOT NULL AND Value IS NOT NULL AND Value <> abs(Amount)) AS value_mismatch,
    (SELECT coalesce(sum(copies - 1), 0) FROM d) AS exact_repeat,
    (SELECT count(*) FROM t JOIN f USING (TransactionId) WHERE t.ingested_at > f.first) AS correction,
    count(*) FILTER (WHERE event_time IS NOT NULL AND ingested_at - event_time > INTERVAL 24 HOUR) AS late,
    count(*) FILTER (WHERE ProductCategory <> lower(trim(ProductCategory))) AS category_spelling,
    count(*) FILTER (WHERE CurrencyCode <> upper(trim(CurrencyCode))) AS currency_spelling
  FROM t)
UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE rows
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT TransactionId, count(*) AS deliveries, count(DISTINCT ingested_at) AS versions,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       count(DISTINCT coalesce(CAST(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS VARCHAR), 'missing')) >= 2
         AS amount_changed
FROM transactions GROUP BY TransactionId HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT TransactionId, ingested_at, event_time,
       CAST(trunc(epoch(ingested_at) - epoch(event_time)) AS BIGINT) AS delay_seconds
FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM transactions)
WHERE event_time IS NOT NULL AND ingested_at - event_time > INTERVAL 24 HOUR
"""

AMOUNT_VALUE_MISMATCH_SQL = """
SELECT TransactionId, ingested_at, Amount, Value, Value - abs(Amount) AS difference
FROM transactions
WHERE Amount IS NOT NULL AND NOT isnan(Amount) AND Value IS NOT NULL AND NOT isnan(Value)
  AND Value <> abs(Amount)
"""
