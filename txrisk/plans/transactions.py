"""Transaction- and customer-level jobs: time parsing, aggregates, RFM, labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions import event_time, nan_to_null, ntz_literal, time_status
from txrisk.plans.oracle_sql_parts import EVENT_TIME_SQL, PARSED_TX_SQL
from txrisk.operators import customers as C
from txrisk.session import stored
from txrisk.sources import read_customer_labels, read_transactions
from txrisk.sources.tables import TRANSACTION_COLUMNS

DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1)


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed event time and ``ok`` / ``missing`` / ``bad`` status per row."""
    tx = _tx(spark, data_dir)
    return tx.select(
        "TransactionId",
        "ingested_at",
        "TransactionStartTime",
        event_time("TransactionStartTime").alias("event_time"),
    ).withColumn("time_status", time_status("TransactionStartTime", "event_time"))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of month, month and year of each row's event time."""
    tx = C.with_event_time(_tx(spark, data_dir))
    return tx.select("TransactionId", "ingested_at", *C.time_parts("event_time"))


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: latest parsed event time plus exactly 24 hours."""
    return C.snapshot_frame(C.with_event_time(_tx(spark, data_dir)))


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer total, mean, sample std of Amount and transaction count."""
    return C.customer_aggregates(_tx(spark, data_dir))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with time parts and the customer's whole-table aggregates."""
    return C.enrich(_tx(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer Recency, Frequency, Monetary relative to max time + 24h."""
    return C.rfm_metrics(C.with_event_time(_tx(spark, data_dir)))


def rfm_as_of(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """RFM using only transactions ingested and happened before ``cutoff``."""
    return C.rfm_as_of(C.with_event_time(_tx(spark, data_dir)), cutoff)


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row with its customer's stored risk label (or null)."""
    tx = C.clean_amounts(_tx(spark, data_dir))
    labels = read_customer_labels(spark, data_dir)
    return C.attach_labels(tx, labels).select(*TRANSACTION_COLUMNS, "is_high_risk")


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM, amount statistics, first/last activity and stored label per customer."""
    tx = C.with_event_time(_tx(spark, data_dir))
    summary = stored(C.customer_summary(tx, keep_null_customer=True), "customer-summary")
    latest = summary.agg(F.max("last_time")).first()[0]
    snapshot = None if latest is None else latest + _dt.timedelta(days=1)
    known = summary.where(F.col("CustomerId").isNotNull())
    labels = read_customer_labels(spark, data_dir)
    profile = known.select(
        "CustomerId",
        C.whole_days_between(F.col("last_time"), ntz_literal(snapshot)).alias("Recency"),
        F.col("transaction_count").alias("Frequency"),
        F.col("total_amount").alias("Monetary"),
        "avg_amount",
        "std_amount",
        "first_time",
        "last_time",
    )
    return profile.join(labels, "CustomerId", "left")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and rows that are labelled, unlabelled, or labels without rows."""
    tx = _tx(spark, data_dir)
    seen = (
        tx.where(F.col("CustomerId").isNotNull())
        .groupBy("CustomerId")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    labels = read_customer_labels(spark, data_dir).withColumn("__labelled", F.lit(True))
    both = seen.join(labels, "CustomerId", "full_outer")
    group = (
        F.when(F.col("rows").isNotNull() & F.col("__labelled").isNotNull(), F.lit("labelled"))
        .when(F.col("rows").isNotNull(), F.lit("unlabelled"))
        .otherwise(F.lit("orphan_label"))
    )
    return (
        both.groupBy(group.alias("group"), F.col("is_high_risk"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("transaction_rows"),
        )
    )


def top_customers_by_monetary(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest signed amount totals."""
    tx = _tx(spark, data_dir).where(F.col("CustomerId").isNotNull())
    per_customer = tx.groupBy("CustomerId").agg(
        F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("Monetary"),
        F.count(F.lit(1)).alias("Frequency"),
    )
    order = [F.col("Monetary").desc(), F.col("CustomerId").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "CustomerId",
        "Monetary",
        "Frequency",
    )


def risk_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled high-risk rows per product category.

    Rows are first counted per (customer, category), so the label join sees
    at most one row per customer and category, however busy the customer.
    """
    tx = _tx(spark, data_dir)
    pairs = tx.groupBy("CustomerId", "ProductCategory").agg(F.count(F.lit(1)).alias("n"))
    labels = read_customer_labels(spark, data_dir)
    joined = pairs.join(labels, "CustomerId", "left")
    return joined.groupBy("ProductCategory").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("is_high_risk").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("labelled"),
        F.coalesce(F.sum(F.when(F.col("is_high_risk") == 1, F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("high_risk"),
    ).withColumn(
        "rate",
        F.when(F.col("labelled") > 0, F.col("high_risk") / F.col("labelled")),
    )


def monthly_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers, rows and amounts per (first-activity month, month)."""
    tx = C.with_event_time(_tx(spark, data_dir)).where(
        F.col("CustomerId").isNotNull() & F.col("event_time").isNotNull()
    )
    monthly = tx.groupBy(
        "CustomerId", F.trunc(F.col("event_time").cast("date"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("amount"),
    )
    # A customer has at most one row per month here, so this window's
    # partitions are small however many transactions the customer has.
    cohort = F.min("month").over(Window.partitionBy("CustomerId"))
    return (
        monthly.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("amount").alias("amount"),
        )
        .select("cohort", "month", "customers", "rows", "amount")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

PARSE_EVENT_TIME_SQL = f"""
SELECT TransactionId, ingested_at, TransactionStartTime, event_time,
       CASE WHEN event_time IS NOT NULL THEN 'ok'
            WHEN TransactionStartTime IS NULL THEN 'missing' ELSE 'bad' END AS time_status
FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM transactions)
"""

TIME_PARTS_SQL = f"""
SELECT TransactionId, ingested_at, hour(event_time) AS hour, day(event_time) AS day,
       month(event_time) AS month, year(event_time) AS year
FROM ({PARSED_TX_SQL})
"""

SNAPSHOT_TIME_SQL = f"""
SELECT max(event_time) + INTERVAL 1 DAY AS snapshot FROM ({PARSED_TX_SQL})
"""

CUSTOMER_AGGREGATES_SQL = f"""
SELECT CustomerId, coalesce(sum(Amount), 0) AS total_amount, avg(Amount) AS avg_amount,
       coalesce(stddev_samp(Amount), 0) AS std_amount, count(*) AS transaction_count
FROM ({PARSED_TX_SQL}) WHERE CustomerId IS NOT NULL GROUP BY CustomerId
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH t AS ({PARSED_TX_SQL}),
a AS ({CUSTOMER_AGGREGATES_SQL})
SELECT t.TransactionId, t.BatchId, t.AccountId, t.SubscriptionId, t.CustomerId, t.CurrencyCode,
       t.CountryCode, t.ProviderId, t.ProductId, t.ProductCategory, t.ChannelId, t.Amount, t.Value,
       t.TransactionStartTime, t.PricingStrategy, t.FraudResult, t.ingested_at,
       hour(event_time) AS hour, day(event_time) AS day, month(event_time) AS month,
       year(event_time) AS year, a.total_amount, a.avg_amount, a.std_amount, a.transaction_count
FROM t LEFT JOIN a ON t.CustomerId = a.CustomerId
"""

_RFM_BODY = """
SELECT CustomerId,
       CAST(floor((epoch(snap) - epoch(max(event_time))) / 86400) AS BIGINT) AS Recency,
       count(*) AS Frequency, coalesce(sum(Amount), 0) AS Monetary
"""

RFM_METRICS_SQL = f"""
WITH t AS ({PARSED_TX_SQL}),
s AS (SELECT max(event_time) + INTERVAL 1 DAY AS snap FROM t)
{_RFM_BODY}
FROM t, s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, snap
"""

RFM_AS_OF_SQL = f"""
WITH t AS ({PARSED_TX_SQL}),
s AS (SELECT TIMESTAMP '2026-01-01 00:00:00' AS snap)
{_RFM_BODY}, snap AS cutoff
FROM t, s
WHERE CustomerId IS NOT NULL AND ingested_at < snap AND event_time IS NOT NULL AND event_time < snap
GROUP BY CustomerId, snap
"""

LABELLED_TRANSACTIONS_SQL = """
SELECT t.* REPLACE ((CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS Amount, (CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS Value),
       l.is_high_risk
FROM transactions t LEFT JOIN customer_labels l ON t.CustomerId = l.CustomerId
"""

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH t AS ({PARSED_TX_SQL}),
s AS (SELECT max(event_time) + INTERVAL 1 DAY AS snap FROM t),
c AS (
  {_RFM_BODY}, avg(Amount) AS avg_amount, coalesce(stddev_samp(Amount), 0) AS std_amount,
       min(event_time) AS first_time, max(event_time) AS last_time
  FROM t, s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, snap)
SELECT c.*, l.is_high_risk FROM c LEFT JOIN customer_labels l USING (CustomerId)
"""

LABEL_COVERAGE_SQL = """
WITH seen AS (SELECT CustomerId, count(*) AS n FROM transactions
              WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
j AS (SELECT coalesce(s.CustomerId, l.CustomerId) AS CustomerId, s.n, l.is_high_risk,
             CASE WHEN s.n IS NOT NULL AND l.CustomerId IS NOT NULL THEN 'labelled'
                  WHEN s.n IS NOT NULL THEN 'unlabelled' ELSE 'orphan_label' END AS grp
      FROM seen s FULL OUTER JOIN customer_labels l ON s.CustomerId = l.CustomerId)
SELECT grp AS "group", is_high_risk, count(*) AS customers,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS transaction_rows
FROM j GROUP BY grp, is_high_risk
"""

TOP_CUSTOMERS_BY_MONETARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, CustomerId) AS INTEGER) AS rank,
       CustomerId, Monetary, Frequency
FROM (SELECT CustomerId, coalesce(sum((CASE WHEN isnan(Amount) THEN NULL ELSE Amount END)), 0) AS Monetary,
             count(*) AS Frequency
      FROM transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
ORDER BY Monetary DESC, CustomerId LIMIT 100
"""

RISK_RATE_BY_CATEGORY_SQL = """
SELECT ProductCategory, count(*) AS rows, count(l.is_high_risk) AS labelled,
       count(*) FILTER (WHERE l.is_high_risk = 1) AS high_risk,
       CASE WHEN count(l.is_high_risk) > 0
            THEN (count(*) FILTER (WHERE l.is_high_risk = 1)) / count(l.is_high_risk) END AS rate
FROM transactions t LEFT JOIN customer_labels l ON t.CustomerId = l.CustomerId
GROUP BY ProductCategory
"""

MONTHLY_COHORT_ACTIVITY_SQL = f"""
WITH t AS (SELECT * FROM ({PARSED_TX_SQL}) WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT CustomerId, CAST(date_trunc('month', min(event_time)) AS DATE) AS cohort
      FROM t GROUP BY CustomerId)
SELECT cohort, CAST(date_trunc('month', event_time) AS DATE) AS month,
       count(DISTINCT t.CustomerId) AS customers, count(*) AS rows,
       coalesce(sum(Amount), 0) AS amount
FROM t JOIN c USING (CustomerId) GROUP BY cohort, month
"""
