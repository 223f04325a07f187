"""Per-transaction preparation and per-customer aggregates.

All customer statistics come from one ``groupBy`` with map-side partial
aggregation, so a customer holding a large share of the rows still costs one
partial row per input partition.  The results are joined back with hot keys
salted (:mod:`txrisk.operators.skew`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import event_time, nan_to_null, ntz_literal, whole_days_between
from txrisk.operators.skew import heavy_keys, salted_join
from txrisk.session import stored
from txrisk.sources.tables import TRANSACTION_COLUMNS

ROW_KEY = ["TransactionId", "ingested_at"]


def clean_amounts(tx: DataFrame) -> DataFrame:
    """Replace NaN in ``Amount`` and ``Value`` by null, keeping column order."""
    return tx.select(
        *[
            nan_to_null(c).alias(c) if c in ("Amount", "Value") else F.col(c)
            for c in tx.columns
        ]
    )


def with_event_time(tx: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed event time (see :func:`txrisk.functions.event_time`)."""
    return tx.withColumn(name, event_time("TransactionStartTime"))


def time_parts(t: Column | str = "event_time") -> list[Column]:
    """Hour, day of month, month and year of a timestamp, null when it is."""
    t = F.col(t) if isinstance(t, str) else t
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
    ]


def customer_summary(tx: DataFrame, keep_null_customer: bool = False) -> DataFrame:
    """One row per customer with every statistic the jobs need.

    Columns: CustomerId, total_amount (sum of non-null Amount, 0 if none),
    avg_amount, std_amount (sample, 0 below two values), transaction_count
    (rows, repeats included), first_time, last_time (least and greatest
    parsed event time).  NaN counts as null.  ``tx`` must carry
    ``event_time``.
    """
    amount = nan_to_null("Amount")
    src = tx if keep_null_customer else tx.where(F.col("CustomerId").isNotNull())
    return src.groupBy("CustomerId").agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
        F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_amount"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def customer_aggregates(tx: DataFrame) -> DataFrame:
    """Per non-null customer: total, mean and sample std of Amount, row count."""
    if "event_time" not in tx.columns:
        tx = tx.withColumn("event_time", F.lit(None).cast("timestamp_ntz"))
    return customer_summary(tx).select(
        "CustomerId", "total_amount", "avg_amount", "std_amount", "transaction_count"
    )


def snapshot_of(tx: DataFrame) -> _dt.datetime | None:
    """Latest parsed event time over all rows plus 24 hours (None if none).

    A single number, computed by one global aggregate.
    """
    latest = tx.agg(F.max("event_time")).first()[0]
    return None if latest is None else latest + _dt.timedelta(days=1)


def snapshot_frame(tx: DataFrame) -> DataFrame:
    """One-row table holding the snapshot (null when no row has a time)."""
    return tx.agg((F.max("event_time") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def rfm_from_summary(summary: DataFrame, snapshot) -> DataFrame:
    """Recency, Frequency and Monetary from :func:`customer_summary`.

    Recency counts complete 24-hour periods from the customer's last event
    time to ``snapshot``; it is null when the customer has no parsed time.
    """
    snap = ntz_literal(snapshot)
    return summary.select(
        "CustomerId",
        whole_days_between(F.col("last_time"), snap).alias("Recency"),
        F.col("transaction_count").alias("Frequency"),
        F.col("total_amount").alias("Monetary"),
    )


def rfm_metrics(tx: DataFrame) -> DataFrame:
    """Per non-null customer Recency, Frequency, Monetary at max time + 24h."""
    summary = stored(customer_summary(tx, keep_null_customer=True), "customer-summary")
    latest = summary.agg(F.max("last_time")).first()[0]
    snapshot = None if latest is None else latest + _dt.timedelta(days=1)
    return rfm_from_summary(summary.where(F.col("CustomerId").isNotNull()), snapshot)


def rfm_as_of(tx: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Point-in-time RFM from rows known (ingested and happened) before ``cutoff``."""
    cut = ntz_literal(cutoff)
    known = tx.where(
        (F.col("ingested_at") < cut)
        & F.col("event_time").isNotNull()
        & (F.col("event_time") < cut)
    )
    return rfm_from_summary(customer_summary(known), cutoff).withColumn("cutoff", cut)


def enrich(tx: DataFrame) -> DataFrame:
    """Every transaction row with time parts and whole-table customer aggregates.

    Row count is unchanged; rows without a customer get null aggregates.
    """
    base = clean_amounts(tx.select(*TRANSACTION_COLUMNS))
    parsed = base.withColumn("event_time", event_time("TransactionStartTime"))
    aggs = stored(customer_aggregates(parsed), "customer-aggregates")
    hot = heavy_keys(aggs, "CustomerId", "transaction_count")
    enriched = parsed.select(*TRANSACTION_COLUMNS, *time_parts("event_time"))
    joined = salted_join(enriched, aggs, "CustomerId", how="left", hot=hot)
    return joined.select(
        *TRANSACTION_COLUMNS,
        "hour",
        "day",
        "month",
        "year",
        "total_amount",
        "avg_amount",
        "std_amount",
        "transaction_count",
    )


def attach_labels(tx: DataFrame, labels: DataFrame, how: str = "left", hot=None) -> DataFrame:
    """Attach ``is_high_risk`` for an exactly equal, non-null CustomerId."""
    return salted_join(
        tx, labels.select("CustomerId", "is_high_risk"), "CustomerId", how=how, hot=hot
    )
