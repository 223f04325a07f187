"""Approximate answers for very large tables, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import nan_to_null
from txrisk.operators import customers as C
from txrisk.operators import encoding as E
from txrisk.sources import read_transactions

# Probabilities reported by the amount quantile job.
AMOUNT_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# percentile_approx's rank error is at most n / accuracy; 10,000 keeps it at
# 0.0001 n, well inside the 0.001 n the quantile jobs promise.
QUANTILE_ACCURACY = 10_000

# log2 of the HLL sketch's bucket count: 2^14 buckets give a relative standard
# error of about 0.8%; small counts are held as exact coupon lists.
HLL_LG_K = 14


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per event day from mergeable HLL sketches.

    Each task builds a sketch per day and sketches merge in the shuffle, so
    no (day, customer) pair is ever shuffled.  Days with few customers are
    counted exactly (the sketch keeps their hashes as a list).
    """
    tx = C.with_event_time(read_transactions(spark, data_dir)).where(
        F.col("event_time").isNotNull()
    )
    return tx.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CustomerId", HLL_LG_K)).alias("customers")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of Amount (NaN as null); each is an input value."""
    amount = nan_to_null("Amount")
    tx = read_transactions(spark, data_dir)
    q = F.percentile_approx(amount, AMOUNT_PROBABILITIES, QUANTILE_ACCURACY)
    probs = F.array(*[F.lit(p) for p in AMOUNT_PROBABILITIES])
    return (
        tx.agg(q.alias("v"), F.count(amount).alias("n"))
        .where(F.col("n") > 0)
        .select(F.inline(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))))
    )


def approx_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each numeric feature, for tables too large for exact ones."""
    frame = E.feature_frame(read_transactions(spark, data_dir))
    aggs = [
        F.percentile_approx(nan_to_null(F.col(c).cast("double")), 0.5, QUANTILE_ACCURACY).alias(c)
        for c in E.NUMERIC_FEATURES
    ]
    medians = frame.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("median")) for c in E.NUMERIC_FEATURES])
    return medians.select(F.inline(pairs)).where(F.col("median").isNotNull())


def approx_top_customers(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Customers holding at least ``share`` of the rows that have a customer.

    Row counts per customer are exact: the aggregate combines map-side, so a
    customer holding a large share of the table costs one partial row per
    task.  The default threshold of 0.75% lists every customer at 1% or more
    and none under 0.5%.
    """
    tx = read_transactions(spark, data_dir).where(F.col("CustomerId").isNotNull())
    counts = tx.groupBy("CustomerId").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = tx.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col("rows_estimate") >= F.lit(share * total))
