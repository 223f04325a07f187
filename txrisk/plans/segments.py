"""Customer segmentation jobs: stored-centre labels and k-means labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import ntz_literal
from txrisk.operators import customers as C
from txrisk.operators import segments as S
from txrisk.operators.skew import salted_join
from txrisk.session import scratch_path, stored
from txrisk.sources import read_customer_labels, read_segment_centres, read_transactions

DEFAULT_CUTOFF_A = _dt.datetime(2025, 12, 1)
DEFAULT_CUTOFF_B = _dt.datetime(2026, 1, 1)


def _scaled(spark: SparkSession, data_dir: str, cutoff: _dt.datetime | None = None) -> DataFrame:
    tx = C.with_event_time(read_transactions(spark, data_dir))
    rfm = stored(S.rfm_table(tx, cutoff), "rfm")
    return S.standardize(rfm)


def _assigned(spark: SparkSession, data_dir: str, cutoff: _dt.datetime | None = None) -> DataFrame:
    centres = S.read_centres(read_segment_centres(spark, data_dir))
    return S.assign(_scaled(spark, data_dir, cutoff), centres)


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' RFM as z-scores over all customers with an event time."""
    return _scaled(spark, data_dir).select("CustomerId", *S.Z)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored segment centre and distance per customer."""
    return _assigned(spark, data_dir).select("CustomerId", "cluster", "distance")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean unscaled RFM per stored segment."""
    return S.profile(_assigned(spark, data_dir)).select(
        "cluster", "customers", "avg_recency", "avg_frequency", "avg_monetary"
    )


def riskiest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored segment whose customers transact least often on average."""
    return S.riskiest(S.profile(_assigned(spark, data_dir))).select("cluster", "avg_frequency")


def backtest_risk_labels(
    spark: SparkSession, data_dir: str, cutoffs: tuple[_dt.datetime, ...] = (DEFAULT_CUTOFF_A, DEFAULT_CUTOFF_B), days: int = 30
) -> DataFrame:
    """What customers did in the ``days`` after each labelling date, by the label they had then.

    Labels come from what was known at the cutoff; what followed is taken from
    all rows, whenever they arrived.  A label that foretells behaviour shows
    clear differences between the two rows of a cutoff.
    """
    labels = None
    for cutoff in cutoffs:
        assigned = stored(_assigned(spark, data_dir, cutoff), "assigned-segments")
        own = S.label(assigned, S.risky_cluster_of(assigned)).withColumn("cutoff", ntz_literal(cutoff))
        labels = own if labels is None else labels.unionByName(own)
    # A row belongs to each of the few cutoffs it follows; no pairs are formed.
    key = F.concat_ws("|", F.col("cutoff").cast("string"), "CustomerId").alias("labelled")
    labels = stored(labels.select("*", key), "backtest-labels")
    span = F.expr(f"INTERVAL {int(days)} DAY")
    since = F.filter(F.array(*map(ntz_literal, cutoffs)), lambda c: (c <= F.col("event_time")) & (F.col("event_time") < c + span))
    followed = (
        C.with_event_time(read_transactions(spark, data_dir))
        .where("CustomerId is not null")
        .select("CustomerId", "TransactionId", "FraudResult", F.explode(since).alias("cutoff"))
        .groupBy(key, "TransactionId")
        .agg(F.max((F.col("FraudResult") == 1).cast("int")).alias("fraud"))
    )
    joined = stored(salted_join(followed, labels.drop("CustomerId"), "labelled", how="inner"), "backtest-rows")
    group = ["cutoff", "is_high_risk"]
    active = joined.groupBy(*group, "labelled").agg(F.max("fraud").alias("fraud")).groupBy(*group).agg(
        F.count(F.lit(1)).alias("active"), F.sum("fraud").alias("fraud_customers")
    )
    transactions = joined.select(*group, "TransactionId").distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("transactions"))
    customers = labels.groupBy(*group).agg(F.count(F.lit(1)).alias("customers"))
    found = customers.join(active, group, "left").join(transactions, group, "left")
    return found.select(*group, "customers", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "fraud_customers", "transactions")])


def label_with_given_centres(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Proxy risk label per customer from the stored centres; writes the table."""
    assigned = stored(_assigned(spark, data_dir), "assigned-segments")
    labels = S.label(assigned, S.risky_cluster_of(assigned))
    path = output_path or scratch_path(spark, "risk-labels")
    labels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def segment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-segment sum of squared distances per segment and overall."""
    return S.cost_by_segment(_assigned(spark, data_dir)).select("cluster", "customers", "cost")


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    cutoff_a: _dt.datetime = DEFAULT_CUTOFF_A,
    cutoff_b: _dt.datetime = DEFAULT_CUTOFF_B,
) -> DataFrame:
    """Customers per (segment at cutoff_a, segment at cutoff_b)."""
    if not cutoff_a < cutoff_b:
        raise ValueError("cutoff_a must come before cutoff_b")
    a = _assigned(spark, data_dir, cutoff_a).select("CustomerId", F.col("cluster").alias("from_cluster"))
    b = _assigned(spark, data_dir, cutoff_b).select("CustomerId", F.col("cluster").alias("to_cluster"))
    return a.join(b, "CustomerId").groupBy("from_cluster", "to_cluster").agg(
        F.count(F.lit(1)).alias("customers")
    )


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per (label from stored centres, stored label)."""
    assigned = stored(_assigned(spark, data_dir), "assigned-segments")
    derived = S.label(assigned, S.risky_cluster_of(assigned)).withColumnRenamed("is_high_risk", "derived")
    labels = read_customer_labels(spark, data_dir).withColumnRenamed("is_high_risk", "stored")
    return derived.join(labels, "CustomerId", "left").groupBy("derived", "stored").agg(
        F.count(F.lit(1)).alias("customers")
    )


def fit_segments(spark: SparkSession, data_dir: str, k: int = 3, restarts: int = 10) -> DataFrame:
    """Best of ``restarts`` seeded k-means runs on scaled RFM.

    One row per centre: cluster, centre coordinates (z-scores), customers,
    within-segment cost, the winning seed and the run's total cost.
    """
    z = _scaled(spark, data_dir)
    fitted = S.kmeans_restarts(z, k=k, seeds=tuple(range(42, 42 + restarts)))
    schema = (
        "cluster bigint, Recency double, Frequency double, Monetary double, "
        "customers bigint, cost double, seed int, total_cost double"
    )
    if fitted is None:
        return spark.createDataFrame([], schema)
    centres, total, seed = fitted
    costs = {r["cluster"]: r for r in S.cost_by_segment(S.assign(z, centres)).collect()}
    rows = [
        (cid, r, f, m, costs[cid]["customers"] if cid in costs else 0,
         float(costs[cid]["cost"]) if cid in costs else 0.0, seed, total)
        for cid, r, f, m in centres
    ]
    return spark.createDataFrame(rows, schema)


def build_risk_labels(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Proxy high-risk label per customer from k-means on scaled RFM.

    Clusters customers into up to three segments (best of ten seeded runs)
    and flags the segment with the lowest mean frequency.  The label table
    is written and returned with each customer's segment and RFM.
    """
    z = _scaled(spark, data_dir)
    fitted = S.kmeans_restarts(z)
    schema = "CustomerId string, is_high_risk bigint, cluster bigint, Recency bigint, Frequency bigint, Monetary double"
    if fitted is None:
        return spark.createDataFrame([], schema)
    centres, _, _ = fitted
    assigned = stored(S.assign(z, centres), "assigned-segments")
    risky = S.risky_cluster_of(assigned)
    out = assigned.select(
        "CustomerId",
        F.when(F.col("cluster") == F.lit(risky), 1).otherwise(0).cast("bigint").alias("is_high_risk"),
        "cluster",
        "Recency",
        "Frequency",
        "Monetary",
    )
    path = output_path or scratch_path(spark, "risk-labels")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

from txrisk.plans.oracle_sql_parts import PARSED_TX_SQL


def _scaled_sql(cutoff: str | None) -> str:
    """RFM z-scores per customer with an event time, at max + 24h or a cutoff."""
    if cutoff is None:
        rows = f"SELECT * FROM ({PARSED_TX_SQL})"
        snap = "(SELECT max(event_time) + INTERVAL 1 DAY FROM t)"
    else:
        rows = (
            f"SELECT * FROM ({PARSED_TX_SQL}) WHERE ingested_at < TIMESTAMP '{cutoff}' "
            f"AND event_time IS NOT NULL AND event_time < TIMESTAMP '{cutoff}'"
        )
        snap = f"TIMESTAMP '{cutoff}'"
    return f"""
t AS ({rows}),
r AS (SELECT CustomerId,
             CAST(floor((epoch({snap}) - epoch(max(event_time))) / 86400) AS BIGINT) AS Recency,
             count(*) AS Frequency, coalesce(sum(Amount), 0) AS Monetary
      FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId HAVING max(event_time) IS NOT NULL),
m AS (SELECT avg(Recency) AS mr, coalesce(nullif(stddev_pop(Recency), 0), 1) AS sr,
             avg(Frequency) AS mf, coalesce(nullif(stddev_pop(Frequency), 0), 1) AS sf,
             avg(Monetary) AS mm, coalesce(nullif(stddev_pop(Monetary), 0), 1) AS sm FROM r),
z AS (SELECT r.*, (Recency - mr) / sr AS Recency_z, (Frequency - mf) / sf AS Frequency_z,
             (Monetary - mm) / sm AS Monetary_z FROM r, m),
d AS (SELECT z.*, c.cluster, sqrt((Recency_z - c.Recency) ** 2 + (Frequency_z - c.Frequency) ** 2
             + (Monetary_z - c.Monetary) ** 2) AS distance FROM z, segment_centres c),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY distance, cluster) AS k FROM d)
      WHERE k = 1),
p AS (SELECT cluster, count(*) AS customers, avg(Recency) AS avg_recency, avg(Frequency) AS avg_frequency,
             avg(Monetary) AS avg_monetary FROM a GROUP BY cluster),
risky AS (SELECT cluster, avg_frequency FROM p
          ORDER BY avg_frequency, avg_monetary, avg_recency DESC, cluster LIMIT 1),
lab AS (SELECT CustomerId, CAST(cluster = (SELECT cluster FROM risky) AS BIGINT) AS is_high_risk FROM a)
"""


STANDARDIZE_RFM_SQL = f"WITH {_scaled_sql(None)} SELECT CustomerId, Recency_z, Frequency_z, Monetary_z FROM z"

ASSIGN_SEGMENTS_SQL = f"WITH {_scaled_sql(None)} SELECT CustomerId, cluster, distance FROM a"

SEGMENT_PROFILE_SQL = f"WITH {_scaled_sql(None)} SELECT * FROM p"

RISKIEST_SEGMENT_SQL = f"WITH {_scaled_sql(None)} SELECT * FROM risky"

LABEL_WITH_GIVEN_CENTRES_SQL = f"WITH {_scaled_sql(None)} SELECT * FROM lab"

SEGMENT_COST_SQL = f"""
WITH {_scaled_sql(None)}
SELECT cluster, count(*) AS customers, sum(distance * distance) AS cost FROM a GROUP BY ROLLUP (cluster)
"""

SEGMENT_MIGRATION_SQL = f"""
WITH a1 AS (WITH {_scaled_sql('2025-12-01 00:00:00')} SELECT CustomerId, cluster FROM a),
     b1 AS (WITH {_scaled_sql('2026-01-01 00:00:00')} SELECT CustomerId, cluster FROM a)
SELECT a1.cluster AS from_cluster, b1.cluster AS to_cluster, count(*) AS customers
FROM a1 JOIN b1 USING (CustomerId) GROUP BY ALL
"""

LABEL_AGREEMENT_SQL = f"""
WITH {_scaled_sql(None)}
SELECT lab.is_high_risk AS derived, l.is_high_risk AS stored, count(*) AS customers
FROM lab LEFT JOIN customer_labels l USING (CustomerId) GROUP BY ALL
"""

BACKTEST_RISK_LABELS_SQL = f"""
WITH labels AS (
  SELECT TIMESTAMP '2025-12-01' AS cutoff, * FROM (WITH {_scaled_sql('2025-12-01 00:00:00')} SELECT * FROM lab)
  UNION ALL
  SELECT TIMESTAMP '2026-01-01' AS cutoff, * FROM (WITH {_scaled_sql('2026-01-01 00:00:00')} SELECT * FROM lab)),
rows_after AS (
  SELECT l.*, t.TransactionId, t.FraudResult
  FROM labels l LEFT JOIN ({PARSED_TX_SQL}) t
    ON t.CustomerId = l.CustomerId AND t.event_time >= l.cutoff AND t.event_time < l.cutoff + INTERVAL 30 DAY)
SELECT cutoff, is_high_risk, count(DISTINCT CustomerId) AS customers,
       count(DISTINCT CustomerId) FILTER (WHERE TransactionId IS NOT NULL) AS active,
       count(DISTINCT CustomerId) FILTER (WHERE FraudResult = 1) AS fraud_customers, count(DISTINCT TransactionId) AS transactions
FROM rows_after GROUP BY ALL
"""
