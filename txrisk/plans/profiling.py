"""Exploratory profile of the transaction table, one job per view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from txrisk.functions import nan_to_null
from txrisk.operators import customers as C
from txrisk.operators import profiling as P
from txrisk.session import scratch_path, stored
from txrisk.sources import read_table, read_transactions

KEYS = ["TransactionId", "ingested_at"]


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` rows by TransactionId, then ingested_at (a top-k, not a sort)."""
    return _tx(spark, data_dir).orderBy("TransactionId", "ingested_at").limit(n)


def _as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table with the columns and types of its files, whatever they are."""
    return read_table(spark, data_dir, "transactions")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and each column's type and non-null count."""
    return P.table_overview(spark, _as_stored(spark, data_dir))


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric, categorical or other kind of each stored column."""
    return P.column_kinds(spark, _as_stored(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str, stats: dict | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.numeric_summary(spark, tx, P.numeric_columns(tx), stats=stats)


def categorical_summary(spark: SparkSession, data_dir: str, counts: DataFrame | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.categorical_summary(spark, tx, P.text_columns(tx), counts)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_report(spark, _as_stored(spark, data_dir))


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_mask(_tx(spark, data_dir), KEYS)


def histogram(
    spark: SparkSession, data_dir: str, column: str = "Amount", bins: int = 50
) -> DataFrame:
    return P.histogram_of(spark, _tx(spark, data_dir), column, bins)


def auto_histogram(spark: SparkSession, data_dir: str, stats: dict | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.auto_histogram(spark, tx, P.numeric_columns(tx), stats=stats)


def density_curve(spark: SparkSession, data_dir: str, stats: dict | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.density_curve(spark, tx, P.numeric_columns(tx), stats=stats)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.value_counts(tx, P.text_columns(tx))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar date of the parsed event time."""
    tx = C.with_event_time(_tx(spark, data_dir)).where(F.col("event_time").isNotNull())
    return tx.groupBy(F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.correlation_matrix(spark, tx, P.numeric_columns(tx))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per FraudResult value (null is its own group)."""
    counts = _tx(spark, data_dir).groupBy("FraudResult").agg(F.count(F.lit(1)).alias("rows"))
    # The aggregated table has one row per outcome, so an unpartitioned
    # window over it is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def box_stats(spark: SparkSession, data_dir: str, stats: dict | None = None) -> DataFrame:
    tx = _tx(spark, data_dir)
    return P.box_stats(spark, tx, P.numeric_columns(tx), stats=stats)


def box_outliers(spark: SparkSession, data_dir: str, column: str = "Amount") -> DataFrame:
    return P.box_outliers(_tx(spark, data_dir), column, KEYS)


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tx(spark, data_dir).agg(F.count_distinct("CustomerId").alias("customers"))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per customer, stored because every statistic of them takes several passes."""
    customers = _tx(spark, data_dir).where(F.col("CustomerId").isNotNull()).groupBy("CustomerId")
    return stored(customers.agg(F.count(F.lit(1)).alias("activity")), "customer-activity")


def activity_summary(spark: SparkSession, data_dir: str, activity: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of rows per customer."""
    return P.distribution_summary(spark, activity or _activity(spark, data_dir), "activity")


def activity_histogram(spark: SparkSession, data_dir: str, bins: int = 50, activity: DataFrame | None = None) -> DataFrame:
    """Customers per bin of rows-per-customer, 50 equal-width bins."""
    return P.histogram_of(spark, activity or _activity(spark, data_dir), "activity", bins, "customers")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, amount and fraud count by ISO weekday (1 = Monday) and hour."""
    tx = C.with_event_time(_tx(spark, data_dir)).where(F.col("event_time").isNotNull())
    return tx.groupBy(
        (F.weekday("event_time") + 1).cast("int").alias("weekday"),
        F.hour("event_time").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(nan_to_null("Amount")), F.lit(0.0)).alias("total_amount"),
        F.count_if(F.col("FraudResult") == 1).alias("fraud"),
    )


def fraud_rate_by_provider_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud count and rate, and total Value per (provider, channel)."""
    tx = _tx(spark, data_dir)
    return tx.groupBy("ProviderId", "ChannelId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("FraudResult") == 1).alias("fraud"),
        F.coalesce(F.sum(nan_to_null("Value")), F.lit(0.0)).alias("total_value"),
    ).select(
        "ProviderId", "ChannelId", "rows", "fraud",
        (F.col("fraud") / F.col("rows")).alias("fraud_rate"), "total_value",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

from txrisk.plans.oracle_sql_parts import PARSED_TX_SQL
from txrisk.sources.tables import TRANSACTION_SCHEMA

_NUMERIC = [f.name for f in TRANSACTION_SCHEMA.fields if f.dataType.simpleString() in ("bigint", "int", "double")]
_TEXT = [f.name for f in TRANSACTION_SCHEMA.fields if f.dataType.simpleString() == "string"]


def _x(c: str) -> str:
    """A numeric column as double with NaN as NULL."""
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


def _missing(f) -> str:
    if f.dataType.simpleString() == "double":
        return f"({f.name} IS NULL OR isnan({f.name}))"
    return f"({f.name} IS NULL)"


PREVIEW_SQL = "SELECT * FROM transactions ORDER BY TransactionId, ingested_at LIMIT 5"

TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing(f)}) AS non_null, count(*) AS rows, "
    f"{len(TRANSACTION_SCHEMA.fields)} AS columns FROM transactions"
    for i, f in enumerate(TRANSACTION_SCHEMA.fields)
)

MISSING_REPORT_SQL = (
    "SELECT column_name, missing, CASE WHEN total = 0 THEN 0 ELSE 100.0 * missing / total END AS missing_pct,"
    " CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f.name}' AS column_name, {i + 1} AS position, "
        f"count(*) FILTER (WHERE {_missing(f)}) AS missing, count(*) AS total FROM transactions"
        for i, f in enumerate(TRANSACTION_SCHEMA.fields)
    )
    + ")"
)

MISSING_MASK_SQL = (
    "SELECT TransactionId, ingested_at, m AS missing_columns, CAST(len(m) AS INTEGER) AS missing_count FROM ("
    "SELECT TransactionId, ingested_at, list_filter(["
    + ", ".join(f"CASE WHEN {_missing(f)} THEN '{f.name}' END" for f in TRANSACTION_SCHEMA.fields)
    + "], lambda x: x IS NOT NULL) AS m FROM transactions)"
)

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, "
    f"min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, "
    f"quantile_cont(x, 0.75) AS p75, max(x) AS max FROM (SELECT {_x(c)} AS x FROM transactions)"
    for c in _NUMERIC
)

VALUE_COUNTS_SQL = (
    "SELECT column_name, value, count(*) AS count FROM ("
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS value FROM transactions" for c in _TEXT)
    + ") WHERE value IS NOT NULL GROUP BY column_name, value"
)

CATEGORICAL_SUMMARY_SQL = f"""
WITH vc AS ({VALUE_COUNTS_SQL}),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _TEXT)}) AS v(column_name))
SELECT n.column_name, coalesce(s.count, 0) AS count, coalesce(s.uniq, 0) AS "unique", s.top, s.freq
FROM names n LEFT JOIN (
  SELECT column_name, sum(count) AS count, count(*) AS uniq,
         arg_min(value, (-count, value)) AS top, max(count) AS freq
  FROM vc GROUP BY column_name) s USING (column_name)
"""

HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_x('Amount')} AS x FROM transactions),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             count(x) AS n FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS bin, count(*) AS c
      FROM v, r WHERE x IS NOT NULL GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * (hi - lo) / 50 AS lower,
       CASE WHEN g.i = 49 THEN hi ELSE lo + (g.i + 1) * (hi - lo) / 50 END AS upper,
       coalesce(b.c, 0) AS count
FROM r, range(50) g(i) LEFT JOIN b ON b.bin = g.i WHERE r.n > 0
"""

DAILY_COUNTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS rows FROM ({PARSED_TX_SQL})
WHERE event_time IS NOT NULL GROUP BY 1
"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count(ya, yb) < 2 OR regr_sxx(ya, yb) = 0 "
    f"OR regr_syy(ya, yb) = 0 THEN NULL ELSE regr_sxy(ya, yb) / sqrt(regr_sxx(ya, yb) * regr_syy(ya, yb)) END "
    f"AS corr FROM (SELECT {_x(a)} AS ya, {_x(b)} AS yb FROM transactions)"
    for a in _NUMERIC
    for b in _NUMERIC
)

CLASS_BALANCE_SQL = """
SELECT FraudResult, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM transactions GROUP BY FraudResult
"""

BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, med AS median, q3, q3 - q1 AS iqr,
  (SELECT min(x) FROM (SELECT {_x(c)} AS x FROM transactions) WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max(x) FROM (SELECT {_x(c)} AS x FROM transactions) WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM (SELECT {_x(c)} AS x FROM transactions)
     WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3, count(x) AS n
      FROM (SELECT {_x(c)} AS x FROM transactions)) WHERE n > 0"""
    for c in _NUMERIC
)

BOX_OUTLIERS_SQL = f"""
WITH v AS (SELECT TransactionId, ingested_at, {_x('Amount')} AS value FROM transactions),
q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v)
SELECT TransactionId, ingested_at, value,
       CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM v, q WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

DISTINCT_CUSTOMERS_SQL = "SELECT count(DISTINCT CustomerId) AS customers FROM transactions"

_ACTIVITY = "SELECT CAST(count(*) AS DOUBLE) AS a FROM transactions WHERE CustomerId IS NOT NULL GROUP BY CustomerId"

ACTIVITY_SUMMARY_SQL = f"""
SELECT count(a) AS count, avg(a) AS mean, stddev_samp(a) AS std, min(a) AS min,
       quantile_cont(a, 0.25) AS p25, quantile_cont(a, 0.5) AS p50, quantile_cont(a, 0.75) AS p75,
       max(a) AS max
FROM ({_ACTIVITY})
"""

ACTIVITY_HISTOGRAM_SQL = f"""
WITH v AS ({_ACTIVITY}),
r AS (SELECT CASE WHEN min(a) = max(a) THEN min(a) - 0.5 ELSE min(a) END AS lo,
             CASE WHEN min(a) = max(a) THEN max(a) + 0.5 ELSE max(a) END AS hi, count(a) AS n FROM v),
b AS (SELECT least(CAST(floor((a - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS bin, count(*) AS c
      FROM v, r GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * (hi - lo) / 50 AS lower,
       CASE WHEN g.i = 49 THEN hi ELSE lo + (g.i + 1) * (hi - lo) / 50 END AS upper,
       coalesce(b.c, 0) AS customers
FROM r, range(50) g(i) LEFT JOIN b ON b.bin = g.i WHERE r.n > 0
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,
       count(*) AS rows, coalesce(sum(Amount), 0) AS total_amount,
       count(*) FILTER (WHERE FraudResult = 1) AS fraud
FROM ({PARSED_TX_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

FRAUD_RATE_BY_PROVIDER_CHANNEL_SQL = f"""
SELECT ProviderId, ChannelId, count(*) AS rows, count(*) FILTER (WHERE FraudResult = 1) AS fraud,
       (count(*) FILTER (WHERE FraudResult = 1)) / count(*) AS fraud_rate,
       coalesce(sum({_x('Value')}), 0) AS total_value
FROM transactions GROUP BY ProviderId, ChannelId
"""


# Views of the full exploratory profile, in report order.
REPORT_VIEWS = [
    "table_overview",
    "column_kinds",
    "numeric_summary",
    "categorical_summary",
    "missing_report",
    "value_counts",
    "histogram",
    "auto_histogram",
    "density_curve",
    "daily_counts",
    "correlation_matrix",
    "class_balance",
    "box_stats",
    "distinct_customers",
    "activity_summary",
    "activity_histogram",
    "hourly_activity",
]


def profile_transactions_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the whole exploratory profile and write each view as a table.

    Returns an index: one row per view with its position, row count and the
    folder it was written to.  Per-row views (the missing-value mask, the
    outlier list) are left to their own jobs.  What several views start from,
    the quartiles and the counts of values and per customer, is worked out once.
    """
    base = output_path or scratch_path(spark, "transaction-profile")
    tx = _tx(spark, data_dir)
    counts = stored(value_counts(spark, data_dir), "value-counts")
    stats = {"stats": P.quartiles(tx, P.numeric_columns(tx))}
    activity = {"activity": _activity(spark, data_dir)}
    known = {
        "categorical_summary": {"counts": counts},
        **dict.fromkeys(["numeric_summary", "auto_histogram", "density_curve", "box_stats"], stats),
        **dict.fromkeys(["activity_summary", "activity_histogram"], activity),
    }
    jobs = globals()
    index = []
    for i, view in enumerate(REPORT_VIEWS):
        path = f"{base}/{view}"
        table = counts if view == "value_counts" else jobs[view](spark, data_dir, **known.get(view, {}))
        table.write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).count()
        index.append((i, view, rows, path))
    return spark.createDataFrame(index, "position int, view string, rows bigint, path string")
