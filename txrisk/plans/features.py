"""Feature-encoding jobs: fitted statistics, vocabularies and encoded rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import ntz_literal
from txrisk.operators import divergence as D
from txrisk.operators import encoding as E
from txrisk.operators.history import history_before_arrival
from txrisk.session import case_sensitive, scratch_path, stored
from txrisk.sources import read_customer_labels, read_transactions, write_csv

DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1)


def fitted_encoder(spark: SparkSession, data_dir: str) -> tuple[DataFrame, E.EncoderStats]:
    """Feature rows of the whole transaction table and statistics fitted on them."""
    rows, aggs = E.prepared_rows(read_transactions(spark, data_dir))
    return E.join_customers(rows, aggs), E.fit_transactions(rows, aggs)


def fit_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and null count of each numeric feature."""
    _, stats = fitted_encoder(spark, data_dir)
    rows = [(s.feature, s.median, s.null_count) for s in stats.numeric]
    return spark.createDataFrame(rows, "feature string, median double, null_count bigint")


def fit_mode_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value (ties: smallest), its count and null count per categorical."""
    cats = E.fit_categorical(read_transactions(spark, data_dir), E.CATEGORICAL_FEATURES)
    rows = [
        (s.feature, None if s.mode is None else s.text(s.mode), s.frequency, s.null_count) for s in cats
    ]
    return spark.createDataFrame(rows, "feature string, mode string, frequency bigint, null_count bigint")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale (population std, 1 if 0) of each median-filled numeric."""
    _, stats = fitted_encoder(spark, data_dir)
    rows = [(s.feature, s.mean, s.scale) for s in stats.kept_numeric]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabulary per categorical with positions and feature names."""
    cats = E.fit_categorical(read_transactions(spark, data_dir), E.CATEGORICAL_FEATURES)
    rows = [
        (s.feature, s.text(v), i, f"cat__{s.feature}_{s.text(v)}")
        for s in cats
        for i, v in enumerate(s.values)
    ]
    return spark.createDataFrame(rows, "feature string, value string, position int, name string")


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature names in model order."""
    _, stats = fitted_encoder(spark, data_dir)
    return spark.createDataFrame(list(enumerate(stats.names())), "position int, name string")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row as its encoded feature array, fitted on all rows."""
    frame, stats = fitted_encoder(spark, data_dir)
    return frame.select("TransactionId", "ingested_at", "CustomerId", stats.features_array().alias("features"))


def labelled_feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, E.EncoderStats]:
    """Rows of labelled customers with encoded features; fitted on all rows.

    Statistics are fitted over every transaction row, then only rows whose
    customer has a stored label are kept (never given a default label).
    """
    rows, aggs = E.prepared_rows(read_transactions(spark, data_dir))
    labelled = E.join_customers(rows, aggs, read_customer_labels(spark, data_dir), how="inner")
    return labelled, E.fit_transactions(rows, aggs)


def training_table_from_stored_labels(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the labelled training table as headed CSV and return its rows.

    The CSV has one column per encoded feature name plus ``is_high_risk``
    (keys stay out of the feature columns); the returned table keeps
    ``TransactionId`` and ``CustomerId`` next to the features array.
    """
    rows, stats = labelled_feature_rows(spark, data_dir)
    names = stats.names()
    table = stored(
        rows.select("TransactionId", "CustomerId", stats.features_array().alias("features"), "is_high_risk"),
        "labelled-features",
    )
    path = output_path or scratch_path(spark, "training-table")
    with case_sensitive(spark):
        wide = table.select(
            *[F.col("features")[i].alias(n) for i, n in enumerate(names)], "is_high_risk"
        )
        write_csv(wide, path)
    return table


def encode_with_fitted_stats(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Encode rows ingested from ``cutoff`` on with statistics fitted before it.

    Each row set computes its own customer aggregates; values unseen at fit
    time give zeros in all of their feature's indicators.
    """
    tx = read_transactions(spark, data_dir)
    cut = ntz_literal(cutoff)
    stats = E.fit_transactions(*E.prepared_rows(tx.where(F.col("ingested_at") < cut)))
    apply_rows = E.feature_frame(tx.where(~(F.col("ingested_at") < cut)))
    return apply_rows.select("TransactionId", "ingested_at", stats.features_array().alias("features"))


def feature_drift_report(spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How far each model feature has moved since ``cutoff``, to tell when to retrain.

    Rows ingested before the cutoff are compared with those from then on, each
    set with customer aggregates of its own.  ``stability_index`` is null if
    either set is empty, a share of missing values if its own set is.
    """
    tx = read_transactions(spark, data_dir)
    is_new = F.col("ingested_at") >= ntz_literal(cutoff)
    columns = E.NUMERIC_FEATURES + E.CATEGORICAL_FEATURES
    old, new = (stored(E.feature_frame(tx.where(side)).select(*columns), "feature-rows") for side in (~is_new, is_new))
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    n_old, n_new = old.count(), new.count()
    bins = D.log_ratios(D.bin_counts(both, D.tenth_cuts(old), F.col("is_new")), n_old, n_new)
    missing = lambda side, n: F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(side))), F.lit(0)) / F.lit(n or None)
    found = bins.groupBy("feature").agg(
        D.divergence().alias("stability_index"),
        missing("first", n_old).cast("double").alias("old_missing"),
        missing("second", n_new).cast("double").alias("new_missing"),
    )
    return spark.createDataFrame([(c,) for c in columns], "feature string").join(found, "feature", "left")


def feature_information_value(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """How well each model feature alone separates high-risk from other labelled rows.

    The log ratio of every bin is written to ``output_path``.  Fails if a class
    is absent.
    """
    rows, aggs = E.prepared_rows(read_transactions(spark, data_dir))
    labelled = E.join_customers(rows, aggs, read_customer_labels(spark, data_dir), how="inner")
    labelled = stored(labelled.select(*E.NUMERIC_FEATURES, *E.CATEGORICAL_FEATURES, "is_high_risk"), "feature-rows")
    classes = {r[0]: r[1] for r in labelled.groupBy("is_high_risk").count().collect()}
    if not (classes.get(0) and classes.get(1)):
        raise ValueError("information values need labelled rows of both classes")
    counts = D.bin_counts(labelled, D.tenth_cuts(labelled), F.col("is_high_risk") == 1)
    path = output_path or scratch_path(spark, "feature-bins")
    D.log_ratios(counts, classes[0], classes[1]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("feature").agg(D.divergence().alias("information_value"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every delivery, its customer's history from before it arrived: features without future data."""
    return history_before_arrival(read_transactions(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.  The encoding is
# spelled out in long form: one row per (transaction row, encoded feature).

from txrisk.plans.oracle_sql_parts import PARSED_TX_SQL

_NUMS = ", ".join(E.NUMERIC_FEATURES)
_CATS = ", ".join(E.CATEGORICAL_FEATURES)

# Enriched rows (``rid`` numbers the rows, copies included) and the fitted
# statistics of every feature.
ENCODER_FIT_SQL = f"""
t AS (SELECT row_number() OVER () AS rid, * FROM ({PARSED_TX_SQL})),
a AS (SELECT CustomerId, coalesce(sum(Amount), 0) AS total_amount, avg(Amount) AS avg_amount,
             coalesce(stddev_samp(Amount), 0) AS std_amount, count(*) AS transaction_count
      FROM t WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
e AS (SELECT t.rid, t.TransactionId, t.ingested_at, t.CustomerId, t.ProductCategory AS category,
             CAST(t.Amount AS DOUBLE) AS Amount, CAST(t.Value AS DOUBLE) AS Value,
             CAST(hour(event_time) AS DOUBLE) AS hour, CAST(day(event_time) AS DOUBLE) AS day,
             CAST(month(event_time) AS DOUBLE) AS month, CAST(year(event_time) AS DOUBLE) AS year,
             CAST(a.total_amount AS DOUBLE) AS total_amount, CAST(a.avg_amount AS DOUBLE) AS avg_amount,
             CAST(a.std_amount AS DOUBLE) AS std_amount, CAST(a.transaction_count AS DOUBLE) AS transaction_count,
             t.CurrencyCode, t.ProviderId, t.ProductCategory, t.ChannelId,
             CAST(t.PricingStrategy AS VARCHAR) AS PricingStrategy
      FROM t LEFT JOIN a ON t.CustomerId = a.CustomerId),
num AS (SELECT * FROM (SELECT rid, {_NUMS} FROM e) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_NUMS}))),
num_order AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(E.NUMERIC_FEATURES))}) v(feature, pos)),
med AS (SELECT feature, quantile_cont(x, 0.5) AS median, count(*) - count(x) AS null_count FROM num GROUP BY feature),
scl AS (SELECT feature, avg(coalesce(x, median)) AS mean,
               CASE WHEN stddev_pop(coalesce(x, median)) = 0 THEN 1 ELSE stddev_pop(coalesce(x, median)) END AS scale
        FROM num JOIN med USING (feature) WHERE median IS NOT NULL GROUP BY feature),
cat AS (SELECT * FROM (SELECT rid, {_CATS} FROM e) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_CATS}))),
cat_order AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(E.CATEGORICAL_FEATURES))}) v(feature, pos)),
vc AS (SELECT feature, v, count(*) AS n,
              CASE WHEN feature = 'PricingStrategy' THEN lpad(v, 20, '0') ELSE v END AS sort_key
       FROM cat WHERE v IS NOT NULL GROUP BY feature, v),
mode AS (SELECT feature, v AS mode, n AS frequency FROM (
           SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, sort_key) AS r FROM vc) WHERE r = 1),
vocab AS (SELECT feature, v AS value, CAST(row_number() OVER (PARTITION BY feature ORDER BY sort_key) - 1 AS INTEGER) AS position,
                 'cat__' || feature || '_' || v AS name FROM vc),
names AS (
  SELECT CAST(row_number() OVER (ORDER BY grp, p1, p2) - 1 AS INTEGER) AS position, name FROM (
    SELECT 0 AS grp, pos AS p1, 0 AS p2, 'num__' || feature AS name FROM num_order JOIN med USING (feature)
      WHERE median IS NOT NULL
    UNION ALL
    SELECT 1, pos, position, name FROM vocab JOIN cat_order USING (feature))),
enc AS (
  SELECT rid, 'num__' || feature AS name, (coalesce(x, median) - mean) / scale AS val
  FROM num JOIN med USING (feature) JOIN scl USING (feature)
  UNION ALL
  SELECT rid, 'cat__' || feature || '_' || coalesce(v, mode) AS name, 1.0 AS val
  FROM cat JOIN mode USING (feature))
"""

FIT_MEDIAN_IMPUTER_SQL = f"WITH {ENCODER_FIT_SQL} SELECT feature, median, null_count FROM med"

FIT_SCALER_SQL = f"WITH {ENCODER_FIT_SQL} SELECT feature, mean, scale FROM scl"

FIT_MODE_IMPUTER_SQL = f"""
WITH {ENCODER_FIT_SQL}
SELECT c.feature, m.mode, coalesce(m.frequency, 0) AS frequency,
       (SELECT count(*) FROM cat WHERE cat.feature = c.feature AND v IS NULL) AS null_count
FROM cat_order c LEFT JOIN mode m USING (feature)
"""

CATEGORY_VOCABULARY_SQL = f"WITH {ENCODER_FIT_SQL} SELECT feature, value, position, name FROM vocab"

FEATURE_NAMES_SQL = f"WITH {ENCODER_FIT_SQL} SELECT position, name FROM names"

ENCODE_FEATURES_SQL = f"""
WITH {ENCODER_FIT_SQL},
grid AS (SELECT e.rid, n.position, n.name FROM e, names n)
SELECT e.TransactionId, e.ingested_at, e.CustomerId, f.features
FROM e JOIN (
  SELECT g.rid, list(coalesce(enc.val, 0.0) ORDER BY g.position) AS features
  FROM grid g LEFT JOIN enc ON enc.rid = g.rid AND enc.name = g.name GROUP BY g.rid) f USING (rid)
"""

POINT_IN_TIME_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (TransactionId, ingested_at) * FROM ({PARSED_TX_SQL}))
SELECT TransactionId, ingested_at, CustomerId,
       count(*) OVER past AS past_count, coalesce(sum(Amount) OVER past, 0) AS past_total, avg(Amount) OVER past AS past_avg,
       coalesce(stddev_samp(Amount) OVER past, 0) AS past_std,
       CAST(coalesce(sum(CAST(FraudResult = 1 AS INT)) OVER past, 0) AS BIGINT) AS past_fraud,
       count(*) OVER recent AS count_30d, coalesce(sum(Amount) OVER recent, 0) AS total_30d,
       CAST(floor(date_diff('microsecond', max(ingested_at) OVER past, ingested_at) / 1000000) AS BIGINT) AS seconds_since_last
FROM d WHERE CustomerId IS NOT NULL
WINDOW past AS (PARTITION BY CustomerId ORDER BY ingested_at
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       recent AS (PARTITION BY CustomerId ORDER BY ingested_at
                  RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
UNION ALL
SELECT TransactionId, ingested_at, CustomerId, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM d WHERE CustomerId IS NULL
"""


def _features_sql(name: str, condition: str) -> str:
    """Unencoded features of the transactions that meet a condition, with customer aggregates of their own."""
    return f"""
{name}_t AS (SELECT * FROM ({PARSED_TX_SQL}) WHERE {condition}),
{name}_a AS (SELECT CustomerId, coalesce(sum(Amount), 0) AS total_amount, avg(Amount) AS avg_amount,
                    coalesce(stddev_samp(Amount), 0) AS std_amount, count(*) AS transaction_count
             FROM {name}_t WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
{name} AS (SELECT t.CustomerId, Amount, Value, CAST(hour(event_time) AS DOUBLE) AS hour, CAST(day(event_time) AS DOUBLE) AS day,
                  CAST(month(event_time) AS DOUBLE) AS month, CAST(year(event_time) AS DOUBLE) AS year,
                  CAST(total_amount AS DOUBLE) AS total_amount, avg_amount, std_amount,
                  CAST(transaction_count AS DOUBLE) AS transaction_count, CurrencyCode, ProviderId, ProductCategory, ChannelId,
                  CAST(PricingStrategy AS VARCHAR) AS PricingStrategy
           FROM {name}_t t LEFT JOIN {name}_a a ON t.CustomerId = a.CustomerId)"""


def _divergence_sql(reference: str) -> str:
    """Shares p and q of every feature's bins in ``sides``, whose column ``side`` tells the sets apart."""
    return f"""
num AS (SELECT * FROM (SELECT side, {_NUMS} FROM sides) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_NUMS}))),
ranked AS (SELECT feature, x, count(*) OVER (PARTITION BY feature ORDER BY x) AS c, count(*) OVER (PARTITION BY feature) AS n
           FROM num WHERE x IS NOT NULL AND {reference}),
cuts AS (SELECT feature, k, min(x) AS cut FROM ranked, range(1, 10) AS r(k) WHERE 10 * c >= k * n GROUP BY ALL),
counts AS (
  SELECT feature, bin, count(*) FILTER (WHERE NOT side) AS f, count(*) FILTER (WHERE side) AS s FROM (
    SELECT side, feature, CASE WHEN x IS NOT NULL THEN CAST((SELECT count(*) FROM cuts WHERE cuts.feature = num.feature AND cut < x) AS VARCHAR) END AS bin
    FROM num
    UNION ALL
    SELECT * FROM (SELECT side, {_CATS} FROM sides) UNPIVOT INCLUDE NULLS (bin FOR feature IN ({_CATS}))) GROUP BY ALL),
shares AS (SELECT *, greatest(f / sum(f) OVER w, 0.0001) AS p, greatest(s / sum(s) OVER w, 0.0001) AS q,
                  f / sum(f) OVER w AS first_share, s / sum(s) OVER w AS second_share
           FROM counts WINDOW w AS (PARTITION BY feature))"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH {_features_sql("old_rows", "ingested_at < TIMESTAMP '2026-01-01'")},{_features_sql("new_rows", "ingested_at >= TIMESTAMP '2026-01-01'")},
sides AS (SELECT false AS side, * FROM old_rows UNION ALL SELECT true AS side, * FROM new_rows),{_divergence_sql("NOT side")}
SELECT feature, sum((q - p) * ln(q / p)) AS stability_index, coalesce(sum(first_share) FILTER (WHERE bin IS NULL), 0) AS old_missing,
       coalesce(sum(second_share) FILTER (WHERE bin IS NULL), 0) AS new_missing
FROM shares GROUP BY feature
"""

FEATURE_INFORMATION_VALUE_SQL = f"""
WITH {_features_sql("every_row", "true")},
sides AS (SELECT l.is_high_risk = 1 AS side, e.* FROM every_row e JOIN customer_labels l USING (CustomerId)),{_divergence_sql("true")}
SELECT feature, sum((q - p) * ln(q / p)) AS information_value FROM shares GROUP BY feature
"""
