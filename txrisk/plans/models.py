"""Jobs that use registered logistic models: resolve, score and evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators import metrics as M
from txrisk.operators import registry as R
from txrisk.operators import sampling as S
from txrisk.plans.features import fitted_encoder, labelled_feature_rows
from txrisk.plans.sampling import ROW_KEYS, split_rows
from txrisk.session import scratch_path, stored
from txrisk.sources import read_model_terms, read_model_versions


def resolve_serving_model(spark: SparkSession, data_dir: str, model_uri: str | None = None) -> DataFrame:
    """The registry row to serve: an explicit URI, else the latest per name."""
    return R.resolve(read_model_versions(spark, data_dir), model_uri)


def _model(spark: SparkSession, data_dir: str, model_uri: str | None):
    versions = read_model_versions(spark, data_dir)
    uri = model_uri or R.default_model_uri(versions)
    R.resolve(versions, uri)
    return uri, R.model_weights(read_model_terms(spark, data_dir), uri)


def score_transactions_with_model(
    spark: SparkSession, data_dir: str, model_uri: str | None = None
) -> DataFrame:
    """Risk probability and class of every transaction row under a stored model."""
    uri, weights = _model(spark, data_dir, model_uri)
    frame, stats = fitted_encoder(spark, data_dir)
    p = R.logistic(R.linear_score(weights, stats.named_expressions()))
    return frame.select(
        "TransactionId",
        "ingested_at",
        "CustomerId",
        p.alias("risk_probability"),
    ).select(
        "*",
        (F.col("risk_probability") >= 0.5).cast("int").alias("predicted_class"),
        F.lit(uri).alias("model_uri"),
    )


def transaction_score_daily(spark: SparkSession, data_dir: str, model_uri: str | None = None) -> DataFrame:
    """Daily score monitoring of transactions under the serving model.

    Per event day (rows without a parsed event time are left out): rows,
    mean risk probability and rows predicted high risk.  A drifting mean or
    share signals that newer transactions no longer look like the ones the
    model was fitted on.
    """
    uri, weights = _model(spark, data_dir, model_uri)
    frame, stats = fitted_encoder(spark, data_dir)
    p = R.logistic(R.linear_score(weights, stats.named_expressions()))
    return (
        frame.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(p).alias("mean_probability"),
            F.count_if(p >= 0.5).alias("high_risk"),
        )
        .withColumn("model_uri", F.lit(uri))
    )


def customer_risk_scores(
    spark: SparkSession, data_dir: str, model_uri: str | None = None, output_path: str | None = None
) -> DataFrame:
    """One current risk score per customer, from the latest version of each transaction.

    The mean of the customer's transaction probabilities, with the newest one
    beside it.  The table is written to ``output_path``.
    """
    scores = score_transactions_with_model(spark, data_dir, model_uri)
    latest = scores.groupBy("TransactionId").agg(
        F.max_by(F.struct("CustomerId", "ingested_at", "risk_probability", "model_uri"), "ingested_at").alias("row")
    )
    newest = F.max_by("row.risk_probability", F.struct("row.ingested_at", "TransactionId"))
    table = (
        latest.where("row.CustomerId is not null")
        .groupBy("row.CustomerId", "row.model_uri")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.avg("row.risk_probability").alias("risk_probability"),
            newest.alias("latest_probability"),
        )
        .withColumn("predicted_class", (F.col("risk_probability") >= 0.5).cast("int"))
        .select("CustomerId", "transactions", "risk_probability", "latest_probability", "predicted_class", "model_uri")
    )
    path = output_path or scratch_path(spark, "customer-scores")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def risk_score_calibration(spark: SparkSession, data_dir: str, model_uri: str | None = None) -> DataFrame:
    """Observed high-risk share of labelled rows per tenth of predicted probability.

    ``captured_high_risk`` is the share of all high-risk rows in the band or
    a higher one, ``captured_other`` that of all other rows: what a threshold
    at the band's lower end would catch.
    """
    _, weights = _model(spark, data_dir, model_uri)
    rows, stats = labelled_feature_rows(spark, data_dir)
    scored = rows.select("is_high_risk", R.logistic(R.linear_score(weights, stats.named_expressions())).alias("p"))
    bands = scored.groupBy(F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_high_risk") == 1).alias("high_risk"), F.avg("p").alias("mean_probability")
    )
    # At most ten rows from here on.
    down, whole = Window.orderBy(F.desc("band")), Window.partitionBy()
    captured = lambda n: F.try_divide(F.sum(n).over(down), F.sum(n).over(whole))
    return bands.select(
        "band",
        "rows",
        "high_risk",
        "mean_probability",
        (F.col("high_risk") / F.col("rows")).alias("observed_share"),
        captured(F.col("high_risk")).alias("captured_high_risk"),
        captured(F.col("rows") - F.col("high_risk")).alias("captured_other"),
    )


def evaluate_stored_model(spark: SparkSession, data_dir: str, model_uri: str | None = None) -> DataFrame:
    """Confusion counts and metrics of a stored model on labelled rows."""
    _, weights = _model(spark, data_dir, model_uri)
    rows, stats = labelled_feature_rows(spark, data_dir)
    predicted = (R.linear_score(weights, stats.named_expressions()) > 0).cast("int")
    counts = rows.agg(*M.confusion_aggs(F.col("is_high_risk"), predicted))
    return counts.select("tp", "fp", "tn", "fn", *M.metric_columns())


def customer_level_model_evaluation(
    spark: SparkSession, data_dir: str, model_uri: str | None = None, seed: int = 42
) -> DataFrame:
    """A stored model's metrics on a test set of whole customers and on one of single rows.

    ``seen_rows`` are test rows whose customer has training rows as well: the
    better the metrics of the row-level split are than the other's, the more
    they owe to customers the model already knew.
    """
    _, weights = _model(spark, data_dir, model_uri)
    rows, stats = labelled_feature_rows(spark, data_dir)
    predicted = (R.linear_score(weights, stats.named_expressions()) > 0).cast("int")
    scored = stored(rows.select(*ROW_KEYS, "CustomerId", "is_high_risk", predicted.alias("predicted")), "scored-rows")
    customers = stored(scored.select("CustomerId", "is_high_risk").distinct(), "scored-customers")
    by_row = split_rows(scored, ROW_KEYS, seed, order=S.digest_key)
    by_customer = split_rows(customers, ["CustomerId"], seed, order=S.digest_key).select("CustomerId", F.col("split").alias("side"))

    # From here on a customer is one row: its confusion counts in the test set, and its training rows.
    tested = F.when(F.col("split") == "test", F.col("predicted"))
    counts = [*M.confusion_aggs(F.col("is_high_risk"), tested), F.count_if(F.col("split") == "train").alias("training")]
    whole = scored.withColumn("split", F.lit("test")).groupBy("CustomerId").agg(*counts)
    splits = {
        "customer": whole.join(by_customer.where("side = 'test'"), "CustomerId").drop("side"),
        "row": by_row.groupBy("CustomerId").agg(*counts),
    }
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    tables = [table.withColumns({"split_by": F.lit(name), "n": n}) for name, table in splits.items()]
    totals = tables[0].unionByName(tables[1]).groupBy("split_by").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 0).alias("customers"),
        F.coalesce(F.sum(F.when(F.col("training") > 0, F.col("n"))), F.lit(0)).alias("seen_rows"),
        *[F.sum(c).alias(c) for c in ("tp", "fp", "tn", "fn")],
    )
    return totals.select("split_by", "rows", "customers", "seen_rows", "tp", "fp", "tn", "fn", *M.metric_columns())


def metrics_by_category(spark: SparkSession, data_dir: str, model_uri: str | None = None) -> DataFrame:
    """Metrics of a stored model per ProductCategory (null is its own group)."""
    _, weights = _model(spark, data_dir, model_uri)
    rows, stats = labelled_feature_rows(spark, data_dir)
    predicted = (R.linear_score(weights, stats.named_expressions()) > 0).cast("int")
    counts = rows.groupBy("ProductCategory").agg(
        F.count(F.lit(1)).alias("rows"), *M.confusion_aggs(F.col("is_high_risk"), predicted)
    )
    return counts.select("ProductCategory", "rows", "tp", "fp", "tn", "fn", *M.metric_columns())


def compare_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered version evaluated on labelled rows, ranked by F1.

    All versions are scored in the same pass over the rows: one set of
    confusion counts per version, aggregated together.
    """
    versions = read_model_versions(spark, data_dir).dropDuplicates(["model_uri"])
    registry = versions.select("model_uri", "model_name", "version").collect()
    terms = read_model_terms(spark, data_dir)
    rows, stats = labelled_feature_rows(spark, data_dir)
    named = stats.named_expressions()
    # All registered models' weights in one small query (a few hundred rows).
    by_model: dict = {}
    for r in terms.select("model_uri", "term", "weight").distinct().collect():
        by_model.setdefault(r["model_uri"], {})[r["term"]] = float(r["weight"])
    aggs = []
    for i, v in enumerate(registry):
        weights = by_model.get(v["model_uri"], {})
        predicted = (R.linear_score(weights, named) > 0).cast("int")
        aggs += M.confusion_aggs(F.col("is_high_risk"), predicted, prefix=f"m{i}_")
    counts = rows.agg(*aggs).first()
    out = [
        (v["model_uri"], v["model_name"], v["version"], *[counts[f"m{i}_{n}"] for n in ("tp", "fp", "tn", "fn")])
        for i, v in enumerate(registry)
    ]
    table = spark.createDataFrame(
        out, "model_uri string, model_name string, version string, tp bigint, fp bigint, tn bigint, fn bigint"
    )
    ranked = table.select("model_uri", "model_name", "version", "tp", "fp", "tn", "fn", *M.metric_columns())
    # The registry is a handful of rows, so an unpartitioned window is tiny.
    order = Window.orderBy(
        F.col("f1").desc(), F.col("version").cast("long").desc(), F.col("model_uri").asc()
    )
    return ranked.withColumn("rank", F.row_number().over(order))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

from txrisk.plans.features import ENCODER_FIT_SQL

_DEFAULT_URI_SQL = (
    "(SELECT model_uri FROM model_versions WHERE model_name = 'risk_classifier' "
    "ORDER BY CAST(version AS BIGINT) DESC LIMIT 1)"
)

# Linear score of every row under every registered model.
_SCORES_SQL = f"""
{ENCODER_FIT_SQL},
w AS (SELECT DISTINCT model_uri, term, weight FROM model_terms),
w0 AS (SELECT v.model_uri, coalesce(max(w.weight) FILTER (WHERE w.term = '(intercept)'), 0) AS b
       FROM (SELECT DISTINCT model_uri FROM model_versions) v LEFT JOIN w USING (model_uri) GROUP BY v.model_uri),
lin AS (SELECT enc.rid, w.model_uri, sum(w.weight * enc.val) AS s FROM enc JOIN w ON w.term = enc.name
        GROUP BY enc.rid, w.model_uri),
scores AS (SELECT e.rid, w0.model_uri, w0.b + coalesce(lin.s, 0) AS score
           FROM e CROSS JOIN w0 LEFT JOIN lin ON lin.rid = e.rid AND lin.model_uri = w0.model_uri)
"""

RESOLVE_SERVING_MODEL_SQL = """
SELECT model_name, arg_max(version, CAST(version AS BIGINT)) AS version,
       arg_max(model_uri, CAST(version AS BIGINT)) AS model_uri
FROM model_versions GROUP BY model_name
"""

SCORE_TRANSACTIONS_WITH_MODEL_SQL = f"""
WITH {_SCORES_SQL}
SELECT e.TransactionId, e.ingested_at, e.CustomerId, 1 / (1 + exp(-score)) AS risk_probability,
       CAST(1 / (1 + exp(-score)) >= 0.5 AS INTEGER) AS predicted_class, s.model_uri
FROM scores s JOIN e USING (rid) WHERE s.model_uri = {_DEFAULT_URI_SQL}
"""

TRANSACTION_SCORE_DAILY_SQL = f"""
WITH {_SCORES_SQL}
SELECT CAST(t.event_time AS DATE) AS day, count(*) AS rows, avg(1 / (1 + exp(-score))) AS mean_probability,
       count(*) FILTER (WHERE 1 / (1 + exp(-score)) >= 0.5) AS high_risk, s.model_uri
FROM scores s JOIN t USING (rid)
WHERE s.model_uri = {_DEFAULT_URI_SQL} AND t.event_time IS NOT NULL
GROUP BY 1, s.model_uri
"""

CUSTOMER_RISK_SCORES_SQL = f"""
WITH {_SCORES_SQL},
p AS (SELECT e.TransactionId, e.ingested_at, e.CustomerId, 1 / (1 + exp(-score)) AS p, s.model_uri
      FROM scores s JOIN e USING (rid) WHERE s.model_uri = {_DEFAULT_URI_SQL}
      QUALIFY row_number() OVER (PARTITION BY e.TransactionId ORDER BY e.ingested_at DESC) = 1)
SELECT CustomerId, count(*) AS transactions, avg(p) AS risk_probability,
       arg_max(p, (ingested_at, TransactionId)) AS latest_probability, CAST(avg(p) >= 0.5 AS INTEGER) AS predicted_class,
       model_uri
FROM p WHERE CustomerId IS NOT NULL GROUP BY CustomerId, model_uri
"""

RISK_SCORE_CALIBRATION_SQL = f"""
WITH {_SCORES_SQL},
p AS (SELECT 1 / (1 + exp(-score)) AS p, l.is_high_risk AS y FROM scores s JOIN e USING (rid)
      JOIN customer_labels l ON e.CustomerId = l.CustomerId WHERE s.model_uri = {_DEFAULT_URI_SQL}),
b AS (SELECT CAST(least(floor(10 * p), 9) AS INTEGER) AS band, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS high_risk,
             avg(p) AS mean_probability FROM p GROUP BY 1)
SELECT band, rows, high_risk, mean_probability, high_risk / rows AS observed_share,
       sum(high_risk) OVER (ORDER BY band DESC) / nullif(sum(high_risk) OVER (), 0) AS captured_high_risk,
       sum(rows - high_risk) OVER (ORDER BY band DESC) / nullif(sum(rows - high_risk) OVER (), 0) AS captured_other
FROM b
"""

_LABELLED_SQL = f"""
{_SCORES_SQL},
lab AS (SELECT e.rid, e.category, l.is_high_risk AS y, s.model_uri, CAST(s.score > 0 AS INTEGER) AS p
        FROM e JOIN customer_labels l ON e.CustomerId = l.CustomerId JOIN scores s USING (rid))
"""

_METRICS = """
count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn
"""

_DERIVED = """
CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0 END AS accuracy,
CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_auc
"""

EVALUATE_STORED_MODEL_SQL = f"""
WITH {_LABELLED_SQL},
c AS (SELECT {_METRICS} FROM lab WHERE model_uri = {_DEFAULT_URI_SQL})
SELECT tp, fp, tn, fn, {_DERIVED} FROM c
"""

METRICS_BY_CATEGORY_SQL = f"""
WITH {_LABELLED_SQL},
c AS (SELECT category AS ProductCategory, count(*) AS rows, {_METRICS}
      FROM lab WHERE model_uri = {_DEFAULT_URI_SQL} GROUP BY category)
SELECT ProductCategory, rows, tp, fp, tn, fn, {_DERIVED} FROM c
"""

COMPARE_REGISTERED_MODELS_SQL = f"""
WITH {_LABELLED_SQL},
c AS (SELECT v.model_uri, v.model_name, v.version,
             count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn
      FROM (SELECT DISTINCT model_uri, model_name, version FROM model_versions) v
      LEFT JOIN lab USING (model_uri) GROUP BY ALL),
d AS (SELECT model_uri, model_name, version, tp, fp, tn, fn, {_DERIVED} FROM c)
SELECT *, CAST(row_number() OVER (ORDER BY f1 DESC, CAST(version AS BIGINT) DESC, model_uri) AS INTEGER) AS rank
FROM d
"""


def _test_rows_sql(table: str, order: str) -> str:
    """A fifth of a table's rows, each class with its quota, in the given order."""
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY y ORDER BY {order}) AS place FROM {table}) JOIN (
  SELECT y, share // n + CAST(row_number() OVER (ORDER BY share % n DESC, y) <= tests - sum(share // n) OVER () AS BIGINT) AS quota
  FROM (SELECT y, n, tests, tests * own AS share FROM (
    SELECT y, count(*) AS own, CAST(sum(count(*)) OVER () AS BIGINT) AS n, (CAST(sum(count(*)) OVER () AS BIGINT) + 4) // 5 AS tests
    FROM {table} GROUP BY y))) USING (y)
WHERE place <= quota"""


CUSTOMER_LEVEL_MODEL_EVALUATION_SQL = f"""
WITH {_LABELLED_SQL},
known AS (SELECT e.rid, e.CustomerId, e.TransactionId, e.ingested_at, lab.y, lab.p FROM lab JOIN e USING (rid)
          WHERE lab.model_uri = {_DEFAULT_URI_SQL}),
customers AS (SELECT DISTINCT CustomerId, y FROM known),
test_customers AS ({_test_rows_sql("customers", "md5('42:' || CustomerId)")}),
test_rows AS ({_test_rows_sql("known", "md5('42:' || TransactionId), ingested_at")}),
tested AS (
  SELECT 'customer' AS split_by, k.CustomerId, k.y, k.p, 0 AS seen FROM known k JOIN test_customers USING (CustomerId)
  UNION ALL
  SELECT 'row', t.CustomerId, t.y, t.p, CAST(t.CustomerId IN (SELECT CustomerId FROM known WHERE rid NOT IN (SELECT rid FROM test_rows)) AS INTEGER)
  FROM test_rows t),
m AS (SELECT split_by, count(*) AS rows, count(DISTINCT CustomerId) AS customers, CAST(sum(seen) AS BIGINT) AS seen_rows, {_METRICS}
      FROM tested GROUP BY split_by)
SELECT *, {_DERIVED} FROM m
"""
