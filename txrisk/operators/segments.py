"""Customer segmentation on recency, frequency and monetary value (RFM).

Customers are few compared with transactions, but at scale they are still
far too many for one machine, so everything here is a projection or an
aggregate over the per-customer table.  Segment centres are a handful of
rows; they are brought to the Spark driver and compiled into the distance
expressions, so assignment needs no join.
"""

from __future__ import annotations

import datetime as _dt

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators import customers as C
from txrisk.session import stored

RFM = ["Recency", "Frequency", "Monetary"]
Z = [f"{c}_z" for c in RFM]


def rfm_table(tx: DataFrame, cutoff: _dt.datetime | None = None) -> DataFrame:
    """RFM per non-null customer with at least one parsed event time.

    Without ``cutoff`` the snapshot is the latest parsed time plus 24 hours;
    with it, only rows ingested and happened before ``cutoff`` count and the
    snapshot is ``cutoff``.  ``tx`` must carry ``event_time``.
    """
    if cutoff is None:
        summary = stored(C.customer_summary(tx, keep_null_customer=True), "customer-summary")
        latest = summary.agg(F.max("last_time")).first()[0]
        snapshot = None if latest is None else latest + _dt.timedelta(days=1)
        known = summary.where(F.col("CustomerId").isNotNull())
        rfm = C.rfm_from_summary(known, snapshot)
    else:
        rfm = C.rfm_as_of(tx, cutoff).drop("cutoff")
    return rfm.where(F.col("Recency").isNotNull())


def fit_standardizer(rfm: DataFrame, cols: Sequence[str] = RFM) -> dict[str, tuple[float, float]]:
    """Mean and population std (1 if 0) of each column over customers."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x), F.stddev_pop(x)]
    row = rfm.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        mean, std = row[2 * i], row[2 * i + 1]
        out[c] = (0.0 if mean is None else float(mean), 1.0 if not std else float(std))
    return out


def standardize(rfm: DataFrame, stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Add ``Recency_z``, ``Frequency_z``, ``Monetary_z`` (z-scores)."""
    stats = stats or fit_standardizer(rfm)
    return rfm.select(
        "*",
        *[
            ((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(f"{c}_z")
            for c in RFM
        ],
    )


def read_centres(centres: DataFrame) -> list[tuple[int, float, float, float]]:
    """Stored centres as ``(cluster, recency, frequency, monetary)`` tuples."""
    rows = centres.select("cluster", *RFM).distinct().orderBy("cluster").collect()
    return [(int(r["cluster"]), float(r["Recency"]), float(r["Frequency"]), float(r["Monetary"])) for r in rows]


def nearest(centres: Sequence[tuple], cols: Sequence[str] = Z) -> Column:
    """``struct(distance, cluster)`` of the nearest centre; ties to the lower id."""
    options = []
    for cid, *coords in centres:
        sq = sum((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(cols, coords))
        options.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(cid).cast("long").alias("cluster")))
    return F.array_min(F.array(*options))


def assign(z: DataFrame, centres: Sequence[tuple]) -> DataFrame:
    """Add ``cluster`` and ``distance`` of each customer's nearest centre."""
    if not centres:
        raise ValueError("no segment centres given")
    best = nearest(centres)
    return z.withColumn("__best", best).select(
        "*", F.col("__best.cluster").alias("cluster"), F.col("__best.distance").alias("distance")
    ).drop("__best")


def profile(assigned: DataFrame) -> DataFrame:
    """Customers and mean unscaled R, F, M per segment with customers."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Recency").alias("avg_recency"),
        F.avg("Frequency").alias("avg_frequency"),
        F.avg("Monetary").alias("avg_monetary"),
    )


def riskiest(profiled: DataFrame) -> DataFrame:
    """The segment with the lowest mean frequency (ties: lower mean monetary,
    higher mean recency, lower id); no rows when there are no customers."""
    return profiled.orderBy(
        F.col("avg_frequency").asc(),
        F.col("avg_monetary").asc(),
        F.col("avg_recency").desc(),
        F.col("cluster").asc(),
    ).limit(1)


def label(assigned: DataFrame, risky_cluster: int | None) -> DataFrame:
    """1 for customers of the risky segment, else 0."""
    flag = (F.col("cluster") == F.lit(risky_cluster)) if risky_cluster is not None else F.lit(False)
    return assigned.select("CustomerId", F.when(flag, 1).otherwise(0).cast("bigint").alias("is_high_risk"))


def risky_cluster_of(assigned: DataFrame) -> int | None:
    rows = riskiest(profile(assigned)).select("cluster").collect()
    return rows[0]["cluster"] if rows else None


def kmeans_restarts(
    z: DataFrame,
    k: int = 3,
    seeds: Sequence[int] = tuple(range(42, 52)),
    max_iter: int = 300,
    parallelism: int = 4,
):
    """Fit k-means once per seed and keep the run with the lowest cost.

    ``k`` is lowered to the number of customers.  With one customer the
    single centre is that customer (MLlib needs ``k >= 2``).  The input is
    cached once and the runs are submitted concurrently.  Returns
    ``(centres, cost, seed)`` with centres as ``(cluster, r, f, m)`` tuples,
    or ``None`` when there are no customers.
    """
    points = VectorAssembler(inputCols=list(Z), outputCol="features").transform(z).select("features")
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    n = points.count()
    if n == 0:
        points.unpersist()
        return None
    if n == 1:
        v = points.first()["features"]
        points.unpersist()
        return [(0, float(v[0]), float(v[1]), float(v[2]))], 0.0, seeds[0]
    k = min(k, n)

    def run(seed):
        model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||", tol=1e-6).fit(points)
        return model.summary.trainingCost, seed, model

    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(seeds)))) as pool:
            runs = list(pool.map(run, seeds))
    finally:
        points.unpersist()
    cost, seed, model = min(runs, key=lambda r: (r[0], r[1]))
    centres = [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())]
    return centres, float(cost), seed


def cost_by_segment(assigned: DataFrame) -> DataFrame:
    """Customers and summed squared distance per segment, plus an all-rows total."""
    sq = F.col("distance") * F.col("distance")
    return assigned.rollup("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(sq).alias("cost")
    )


