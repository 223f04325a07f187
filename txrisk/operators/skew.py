"""Joins and expansions that stay balanced when one key holds many rows.

A single customer may hold a large share of all transactions.  A plain
sort-merge join would send all of that customer's rows to one task.  Here the
few heavy keys are found from exact per-key counts (their number is bounded
by ``1 / fraction``, so they can be brought to the driver as literals), the
big side's rows of those keys are spread over ``salts`` buckets by a hash of
the row's content, and the small side's rows of those keys are replicated
once per bucket.  Rows without a key, which match nothing, are spread the
same way.  The bucket is a pure function of the row, so a map task
recomputed after an executor loss sends every row to the same bucket as
before and no row is joined twice or lost.  (Identical copies of one row
share a bucket; de-duplicate deliveries first when copies dominate a key.)
Other keys join unchanged.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.002
_SALT = "__salt"


def heavy_keys(
    counts: DataFrame, key: str, count_col: str, fraction: float = HOT_FRACTION
) -> list:
    """Keys whose count is at least ``fraction`` of the total.

    At most ``1 / fraction`` keys can qualify, so the list is bounded no matter
    how large the table is.
    """
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    if total == 0:
        return []
    threshold = max(1.0, fraction * total)
    rows = (
        counts.where(F.col(key).isNotNull() & (F.col(count_col) >= F.lit(threshold)))
        .select(key)
        .collect()
    )
    return [r[0] for r in rows]


def key_counts(df: DataFrame, key: str, count_col: str = "__rows") -> DataFrame:
    """Rows per key, computed with map-side partial aggregation."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot: Sequence | None = None,
    salts: int | None = None,
    row_key: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` with hot and null keys salted.

    ``small`` must hold at most one row per key (a dimension such as per-
    customer aggregates or labels).  ``hot`` lists the heavy keys; when it is
    ``None`` they are found from exact counts of ``big``.  ``salts`` defaults
    to the session's number of shuffle partitions, so hot keys spread as far
    as all other rows do.  ``row_key`` names columns that tell rows apart: with
    it, only they and the columns used later are read and exchanged.
    """
    if hot is None:
        hot = heavy_keys(key_counts(big, key), key, "__rows")
    salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot: Column = F.col(key).isin(list(hot)) if hot else F.lit(False)
    spread_by = F.xxhash64(*[F.col(c) for c in row_key or big.columns])
    big_salted = big.withColumn(
        _SALT,
        F.when(F.col(key).isNull() | is_hot, F.pmod(spread_by, F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    )
    small_salted = small.withColumn(
        _SALT,
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return big_salted.join(small_salted, on=[key, _SALT], how=how).drop(_SALT)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Turn each row carrying a multiplicity into that many rows.

    Large multiplicities are first cut into chunks and spread over tasks, so a
    row repeated millions of times is not generated by one task.
    """
    parts = df.where(F.col(count_col) > 0).withColumn(
        "__chunk",
        F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / F.lit(chunk)).cast("long"))),
    ).withColumn(
        "__n",
        F.least(F.lit(chunk).cast("long"), F.col(count_col) - F.col("__chunk") * F.lit(chunk)),
    )
    parts = parts.repartition(F.xxhash64(*[F.col(c) for c in parts.columns]))
    return (
        parts.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col("__n").cast("long"))))
        .drop("__chunk", "__n", "__i", count_col)
    )
