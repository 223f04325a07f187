"""Sinks that make micro-batch replays and crashes harmless.

A keyed table is a folder of batches.  ``append_updates`` writes one batch's
own rows, reduced to the latest row per key, to ``<path>/batch=<id>``; a
replayed batch rewrites the same folder from the same input.  A batch counts
once its ``_SUCCESS`` marker exists.  ``read_current`` merges the batches: the
latest version of each key wins, whatever the order of arrival.

Reading costs more as batches pile up.  ``compact`` merges all of them so far
into ``<path>/base=<id>``, and readers start from the newest base.  Folders up
to that id are then unused; storage may expire them once no reader that
started earlier is left.  They are never deleted here.

``write_batch`` stores a batch's rows under their batch id, overwriting on
replay.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _committed(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Folders ``<kind>=<id>`` at ``path`` that were written completely."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        name, _, number = status.getPath().getName().partition("=")
        if name == kind and number.isdigit() and fs.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
            found[int(number)] = status.getPath().toString()
    return found


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key (combines map-side)."""
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.col(order))
    return df.groupBy(*keys).agg(best.alias("__row")).select(*keys, "__row.*")


def append_updates(updates: DataFrame, path: str, keys: Sequence[str], order: str, batch_id: int) -> None:
    """Add one batch of new or changed rows to the table at ``path``."""
    latest_by_key(updates, keys, order).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def next_batch_id(spark: SparkSession, path: str) -> int:
    """One more than the newest committed batch at ``path`` (0 for a new table)."""
    return max([*_committed(spark, path, "batch"), *_committed(spark, path, "base")], default=-1) + 1


def read_current(spark: SparkSession, path: str, keys: Sequence[str], order: str) -> DataFrame | None:
    """The latest version of every row in the table, or None for a new table."""
    bases = _committed(spark, path, "base")
    last = max(bases, default=-1)
    folders = [folder for n, folder in sorted(_committed(spark, path, "batch").items()) if n > last]
    folders += [bases[last]] if bases else []
    if not folders:
        return None
    return latest_by_key(spark.read.parquet(*folders), keys, order)


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: str) -> int | None:
    """Merge all committed batches into a new base; its id, or None if there is nothing new."""
    last = max(_committed(spark, path, "batch"), default=-1)
    if last <= max(_committed(spark, path, "base"), default=-1):
        return None
    read_current(spark, path, keys, order).write.mode("overwrite").parquet(f"{path}/base={last}")
    return last


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
