"""Session-level helpers: where jobs may write intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir`` (or the context's
    checkpoint folder is set).  Only a local-mode session without either
    gets a fresh temporary folder, which becomes the context's checkpoint
    folder so later jobs reuse it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared "
            "folder for checkpoints and intermediate tables"
        )
    path = tempfile.mkdtemp(prefix="txrisk-")
    # spark.checkpoint.dir cannot change in a running session; the context's
    # checkpoint folder can, and later calls find it there.
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under :func:`work_dir` for one job's output."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under :func:`work_dir` and return the table read back.

    Used where several jobs need an intermediate result.  Unlike a cache, it
    needs no release, is never mistaken for newer data under the same input
    path, and does not have to be recomputed when an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class case_sensitive:
    """Resolve column names case-sensitively inside a ``with`` block.

    Encoded feature names such as ``cat__ProductCategory_Airtime`` and
    ``cat__ProductCategory_airtime`` differ only by case; writing them as
    separate CSV columns needs case-sensitive resolution.  The previous
    setting is restored on exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.before = None

    def __enter__(self):
        self.before = self.spark.conf.get("spark.sql.caseSensitive", "false")
        self.spark.conf.set("spark.sql.caseSensitive", "true")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.caseSensitive", self.before)
        return False
