"""Streaming sources and time helpers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.sources.tables import table_path

_EPOCH = "1970-01-01 00:00:00"
BATCH_BYTES = 1 << 30


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files at ``path``, which may be a pattern."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(p) or [])


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    batch_bytes: int = BATCH_BYTES,
    source_path: str | None = None,
) -> DataFrame:
    """Stream the files of one table with its declared schema.

    ``source_path`` names a landing folder of Parquet files to stream instead
    of the table under ``data_dir``.  A table stored as a single file is
    streamed from its folder with a file-name filter.  A micro-batch takes files
    of about ``batch_bytes`` together, one at least, so that a table of many
    small files needs few batches.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = source_path or table_path(data_dir, name)
    if source_path or is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def instant(ntz: Column | str) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``).

    Watermarks need instants.  Going through epoch seconds keeps the result
    independent of the session time zone.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    seconds = (c - F.lit(_EPOCH).cast("timestamp_ntz")).cast("interval second").cast("bigint")
    return F.timestamp_seconds(seconds)


def wall_clock(ts: Column | str) -> Column:
    """An instant back as a UTC wall-clock ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(c).cast("decimal(18,6)"))
