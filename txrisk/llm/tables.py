"""Reading corpus tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import scratch_path
from txrisk.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, name: str, compression: str = "snappy", folders: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and return the table read back.

    The copy is Parquet on storage that every executor reaches, so later jobs
    neither recompute ``df`` nor depend on the executors that computed it.
    Each value of the column ``folders`` gets a folder of its own.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, partitionBy=folders, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
