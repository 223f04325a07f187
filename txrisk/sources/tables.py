"""Parquet tables of the risk platform, read with declared schemas.

Every reader takes the folder that holds ``<name>.parquet`` and returns a lazy
``DataFrame``; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column names follow the source system of the payment platform.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("TransactionId", StringType()),
        StructField("BatchId", StringType()),
        StructField("AccountId", StringType()),
        StructField("SubscriptionId", StringType()),
        StructField("CustomerId", StringType()),
        StructField("CurrencyCode", StringType()),
        StructField("CountryCode", LongType()),
        StructField("ProviderId", StringType()),
        StructField("ProductId", StringType()),
        StructField("ProductCategory", StringType()),
        StructField("ChannelId", StringType()),
        StructField("Amount", DoubleType()),
        StructField("Value", DoubleType()),
        StructField("TransactionStartTime", StringType()),
        StructField("PricingStrategy", LongType()),
        StructField("FraudResult", IntegerType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

CUSTOMER_LABEL_SCHEMA = StructType(
    [StructField("CustomerId", StringType()), StructField("is_high_risk", LongType())]
)
SCORING_REQUEST_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)
MODEL_VERSION_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", StringType()),
        StructField("model_uri", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("stage", StringType()),
    ]
)
MODEL_TERM_SCHEMA = StructType(
    [
        StructField("model_uri", StringType()),
        StructField("term", StringType()),
        StructField("weight", DoubleType()),
    ]
)
SEGMENT_CENTRE_SCHEMA = StructType(
    [
        StructField("cluster", LongType()),
        StructField("Recency", DoubleType()),
        StructField("Frequency", DoubleType()),
        StructField("Monetary", DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, by default with the schema it is stored in."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions", TRANSACTION_SCHEMA)


def read_customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_labels", CUSTOMER_LABEL_SCHEMA)


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests", SCORING_REQUEST_SCHEMA)


def read_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions", MODEL_VERSION_SCHEMA)


def read_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_terms", MODEL_TERM_SCHEMA)


def read_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_centres", SEGMENT_CENTRE_SCHEMA)
