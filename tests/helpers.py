"""Builders of small transaction tables for tests."""

from __future__ import annotations

import datetime as dt

from txrisk.sources.tables import TRANSACTION_SCHEMA


def tx_rows(spark, rows):
    """Transactions from dicts; missing columns get plain defaults."""
    defaults = {
        "TransactionId": None,
        "BatchId": "B",
        "AccountId": "A",
        "SubscriptionId": "S",
        "CustomerId": None,
        "CurrencyCode": "UGX",
        "CountryCode": 256,
        "ProviderId": "PRV-1",
        "ProductId": "PRD-01",
        "ProductCategory": "airtime",
        "ChannelId": "CH-1",
        "Amount": None,
        "Value": None,
        "TransactionStartTime": None,
        "PricingStrategy": 2,
        "FraudResult": 0,
        "ingested_at": dt.datetime(2026, 2, 1),
    }
    data = []
    for i, r in enumerate(rows):
        row = dict(defaults)
        row["TransactionId"] = f"T{i}"
        row.update(r)
        data.append(tuple(row[f.name] for f in TRANSACTION_SCHEMA.fields))
    return spark.createDataFrame(data, TRANSACTION_SCHEMA)
