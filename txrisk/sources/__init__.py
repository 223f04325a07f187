"""Readers and writers for the tables the jobs use."""

from txrisk.sources.tables import (
    TRANSACTION_SCHEMA,
    TRANSACTION_COLUMNS,
    read_table,
    read_transactions,
    read_customer_labels,
    read_scoring_requests,
    read_model_versions,
    read_model_terms,
    read_segment_centres,
)

__all__ = [
    "TRANSACTION_SCHEMA",
    "TRANSACTION_COLUMNS",
    "read_table",
    "read_transactions",
    "read_customer_labels",
    "read_scoring_requests",
    "read_model_versions",
    "read_model_terms",
    "read_segment_centres",
]
