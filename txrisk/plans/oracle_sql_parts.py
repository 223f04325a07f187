"""Shared fragments of the reference SQL that state what the jobs return.

The SQL runs in DuckDB over the same Parquet tables, registered as views under
their table names; the test-suite compares each job with its statement.
"""

# Event time per the four accepted text forms, as a DuckDB expression over
# ``TransactionStartTime``; other text and impossible dates give NULL.
EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(TransactionStartTime,
  '\s*\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|\+00:00)| ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\s*')
THEN try_cast(regexp_extract(TransactionStartTime, '\d{4}-\d{2}-\d{2}') || ' ' ||
  coalesce(nullif(regexp_extract(TransactionStartTime, '\d{2}:\d{2}:\d{2}'), ''), '00:00:00') AS TIMESTAMP)
END
""".strip()

# Transactions with NaN amounts as NULL and the parsed event time.
PARSED_TX_SQL = f"""
SELECT * REPLACE ((CASE WHEN isnan(Amount) THEN NULL ELSE Amount END) AS Amount, (CASE WHEN isnan(Value) THEN NULL ELSE Value END) AS Value),
       {EVENT_TIME_SQL} AS event_time
FROM transactions
"""
