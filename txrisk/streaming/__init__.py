"""Structured Streaming versions of the ingest, scoring and monitoring jobs.

Every job reads its table as a file stream, keeps its progress in a
checkpoint under the session's shared work folder (or a given path), and
writes through sinks that tolerate a replayed micro-batch, so stopping and
restarting never loses or doubles a row.
"""
