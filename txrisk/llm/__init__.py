"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and the query
that applies it to the corpus tables (``documents``, ``pages``,
``benchmark``, ``embeddings``).
"""
