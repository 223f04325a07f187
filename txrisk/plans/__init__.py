"""End-to-end jobs.

Each public job takes ``(spark, data_dir)`` -- ``data_dir`` is the folder that
holds the ``<table>.parquet`` inputs -- plus keyword parameters, and returns a
``DataFrame``.  Jobs that must write (clean tables, quarantines, models) write
under the session's shared work folder unless an output path is given.
"""
