"""txrisk: customer risk scoring over payment transactions, on Spark.

The package turns a table of mobile-money / bill-payment transactions into
customer risk labels, training tables, classifier evaluations and scores.

Layout:

* ``functions`` -- column expressions (event-time parsing, NaN handling,
  request-body checks) that stay inside Spark's code generation.
* ``sources``   -- readers and writers for the tables the jobs use.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (customer
  aggregates, RFM, encoding, sampling, metrics, profiling, sketches).
* ``plans``     -- end-to-end jobs that take ``(spark, data_dir)`` and return a
  ``DataFrame``; each composes operators into one lazy plan.
* ``streaming`` -- Structured Streaming versions of the ingest, scoring and
  monitoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
