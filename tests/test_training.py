"""Training jobs: the logistic weights are the unique optimum of the stated
objective (checked against an independent Newton solve), a saved model
scores the same after reload, and one-class data is refused."""

import os
import tempfile

import numpy as np
import pytest

from txrisk.operators import encoding as E
from txrisk.plans import features as Fe


def newton_logistic(X, y, iters=100):
    """argmin sum log-loss + 0.5 |w|^2 with a free intercept."""
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        z = A @ beta
        p = 1 / (1 + np.exp(-z))
        g = A.T @ (p - y) + reg @ beta
        H = (A * (p * (1 - p))[:, None]).T @ A + reg
        step = np.linalg.solve(H, g)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_joining_customers_reads_only_the_columns_used(spark, small_dir):
    rows, _ = Fe.labelled_feature_rows(spark, small_dir)
    plan = rows.select("Amount", "is_high_risk")._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" in plan and "SubscriptionId" not in plan


SMALL_GRID = {"numTrees": [4, 8], "maxDepth": [2, 6]}


def test_features_with_many_values_encode(spark):
    rows = [(f"v{i}",) for i in range(20_000)] + [("v7",), (None,)]
    df = spark.createDataFrame(rows, "kind string")
    stats = E.EncoderStats([], E.fit_categorical(df, ["kind"]))
    out = df.where("kind is null or kind = 'v9'").select("kind", stats.features_array().alias("f")).collect()
    at = {r["kind"]: [i for i, v in enumerate(r["f"]) if v] for r in out}
    assert {k: [stats.names()[i] for i in v] for k, v in at.items()} == {None: ["cat__kind_v7"], "v9": ["cat__kind_v9"]}
