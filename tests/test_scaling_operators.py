"""Operators built for scale agree with brute force on small data, also when
forced down their large-data paths (tiny selection limits)."""

import datetime as dt
import math
import os
import random
import statistics
import tempfile

import numpy as np
import pytest
from txrisk.operators.quantiles import column_stats, weighted_stats
from txrisk.operators.skew import expand_counts, salted_join


@pytest.mark.parametrize("limit,accuracy", [(1_000_000, 10_000), (40, 100), (5, 20)])
def test_exact_quantiles_match_numpy(spark, limit, accuracy):
    rng = random.Random(7)
    xs = [float(rng.choice([1, 2, 2, 3, 5, 8, 13, 100])) + rng.randint(0, 40) for _ in range(700)]
    rows = [(x,) for x in xs] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    probs = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = column_stats(df, ["x"], probs, limit=limit, accuracy=accuracy)["x"]
    assert got["n"] == len(xs)
    for p in probs:
        assert got["q"][p] == pytest.approx(float(np.percentile(xs, 100 * p)))


def test_exact_quantiles_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    got = column_stats(df, ["x"], (0.5,))["x"]
    assert got["n"] == 0 and got["q"][0.5] is None


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [("hot", i) for i in range(500)] + [(f"k{i % 20}", i) for i in range(200)] + [(None, -1)],
        "key string, v long",
    )
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(15)], "key string, label string")
    plain = big.join(small, "key", "left")
    salted = salted_join(big, small, "key", how="left", hot=["hot"], salts=7)
    key = lambda r: (str(r["key"]), r["v"], str(r["label"]))
    assert sorted(map(key, plain.collect())) == sorted(map(key, salted.collect()))
    inner = salted_join(big, small, "key", how="inner", salts=5)
    assert inner.count() == big.join(small, "key").count()


def test_expand_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 250)], "k string, n long")
    out = expand_counts(df, "n", chunk=40)
    assert {r["k"]: r["count"] for r in out.groupBy("k").count().collect()} == {"a": 3, "c": 250}


@pytest.mark.parametrize("limit", [5, 1_000_000])
def test_weighted_medians_equal_those_of_repeated_rows(spark, limit):
    rng = random.Random(8)
    rows = [(rng.choice([None, float("nan"), 1.0, rng.gauss(0, 9), float(rng.randrange(9))]), rng.choice([1, 2, 400]), None) for _ in range(600)]
    df = spark.createDataFrame(rows, "x double, n int, nothing double")
    got = weighted_stats(df, ["x", "nothing"], "n", limit=limit)
    values = [x for x, n, _ in rows if x is not None and x == x for _ in range(n)]
    assert got["x"]["n"] == len(values)
    assert got["x"]["q"][0.5] == statistics.median(values)
    assert got["x"]["mean"] == pytest.approx(statistics.fmean(values))
    assert got["x"]["var_pop"] == pytest.approx(statistics.pvariance(values))
    assert got["nothing"] == {"n": 0, "mean": None, "var_pop": None, "q": {0.5: None}}
