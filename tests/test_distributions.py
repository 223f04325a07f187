"""Histograms, densities, splits, folds and k-means jobs against plain calculations."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from txrisk.plans import profiling as Pr
from txrisk.sources import TRANSACTION_SCHEMA, read_transactions
from txrisk.streaming.sources import table_stream

NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]


def columns(data_dir):
    table = pd.read_parquet(os.path.join(data_dir, "transactions.parquet"))
    return {c: table[c].astype(float).dropna().to_numpy() for c in NUMERIC}


def bin_edges(x):
    """Edges by the smaller of the Sturges and the (bounded) Freedman-Diaconis widths."""
    lo, hi, n = x.min(), x.max(), len(x)
    if lo == hi:
        return np.array([lo - 0.5, hi + 0.5])
    sturges = (hi - lo) / (math.log2(n) + 1)
    iqr = np.subtract(*np.quantile(x, [0.75, 0.25]))
    width = min(sturges, max(2 * iqr * n ** (-1 / 3), (hi - lo) / (2 * math.sqrt(n))))
    return np.linspace(lo, hi, math.ceil((hi - lo) / width) + 1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_histograms_and_densities(spark, request, which):
    data_dir = request.getfixturevalue(which)
    bins = Pr.auto_histogram(spark, data_dir).toPandas()
    curves = Pr.density_curve(spark, data_dir).toPandas()
    for name, x in columns(data_dir).items():
        edges = bin_edges(x)
        own = bins[bins.column_name == name].sort_values("bin")
        assert np.allclose(own["lower"], edges[:-1]) and np.allclose(own["upper"], edges[1:])
        assert own["count"].sum() == len(x)
        # A value on an edge may be rounded to either side.
        near = sum(np.isclose(x, e, rtol=1e-12).sum() for e in edges[1:-1])
        assert np.abs(own["count"].to_numpy() - np.histogram(x, edges)[0]).sum() <= 2 * near
        curve = curves[curves.column_name == name].sort_values("point")
        if x.min() == x.max():
            assert curve.empty
            continue
        grid, h = np.linspace(x.min(), x.max(), 200), x.std(ddof=1) * len(x) ** -0.2
        density = np.exp(-(((grid[:, None] - x) / h) ** 2) / 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert np.allclose(curve["x"], grid) and np.allclose(curve["density"], density)
        assert np.allclose(curve["scaled"], density * len(x) * (edges[1] - edges[0]))


def quotas(sizes):
    n, tests = sum(sizes.values()), math.ceil(sum(sizes.values()) / 5)
    out = {c: tests * k // n for c, k in sizes.items()}
    for c in sorted(sizes, key=lambda c: (-(tests * sizes[c] % n), c))[: tests - sum(out.values())]:
        out[c] += 1
    return out


def test_many_small_files_stream_in_few_batches(spark, small_dir, tmp_path):
    rows = read_transactions(spark, small_dir)
    rows.repartition(40).write.parquet(f"{tmp_path}/landing")
    stream = table_stream(spark, "", "transactions", TRANSACTION_SCHEMA, source_path=f"{tmp_path}/landing")
    seen = []
    query = stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).option("checkpointLocation", f"{tmp_path}/state")
    query.trigger(availableNow=True).start().awaitTermination(120)
    assert seen == [rows.count()]
