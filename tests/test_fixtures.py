"""Hand-worked cases: time parsing, customer aggregates and RFM, segments,
preprocessing, metrics and request scoring."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import tx_rows
from txrisk.functions import event_time
from txrisk.operators import customers as C
from txrisk.operators import encoding as E
from txrisk.operators import segments as S


def test_event_time_forms(spark):
    cases = [
        ("2025-01-02T03:04:05Z", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02 03:04:05", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02T03:04:05+00:00", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-01-02", dt.datetime(2025, 1, 2)),
        ("  2025-01-02 03:04:05 ", dt.datetime(2025, 1, 2, 3, 4, 5)),
        ("2025-13-01", None),
        ("2025-02-30 00:00:00", None),
        ("2025-01-01 24:00:00", None),
        ("31/12/2025 10:00", None),
        ("2025-01-02T03:04:05", None),
        ("N/A", None),
        ("", None),
        ("  ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(event_time("s")).collect()]
    assert got == [want for _, want in cases]


def _fx5(spark):
    rows = [
        dict(CustomerId="A", TransactionStartTime="2025-01-01 23:00:00", Amount=100.0),
        dict(CustomerId="A", TransactionStartTime="2025-01-10 01:00:00", Amount=-40.0),
        dict(CustomerId="A", TransactionStartTime="2025-01-05 12:00:00", Amount=30.0),
        dict(CustomerId="B", TransactionStartTime="2025-01-08 23:00:00", Amount=10.0),
        dict(CustomerId="B", TransactionStartTime="2025-01-02 08:00:00", Amount=None),
        dict(CustomerId="C", TransactionStartTime="2025-01-01 00:00:00", Amount=float("nan")),
        dict(CustomerId=None, TransactionStartTime="bad", Amount=5.0),
    ]
    return C.with_event_time(tx_rows(spark, rows))


def test_rfm_counts_elapsed_days(spark):
    rfm = {r["CustomerId"]: r for r in C.rfm_metrics(_fx5(spark)).collect()}
    assert set(rfm) == {"A", "B", "C"}
    assert (rfm["A"]["Recency"], rfm["A"]["Frequency"], rfm["A"]["Monetary"]) == (1, 3, 90.0)
    assert (rfm["B"]["Recency"], rfm["B"]["Frequency"], rfm["B"]["Monetary"]) == (2, 2, 10.0)
    assert (rfm["C"]["Recency"], rfm["C"]["Frequency"], rfm["C"]["Monetary"]) == (10, 1, 0.0)


def test_customer_aggregates(spark):
    agg = {r["CustomerId"]: r for r in C.customer_aggregates(_fx5(spark)).collect()}
    assert agg["A"]["avg_amount"] == pytest.approx(30.0)
    assert agg["A"]["std_amount"] == pytest.approx(70.0)
    assert agg["B"]["std_amount"] == 0.0 and agg["B"]["avg_amount"] == 10.0
    assert agg["C"]["avg_amount"] is None and agg["C"]["total_amount"] == 0.0
    assert agg["C"]["std_amount"] == 0.0


def test_enrich_keeps_every_row(spark):
    tx = _fx5(spark).drop("event_time")
    out = C.enrich(tx)
    assert out.count() == tx.count()
    nulls = out.where(F.col("CustomerId").isNull()).select("transaction_count").collect()
    assert [r[0] for r in nulls] == [None]


def test_three_clear_segments(spark):
    rows = []
    for g, (n, amount, day) in enumerate([(1, 9000.0, "2025-03-01"), (5, 100.0, "2025-02-01"), (20, 10.0, "2025-01-01")]):
        for c in range(3):
            for _ in range(n):
                rows.append(dict(CustomerId=f"G{g}C{c}", TransactionStartTime=day, Amount=amount))
    tx = C.with_event_time(tx_rows(spark, rows))
    z = S.standardize(S.rfm_table(tx))
    centres, _, _ = S.kmeans_restarts(z)
    assigned = S.assign(z, centres)
    labels = {r[0]: r[1] for r in S.label(assigned, S.risky_cluster_of(assigned)).collect()}
    assert labels == {f"G{g}C{c}": int(g == 0) for g in range(3) for c in range(3)}


def test_single_customer_is_high_risk_and_empty_input_is_empty(spark):
    one = C.with_event_time(
        tx_rows(spark, [dict(CustomerId="C1", TransactionStartTime="2025-01-01", Amount=100.0),
                        dict(CustomerId="C1", TransactionStartTime="2025-01-02", Amount=200.0)])
    )
    z = S.standardize(S.rfm_table(one))
    centres, _, _ = S.kmeans_restarts(z)
    assigned = S.assign(z, centres)
    assert [tuple(r) for r in S.label(assigned, S.risky_cluster_of(assigned)).collect()] == [("C1", 1)]
    empty = one.where(F.lit(False))
    assert S.kmeans_restarts(S.standardize(S.rfm_table(empty))) is None


def test_preprocessing(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, None, "b", 2), (2.0, 5.0, None, "a", 10), (3.0, 5.0, None, "b", 2),
         (10.0, 5.0, None, "a", 10), (None, 5.0, None, None, 2)],
        "x double, constant double, empty double, kind string, code long",
    )
    nums = {s.feature: s for s in E.fit_numeric(df, ["x", "constant", "empty"])}
    assert nums["x"].median == 2.5
    assert nums["empty"].median is None
    assert nums["constant"].scale == 1.0
    cats = {s.feature: s for s in E.fit_categorical(df, ["kind", "code"])}
    assert cats["kind"].mode == "a"
    assert cats["code"].values == [2, 10]
    stats = E.EncoderStats(list(nums.values()), list(cats.values()))
    assert stats.names() == ["num__x", "num__constant", "cat__kind_a", "cat__kind_b", "cat__code_2", "cat__code_10"]
    later = spark.createDataFrame([(1.0, 5.0, None, "z", 3)], df.schema)
    row = later.select(stats.features_array()).first()[0]
    assert row[1] == 0.0 and row[2:] == [0.0, 0.0, 0.0, 0.0]
    filled = spark.createDataFrame([(None, 5.0, None, None, 2)], df.schema).select(stats.features_array()).first()[0]
    assert filled[2:4] == [1.0, 0.0]


def test_rfm_does_not_depend_on_session_time_zone(spark):
    # A snapshot falling into New York's 2025 spring-forward gap.
    rows = [
        dict(CustomerId="A", TransactionStartTime="2025-03-08 02:30:00", Amount=1.0),
        dict(CustomerId="B", TransactionStartTime="2025-03-01 12:00:00", Amount=2.0),
    ]
    tx = C.with_event_time(tx_rows(spark, rows))
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = C.rfm_metrics(tx).orderBy("CustomerId").collect()
            cut = C.rfm_as_of(tx, dt.datetime(2025, 3, 9, 2, 30)).orderBy("CustomerId").collect()
            results.append(([tuple(r) for r in got], [tuple(r) for r in cut]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert [r[1] for r in results[0][0]] == [1, 7]


def test_single_customer_with_stored_centres_is_high_risk(spark):
    tx = C.with_event_time(tx_rows(spark, [dict(CustomerId="C1", TransactionStartTime="2025-01-01", Amount=5.0)]))
    centres = [(0, -1.0, 0.5, 0.5), (1, 2.0, -0.5, -0.5), (2, 0.0, 0.0, 0.0)]
    assigned = S.assign(S.standardize(S.rfm_table(tx)), centres)
    labels = [tuple(r) for r in S.label(assigned, S.risky_cluster_of(assigned)).collect()]
    assert labels == [("C1", 1)]
    # A constant column scales to 0, so the customer sits at the origin: centre 2.
    assert assigned.first()["cluster"] == 2
