"""History before each arrival, against its reference SQL and a plain loop."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.helpers import tx_rows
from txrisk.operators.history import history_before_arrival
from txrisk.plans import features as Fe
from txrisk.sources import read_transactions


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(Fe.point_in_time_features(spark, data_dir), duck(data_dir), Fe.POINT_IN_TIME_FEATURES_SQL, abs_=1e-4)


@pytest.mark.parametrize("range_rows", [4, 1000])
def test_equals_a_loop_however_a_customer_is_cut(spark, range_rows):
    start = dt.datetime(2026, 1, 1, 0, 0, 0, 250_000)
    hours = [0, 0, 5, 5, 90, 720, 725, 726, 1500, 1500, 2220, 2221, 2221, 2300]
    rows = [
        {"CustomerId": "A", "Amount": None if i == 3 else 0.1 * i - 0.3, "FraudResult": i % 2, "ingested_at": start + dt.timedelta(hours=h)}
        for i, h in enumerate(hours)
    ]
    rows += [{**rows[0], "CustomerId": None}, {**rows[4], "CustomerId": "B"}, {**rows[4], "TransactionId": "T4"}]
    got = {(r["TransactionId"], r["CustomerId"]): r for r in history_before_arrival(tx_rows(spark, rows), range_rows).collect()}
    assert len(got) == len(rows) - 1
    assert got["T14", None][3:] == (None,) * 8
    for i in range(len(hours)):
        now, row = rows[i], got[f"T{i}", "A"]
        past = [r for r in rows[: len(hours)] if r["ingested_at"] < now["ingested_at"]]
        recent = [r for r in past if now["ingested_at"] - r["ingested_at"] <= dt.timedelta(days=30)]
        amounts = [r["Amount"] for r in past if r["Amount"] is not None]
        assert (row["past_count"], row["count_30d"]) == (len(past), len(recent))
        assert row["past_fraud"] == sum(r["FraudResult"] for r in past)
        assert row["past_total"] == pytest.approx(sum(amounts), abs=1e-9)
        assert row["total_30d"] == pytest.approx(sum(r["Amount"] or 0 for r in recent), abs=1e-9)
        assert row["past_avg"] == (pytest.approx(statistics.mean(amounts), abs=1e-9) if amounts else None)
        assert row["past_std"] == pytest.approx(statistics.stdev(amounts) if len(amounts) > 1 else 0, abs=1e-9)
        last = max((r["ingested_at"] for r in past), default=None)
        assert row["seconds_since_last"] == (last and (now["ingested_at"] - last) // dt.timedelta(seconds=1))


def test_later_arrivals_change_nothing(spark, small_dir):
    tx = read_transactions(spark, small_dir)
    early = tx.where(F.col("ingested_at") < "2026-01-01")
    a, b = (
        {tuple(r[:3]): tuple(r[3:]) for r in history_before_arrival(t).where(F.col("ingested_at") < "2026-01-01").collect()}
        for t in (early, tx)
    )
    assert a == b and a
