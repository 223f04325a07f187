"""Approximate jobs stay within their stated error bounds (checked exactly)."""

import math

from tests.compare import duck
from txrisk.plans import sketches as K
from txrisk.plans.oracle_sql_parts import PARSED_TX_SQL


def test_distinct_customers_daily_within_bounds(spark, medium_dir):
    got = {r["day"]: r["customers"] for r in K.approx_distinct_customers_daily(spark, medium_dir).collect()}
    exact = dict(
        duck(medium_dir).execute(
            f"SELECT CAST(event_time AS DATE), count(DISTINCT CustomerId) FROM ({PARSED_TX_SQL}) "
            "WHERE event_time IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 10:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_amount_quantiles_are_input_values_of_the_right_rank(spark, medium_dir):
    values = sorted(
        v for (v,) in duck(medium_dir).execute(
            "SELECT Amount FROM transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount)"
        ).fetchall()
    )
    n = len(values)
    for row in K.approx_amount_quantiles(spark, medium_dir).collect():
        p, v = row["p"], row["value"]
        first = next(i for i, x in enumerate(values) if x == v)
        last = max(i for i, x in enumerate(values) if x == v)
        # Some rank of the value lies within 0.001 n of p n.
        assert first - 0.001 * n <= p * n <= last + 1 + 0.001 * n


def test_top_customers_bounds(spark, medium_dir):
    rows = duck(medium_dir).execute(
        "SELECT CustomerId, count(*) FROM transactions WHERE CustomerId IS NOT NULL GROUP BY 1"
    ).fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    got = {r["CustomerId"]: r["rows_estimate"] for r in K.approx_top_customers(spark, medium_dir).collect()}
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * n


def test_median_imputer_rank_bounds(spark, medium_dir):
    got = {r["feature"]: r["median"] for r in K.approx_median_imputer(spark, medium_dir).collect()}
    from txrisk.plans import features as Fe

    con = duck(medium_dir)
    for feature, med in got.items():
        vals = sorted(
            v for (v,) in con.execute(
                f"WITH {Fe.ENCODER_FIT_SQL} SELECT x FROM num WHERE feature = '{feature}' AND x IS NOT NULL"
            ).fetchall()
        )
        n = len(vals)
        lo, hi = vals[max(0, math.floor(0.499 * n) - 1)], vals[min(n - 1, math.ceil(0.501 * n))]
        # Spark and DuckDB may differ in the last bit of a derived feature.
        slack = 1e-9 * max(abs(lo), abs(hi), 1.0)
        assert lo - slack <= med <= hi + slack
