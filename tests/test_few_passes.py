"""Jobs whose steps must not repeat costly passes over the table."""

from pyspark.sql import functions as F

from txrisk.operators import divergence as D
from txrisk.operators import profiling as P
from txrisk.operators.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from txrisk.plans import profiling as Pr


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bins_are_counted_without_a_row_per_feature(spark):
    amounts = [None, float("nan"), -1.0, 0.0, 1.0, 2.0, 2.0, 3.5]
    rows = spark.createDataFrame([(x, i % 2) for i, x in enumerate(amounts)], "Amount double, side int")
    rows = rows.withColumns({c: F.lit(1.0) for c in NUMERIC_FEATURES if c != "Amount"} | {c: F.lit("a") for c in CATEGORICAL_FEATURES})
    cuts = {c: [1.0] for c in NUMERIC_FEATURES} | {"Amount": [0.0, 2.0, 2.0]}
    counts = D.bin_counts(rows, cuts, F.col("side") == 1)
    assert "Generate" not in plan(counts)
    found = {(r["feature"], r["bin"]): (r["first"], r["second"]) for r in counts.collect()}
    assert {b: n for (f, b), n in found.items() if f == "Amount"} == {None: (1, 1), "0": (1, 1), "1": (2, 1), "3": (0, 1)}
    assert found["Value", "0"] == found["ChannelId", "a"] == (4, 4)


def test_value_counts_bring_equal_values_together_before_keeping_them(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", None), ("b", "x")], "p string, q string")
    counts = P.value_counts(rows, ["p", "q"])
    assert "HashAggregate" not in plan(counts).split("Exchange", 1)[1]
    assert sorted(map(tuple, counts.collect())) == [("p", "a", 2), ("p", "b", 1), ("q", "x", 2)]


def test_report_works_out_quartiles_once(spark, small_dir, tmp_path, monkeypatch):
    asked = []
    column_stats = P.column_stats
    monkeypatch.setattr(P, "column_stats", lambda df, columns, *a, **k: asked.append(list(columns)) or column_stats(df, columns, *a, **k))
    index = Pr.profile_transactions_report(spark, small_dir, str(tmp_path)).collect()
    assert [r["view"] for r in index] == Pr.REPORT_VIEWS
    assert len(asked) == 2 and ["activity"] in asked
