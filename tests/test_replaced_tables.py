"""Jobs read their tables anew: replaced files give new answers, and no cache is left behind."""

import os
import shutil
import tempfile

import pytest

from txrisk.operators.quantiles import column_stats
from txrisk.plans import profiling, transactions


def test_stored_schema_is_reported(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="schema-")
    tx = spark.read.parquet(os.path.join(small_dir, "transactions.parquet"))
    changed = tx.selectExpr("* except (CountryCode)", "string(CountryCode) as CountryCode", "1.5 as extra")
    changed.write.parquet(os.path.join(folder, "transactions.parquet"))
    kinds = {r["column_name"]: (r["data_type"], r["kind"]) for r in profiling.column_kinds(spark, folder).collect()}
    assert kinds["CountryCode"] == ("string", "categorical") and "extra" in kinds and len(kinds) == len(tx.columns) + 1
    assert profiling.table_overview(spark, folder).count() == profiling.missing_report(spark, folder).count() == len(kinds)


@pytest.mark.parametrize(("column", "third_quartile", "most_jobs"), [("7", 7, 10), ("id % 2", 1, 14)])
def test_few_values_need_no_rounds_of_narrowing(spark, column, third_quartile, most_jobs):
    # Four passes without narrowing, two more for the single round that shows it is in vain.
    df = spark.range(5000).selectExpr(f"{column} as x")
    group = f"quantiles of {column}"
    spark.sparkContext.setJobGroup(group, group)
    stats = column_stats(df, ["x"], (0.25, 0.5, 0.75), limit=100, accuracy=1000)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stats["x"]["q"][0.75] == third_quartile
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) <= most_jobs
