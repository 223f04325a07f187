"""Profiling jobs against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import profiling as P

CASES = [
    (P.preview, P.PREVIEW_SQL),
    (P.table_overview, P.TABLE_OVERVIEW_SQL),
    (P.missing_report, P.MISSING_REPORT_SQL),
    (P.missing_mask, P.MISSING_MASK_SQL),
    (P.numeric_summary, P.NUMERIC_SUMMARY_SQL),
    (P.value_counts, P.VALUE_COUNTS_SQL),
    (P.categorical_summary, P.CATEGORICAL_SUMMARY_SQL),
    (P.histogram, P.HISTOGRAM_SQL),
    (P.daily_counts, P.DAILY_COUNTS_SQL),
    (P.correlation_matrix, P.CORRELATION_MATRIX_SQL),
    (P.class_balance, P.CLASS_BALANCE_SQL),
    (P.box_stats, P.BOX_STATS_SQL),
    (P.box_outliers, P.BOX_OUTLIERS_SQL),
    (P.distinct_customers, P.DISTINCT_CUSTOMERS_SQL),
    (P.activity_summary, P.ACTIVITY_SUMMARY_SQL),
    (P.activity_histogram, P.ACTIVITY_HISTOGRAM_SQL),
    (P.hourly_activity, P.HOURLY_ACTIVITY_SQL),
    (P.fraud_rate_by_provider_channel, P.FRAUD_RATE_BY_PROVIDER_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
