"""Transaction and customer jobs against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import transactions as T

CASES = [
    (T.parse_event_time, T.PARSE_EVENT_TIME_SQL),
    (T.time_parts, T.TIME_PARTS_SQL),
    (T.snapshot_time, T.SNAPSHOT_TIME_SQL),
    (T.customer_aggregates, T.CUSTOMER_AGGREGATES_SQL),
    (T.enrich_transactions, T.ENRICH_TRANSACTIONS_SQL),
    (T.rfm_metrics, T.RFM_METRICS_SQL),
    (T.rfm_as_of, T.RFM_AS_OF_SQL),
    (T.labelled_transactions, T.LABELLED_TRANSACTIONS_SQL),
    (T.customer_risk_profile, T.CUSTOMER_RISK_PROFILE_SQL),
    (T.label_coverage, T.LABEL_COVERAGE_SQL),
    (T.top_customers_by_monetary, T.TOP_CUSTOMERS_BY_MONETARY_SQL),
    (T.risk_rate_by_category, T.RISK_RATE_BY_CATEGORY_SQL),
    (T.monthly_cohort_activity, T.MONTHLY_COHORT_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
