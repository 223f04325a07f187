"""Data-quality jobs against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import quality as Q

CASES = [
    (Q.transaction_quality_report, Q.TRANSACTION_QUALITY_REPORT_SQL),
    (Q.duplicate_deliveries, Q.DUPLICATE_DELIVERIES_SQL),
    (Q.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (Q.amount_value_mismatch, Q.AMOUNT_VALUE_MISMATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
