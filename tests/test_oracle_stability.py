"""Drift, information values, back-tests and leakage against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import features as Fe
from txrisk.plans import models as Mo
from txrisk.plans import segments as Se

CASES = [
    (Fe.feature_drift_report, Fe.FEATURE_DRIFT_REPORT_SQL),
    (Fe.feature_information_value, Fe.FEATURE_INFORMATION_VALUE_SQL),
    (Se.backtest_risk_labels, Se.BACKTEST_RISK_LABELS_SQL),
    (Mo.customer_level_model_evaluation, Mo.CUSTOMER_LEVEL_MODEL_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
