"""Score tables per customer and probability band equal their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import models

CASES = [
    (models.customer_risk_scores, models.CUSTOMER_RISK_SCORES_SQL),
    (models.risk_score_calibration, models.RISK_SCORE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scores_match_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), duck(small_dir), sql)
