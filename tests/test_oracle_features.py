"""Encoding and stored-model jobs against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import features as Fe
from txrisk.plans import models as Mo

CASES = [
    (Fe.fit_median_imputer, Fe.FIT_MEDIAN_IMPUTER_SQL),
    (Fe.fit_scaler, Fe.FIT_SCALER_SQL),
    (Fe.fit_mode_imputer, Fe.FIT_MODE_IMPUTER_SQL),
    (Fe.category_vocabulary, Fe.CATEGORY_VOCABULARY_SQL),
    (Fe.feature_names, Fe.FEATURE_NAMES_SQL),
    (Fe.encode_features, Fe.ENCODE_FEATURES_SQL),
    (Mo.resolve_serving_model, Mo.RESOLVE_SERVING_MODEL_SQL),
    (Mo.score_transactions_with_model, Mo.SCORE_TRANSACTIONS_WITH_MODEL_SQL),
    (Mo.transaction_score_daily, Mo.TRANSACTION_SCORE_DAILY_SQL),
    (Mo.evaluate_stored_model, Mo.EVALUATE_STORED_MODEL_SQL),
    (Mo.metrics_by_category, Mo.METRICS_BY_CATEGORY_SQL),
    (Mo.compare_registered_models, Mo.COMPARE_REGISTERED_MODELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
