"""Stored-centre segmentation jobs against their reference SQL."""

import pytest

from tests.compare import assert_same, duck
from txrisk.plans import segments as S

CASES = [
    (S.standardize_rfm, S.STANDARDIZE_RFM_SQL),
    (S.assign_segments, S.ASSIGN_SEGMENTS_SQL),
    (S.segment_profile, S.SEGMENT_PROFILE_SQL),
    (S.riskiest_segment, S.RISKIEST_SEGMENT_SQL),
    (S.label_with_given_centres, S.LABEL_WITH_GIVEN_CENTRES_SQL),
    (S.segment_cost, S.SEGMENT_COST_SQL),
    (S.segment_migration, S.SEGMENT_MIGRATION_SQL),
    (S.label_agreement, S.LABEL_AGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
