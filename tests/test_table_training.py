"""Training from a written table, and drift reports with an empty side."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from txrisk.plans import features as Fe


def test_drift_without_newer_rows_has_no_index(spark, small_dir):
    rows = Fe.feature_drift_report(spark, small_dir, dt.datetime(2030, 1, 1)).collect()
    assert len(rows) == 15
    assert all(r["stability_index"] is None and r["new_missing"] is None and r["old_missing"] is not None for r in rows)
