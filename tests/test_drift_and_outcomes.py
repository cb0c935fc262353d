"""Feature drift against exact distributions; snapshots of many dates against one at a time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.plans.inputs import  stored_snapshot
from churnlens.operators.drift import feature_drift
from churnlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def two_snapshots(spark, sf001):
    return [stored_snapshot(spark, sf001, d, point_in_time=True)[0] for d in ("2025-04-06", "2025-05-25")]


def test_drift_is_close_to_the_exact_distance(spark, two_snapshots):
    old, new = (s.toPandas() for s in two_snapshots)
    got = {r["feature"]: r["drift"] for r in feature_drift(*two_snapshots, 0.1).collect()}
    assert set(got) == {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
    for c in NUMERIC_FEATURES:
        values = np.union1d(old[c], new[c])
        shares = [np.searchsorted(np.sort(s[c]), values, side="right") / len(s) for s in (old, new)]
        assert got[c] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.01), c
    for c in CATEGORICAL_FEATURES:
        a, b = (s[c].value_counts(normalize=True) for s in (old, new))
        assert got[c] == pytest.approx(a.sub(b, fill_value=0).abs().sum() / 2), c


def test_equal_snapshots_have_no_drift(two_snapshots):
    old, _ = two_snapshots
    assert feature_drift(old, old, 0.1).agg(F.max("drift")).first()[0] == pytest.approx(0, abs=1e-9)
    with pytest.raises(ValueError, match="without rows"):
        feature_drift(old, old.limit(0), 0.1)
