"""Members compared by their probability of automatic renewal."""

from __future__ import annotations

import os

from churnlens.operators.renewal_effect import auto_renew_effect
from churnlens.plans import report_jobs
from churnlens.plans.inputs import stored_snapshot


def test_ranges_are_even_and_scores_fit(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.1")
    snapshot = stored_snapshot(spark, data, "2025-05-31", point_in_time=True)[0]
    total = snapshot.where("is_churn is not null and transaction_count > 0").count()
    rows = report_jobs.auto_renew_effect_job(spark, data).collect()
    assert sorted(r.score_range for r in rows) == [1, 2, 3, 4, 5]
    assert sum(r.auto_rows + r.other_rows for r in rows) == total >= 10_000
    for r in rows:
        size = r.auto_rows + r.other_rows
        assert abs(size - total / 5) <= total / 100 and abs(r.auto_rows / size - r.mean_score) <= 0.05
    assert auto_renew_effect(snapshot.where("latest_is_auto_renew = 1"), str(tmp_path / "m")).collect() == []
