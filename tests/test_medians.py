"""Exact medians in few passes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from churnlens.operators import impute


def test_medians_need_few_passes(spark, monkeypatch):
    sketches = []
    plain = F.percentile_approx
    monkeypatch.setattr(impute.F, "percentile_approx", lambda *a: sketches.append(a) or plain(*a))
    values = spark.range(200_000).select((F.xxhash64("id") / 2.0 ** 40).alias("x"))
    found = impute.median_table(values, ["x"]).first()["median"]
    assert found == np.median([r[0] for r in values.collect()])
    assert len(sketches) <= 8  # two middle values, at most four passes
