"""How far the distribution of each model feature has moved between two snapshots."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

#: Quantiles of each snapshot at which distributions are compared; values between two of them can hide twice their distance.
QUANTILES = 500
ACCURACY = 10_000


def feature_drift(baseline: DataFrame, current: DataFrame, threshold: float) -> DataFrame:
    """``(feature, drift, drift_detected)`` for every model feature.

    Numeric features: the largest difference between the shares of rows up to a value,
    within 0.01. Categorical features: half the sum of the differences between the
    shares of each category. Refuses an empty snapshot.
    """
    columns = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    rows = baseline.select(F.lit(0).alias("later"), *columns).unionByName(current.select(F.lit(1).alias("later"), *columns))
    probabilities = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = {r["later"]: r for r in rows.groupBy("later").agg(
        F.count("*").alias("rows"), *[F.percentile_approx(c, probabilities, ACCURACY).alias(c) for c in NUMERIC_FEATURES]
    ).collect()}
    if len(found) < 2:
        raise ValueError("a snapshot without rows cannot be compared")
    splits = [[-math.inf, *(sorted({v for r in found.values() for v in r[c] if math.isfinite(v)}) or [0.0]), math.inf]
              for c in NUMERIC_FEATURES]
    binned = Bucketizer(splitsArray=splits, inputCols=list(NUMERIC_FEATURES), handleInvalid="keep",
                        outputCols=[f"{c}_bin" for c in NUMERIC_FEATURES]).transform(rows)
    gap = F.count_if(F.col("later") == 0) / found[0]["rows"] - F.count_if(F.col("later") == 1) / found[1]["rows"]
    bins = (binned.select("later", *[F.col(f"{c}_bin").alias(c) for c in NUMERIC_FEATURES])
            .unpivot("later", list(NUMERIC_FEATURES), "feature", "bin").groupBy("feature", "bin").agg(gap.alias("gap")))
    # A feature has at most two bins for each quantile.
    up_to = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    numeric = bins.withColumn("gap", F.abs(F.sum("gap").over(up_to))).groupBy("feature").agg(F.max("gap").alias("drift"))
    categorical = (rows.unpivot("later", list(CATEGORICAL_FEATURES), "feature", "category").groupBy("feature", "category")
                   .agg(gap.alias("gap")).groupBy("feature").agg((F.sum(F.abs("gap")) / 2).alias("drift")))
    return numeric.unionByName(categorical).select(
        "feature", F.least("drift", F.lit(1.0)).alias("drift"), (F.col("drift") > threshold).alias("drift_detected"))
