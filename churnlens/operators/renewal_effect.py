"""What automatic renewal itself does to churn, judged by comparing members who are otherwise alike."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

TREATMENT = "latest_is_auto_renew"
RANGES = 5


def renewal_scores(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with a ``score``: how likely each member is to renew automatically, judged from all other features.

    The fitted model is saved under ``model_path`` and scores as it is read back.
    """
    numeric = [c for c in NUMERIC_FEATURES if c != TREATMENT]
    indexed, hot = ([f"{c}_{kind}" for c in CATEGORICAL_FEATURES] for kind in ("index", "hot"))
    Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=hot),
        VectorAssembler(inputCols=numeric + hot, outputCol="others"),
        LogisticRegression(featuresCol="others", labelCol=TREATMENT, regParam=1e-3),
    ]).fit(rows).write().save(model_path)
    scored = PipelineModel.load(model_path).transform(rows)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("score")).checkpoint()


def auto_renew_effect(snapshot: DataFrame, model_path: str) -> DataFrame:
    """``(score_range, auto_rows, other_rows, mean_score, churn_auto, churn_other, effect)`` for five ranges of scores.

    Labelled members with payments are compared within ranges of equal size; members with
    equal scores share a range. Without both auto-renewers and others there is nothing to compare, and no row.
    """
    rows = snapshot.where(F.col("is_churn").isNotNull() & (F.col("transaction_count") > 0))
    if rows.select(TREATMENT).distinct().count() < 2:
        return _compared(rows.withColumn("score", F.lit(0.0)).where(F.lit(False)), [])
    scored = renewal_scores(rows, model_path)
    cuts = scored.agg(F.percentile_approx("score", [i / RANGES for i in range(1, RANGES)], 100_000)).first()[0]
    return _compared(scored, cuts)


def _compared(scored: DataFrame, cuts: list[float]) -> DataFrame:
    place = sum(((F.col("score") > cut).cast("int") for cut in cuts), F.lit(1))
    auto = F.col(TREATMENT) == 1
    churned = F.col("is_churn").cast("double")
    return scored.groupBy(place.alias("score_range")).agg(
        F.count_if(auto).alias("auto_rows"), F.count_if(~auto).alias("other_rows"), F.avg("score").alias("mean_score"),
        F.avg(F.when(auto, churned)).alias("churn_auto"), F.avg(F.when(~auto, churned)).alias("churn_other")).withColumn(
        "effect", F.col("churn_auto") - F.col("churn_other"))
