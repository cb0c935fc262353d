"""Training and evaluating the churn classifier on an exact stratified split."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.operators.model import (
    GBT_PARAMS,
    LABEL,
    churn_pipeline,
    save_model,
    training_frame,
    score,
    with_label,
)
from churnlens.operators.split import TEST, TRAIN, VALID, stratified_split
from churnlens.schemas import MODEL_FEATURES, SNAPSHOT_COLUMNS
from churnlens.sources.storage import write_counted
from churnlens.workspace import new_run_path

log = logging.getLogger("churnlens")


@dataclass
class TrainedModel:
    model: PipelineModel
    uri: str
    split: DataFrame
    metrics: dict
    params: dict = field(default_factory=dict)


def min_leaf_rows(churn_rate: float, min_child_weight: float = 1.0) -> int:
    """Smallest leaf, in rows, whose summed logistic hessian reaches ``min_child_weight``.

    Second-order boosters refuse leaves whose hessian sum ``sum p(1-p)`` is
    below ``min_child_weight`` (1 by default). Spark's trees count rows
    instead, so the same floor is expressed in rows at the training churn rate.
    """
    h = churn_rate * (1.0 - churn_rate)
    if h <= 0:
        return 1
    return max(1, math.ceil(min_child_weight / h))


def evaluate(model: Model, rows: DataFrame) -> tuple[float | None, float]:
    """AUC and log loss on labelled rows, which are scored once for both."""
    scored = score(model, rows, keep=("is_churn",)).select("is_churn", "churn_probability").persist()
    try:
        return metrics.roc_auc(scored).first()["auc"], metrics.log_loss(scored).first()["logloss"]
    finally:
        scored.unpersist()


def labelled_split(snapshot: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled rows with their part, stored in the shared checkpoint folder so that all parts stay as dealt.

    They are stored by column, as most passes over them need only a few. Refuses a snapshot without labelled rows.
    """
    labelled = training_frame(snapshot)
    if labelled.isEmpty():
        raise ValueError("the snapshot has no labelled rows; build the feature snapshot first")
    spark, path = snapshot.sparkSession, new_run_path(snapshot.sparkSession, "training_split")
    write_counted(stratified_split(labelled.select(*SNAPSHOT_COLUMNS), seed=seed), path)
    return spark.read.parquet(path)


def part_of(split: DataFrame, part: str) -> DataFrame:
    return with_label(split.where(F.col("split") == part))


def part_sizes(split: DataFrame) -> dict[str, int]:
    """``train_rows``, ``valid_rows`` and ``test_rows``."""
    sizes = {r["split"]: int(r["n"]) for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"train_rows": sizes.get(TRAIN, 0), "valid_rows": sizes.get(VALID, 0), "test_rows": sizes.get(TEST, 0)}


def boosting_params(train: DataFrame, seed: int = 42, **overrides) -> dict:
    """The classifier's settings for this training part."""
    rate = train.agg(F.avg(LABEL)).first()[0] or 0.0
    return {**GBT_PARAMS, "seed": seed, "minInstancesPerNode": min_leaf_rows(rate), **overrides}


def train_churn_model(spark: SparkSession, snapshot: DataFrame, model_path: str, seed: int = 42,
                      **gbt_overrides) -> TrainedModel:
    """Fit on the train part, evaluate on validation and test, save under ``model_path``."""
    split = labelled_split(snapshot, seed)
    train = part_of(split, TRAIN)
    params = boosting_params(train, seed, **gbt_overrides)
    model = churn_pipeline(**params).fit(train)
    uri = save_model(spark, model, model_path, snapshot.select(*MODEL_FEATURES).schema)
    valid_auc, valid_loss = evaluate(model, part_of(split, VALID))
    test_auc, test_loss = evaluate(model, part_of(split, TEST))
    result = {
        **part_sizes(split),
        "feature_count": len(MODEL_FEATURES),
        "valid_auc": valid_auc,
        "valid_logloss": valid_loss,
        "test_auc": test_auc,
        "test_logloss": test_loss,
    }
    record_run(spark, uri, params, result)
    log.info("trained churn model %s with %s: %s", uri, params, result)
    return TrainedModel(model, uri, split, result, params)


RUN_RECORD_SCHEMA = ("model_uri string, params string, train_rows bigint, valid_rows bigint, test_rows bigint, "
                     "feature_count int, valid_auc double, valid_logloss double, test_auc double, "
                     "test_logloss double, recorded_at timestamp")


def record_run(spark: SparkSession, uri: str, params: dict, result: dict) -> None:
    """Keep the run's parameters, split sizes and metrics beside the saved model."""
    import datetime as dt
    import json

    row = (uri, json.dumps(params, sort_keys=True), *[result[k] for k in (
        "train_rows", "valid_rows", "test_rows", "feature_count", "valid_auc", "valid_logloss",
        "test_auc", "test_logloss")], dt.datetime.now(dt.timezone.utc))
    spark.createDataFrame([row], RUN_RECORD_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{uri}/run_record")


def read_run_record(spark: SparkSession, uri: str) -> DataFrame:
    """The parameters, split sizes and metrics recorded when the model at ``uri`` was trained."""
    return spark.read.parquet(f"{uri}/run_record")


TRAINING_SCHEMA = ("train_rows bigint, valid_rows bigint, test_rows bigint, feature_count int, "
                   "valid_auc double, valid_logloss double, test_auc double, test_logloss double")


def training_metrics_frame(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    m = trained.metrics
    row = tuple(m[k] for k in ("train_rows", "valid_rows", "test_rows", "feature_count",
                               "valid_auc", "valid_logloss", "test_auc", "test_logloss"))
    return spark.createDataFrame([row], TRAINING_SCHEMA)


def boosting_model(model: PipelineModel):
    return model.stages[-1]


def feature_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows after the feature stages (the boosted trees' input)."""
    return PipelineModel(model.stages[:-1]).transform(rows)


def validation_curve(trained: TrainedModel) -> list[tuple[int, float]]:
    """Validation log loss after each boosting round.

    Spark evaluates every prefix of the ensemble in one distributed pass; its
    logistic loss is twice the usual log loss, hence the halving.
    """
    valid = part_of(trained.split, VALID)
    losses = boosting_model(trained.model).evaluateEachIteration(feature_rows(trained.model, valid))
    return [(i + 1, float(v) / 2.0) for i, v in enumerate(losses)]


def fit_summary(trained: TrainedModel) -> dict:
    """Trees, depth, vector length, training rows and training AUC of the fitted model."""
    gbt = boosting_model(trained.model)
    train = part_of(trained.split, TRAIN)
    auc, _ = evaluate(trained.model, train)
    return {
        "trees": len(gbt.trees),
        "max_depth": int(gbt.getMaxDepth()),
        "feature_count": int(gbt.numFeatures),
        "train_rows": trained.metrics["train_rows"],
        "train_auc": auc,
    }


__all__ = ["LABEL", "TrainedModel", "fit_summary", "train_churn_model", "training_metrics_frame",
           "validation_curve"]
