"""Model jobs: imputation fits, encoding, feature vectors, training, scoring and round trips."""

from __future__ import annotations

import threading

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import impute, model as churn_model, registry, training
from churnlens.plans.inputs import stored_snapshot, stored_unfilled_labelled
from churnlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from churnlens.workspace import checkpoint_root, new_run_path, workspace_root

_lock = threading.Lock()
_trained: dict[tuple, training.TrainedModel] = {}

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def new_model_path(spark: SparkSession, name: str = "churn_gbt") -> str:
    """Where the next version of a model goes: every training has a folder of its own."""
    return new_run_path(spark, f"models/{name}")


def registry_root(spark: SparkSession, name: str = "churn_gbt") -> str:
    return f"{workspace_root(spark)}/models/{name}_registry"


def current_model_path(spark: SparkSession, name: str = "churn_gbt") -> str | None:
    """Where the version trained last is saved, in this session or an earlier one."""
    current = registry.production_version(spark, registry_root(spark, name))
    return current["model_uri"] if current else None


def trained_model(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250,
                  name: str = "churn_gbt") -> training.TrainedModel:
    """Train (once per session and inputs), save the churn model as a new version and make it current."""
    snap, r = stored_snapshot(spark, data_dir, reference_date)
    key = (checkpoint_root(spark), data_dir, r, num_trees, name, spark.sparkContext.applicationId)
    with _lock:
        hit = _trained.get(key)
    if hit is not None:
        return hit
    trained = training.train_churn_model(spark, snap, new_model_path(spark, name), maxIter=num_trees)
    registry.register_version(spark, registry_root(spark, name), trained, r)
    with _lock:
        _trained[key] = trained
    return trained


def _unfilled_labelled(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    return stored_unfilled_labelled(spark, data_dir, reference_date)


def _labelled_snapshot(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    return snap.where(F.col("is_churn").isNotNull())


def median_impute_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Exact medians of the numeric features over unfilled labelled rows, and NULLs filled."""
    rows = _unfilled_labelled(spark, data_dir, reference_date)
    medians = impute.median_table(rows, NUMERIC_FEATURES)
    return medians.join(impute.null_counts(rows, NUMERIC_FEATURES), "feature") \
        .select("feature", "median", "filled")


def approx_median_impute_job(spark: SparkSession, data_dir: str, reference_date=None,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (rank error at most 1/accuracy of the count) and NULLs filled."""
    rows = _unfilled_labelled(spark, data_dir, reference_date)
    long = impute.long_form(rows, NUMERIC_FEATURES, "double")
    medians = long.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    names = spark.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    return names.join(medians, "feature", "left").join(impute.null_counts(rows, NUMERIC_FEATURES), "feature") \
        .select("feature", "median", "filled")


def mode_impute_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Most frequent value of each categorical feature over unfilled labelled rows, and NULLs."""
    rows = _unfilled_labelled(spark, data_dir, reference_date)
    modes = impute.mode_table(rows, CATEGORICAL_FEATURES)
    return modes.join(impute.null_counts(rows, CATEGORICAL_FEATURES), "feature") \
        .select("feature", "mode", "filled")


def approx_feature_quantiles_job(spark: SparkSession, data_dir: str, reference_date=None,
                                 quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of every numeric snapshot feature."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    long = impute.long_form(snap, NUMERIC_FEATURES, "double")
    qs = long.groupBy("feature").agg(F.percentile_approx("value", list(quantiles), accuracy).alias("v"))
    return qs.select("feature", F.posexplode("v").alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        "value")


def _feature_model(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=churn_model.feature_stages()).fit(rows)


def one_hot_encode_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """One-hot slots of each categorical feature, in code-point order of the categories."""
    rows = _labelled_snapshot(spark, data_dir, reference_date)
    indexer = churn_model.feature_stages()[2].fit(rows.select(*CATEGORICAL_FEATURES))
    slots = []
    for feature, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        slots += [(feature, label, i) for i, label in enumerate(labels)]
    return spark.createDataFrame(slots, "feature string, category string, slot int")


def feature_vector_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """The model's numeric input vector of every labelled snapshot row."""
    rows = _labelled_snapshot(spark, data_dir, reference_date)
    vectors = _feature_model(rows).transform(rows)
    return vectors.select("msno", F.col("is_churn").cast("int").alias("is_churn"),
                          vector_to_array(churn_model.FEATURES).alias("features"))


def train_churn_model_job(spark: SparkSession, data_dir: str, reference_date=None,
                          num_trees: int = 250) -> DataFrame:
    """Train, evaluate on held-out rows and save the model; one row of sizes and metrics."""
    trained = trained_model(spark, data_dir, reference_date, num_trees)
    return training.training_metrics_frame(spark, trained)


def gbt_fit_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250) -> DataFrame:
    """One row describing the boosted-tree fit on the training part."""
    s = training.fit_summary(trained_model(spark, data_dir, reference_date, num_trees))
    return spark.createDataFrame(
        [(s["trees"], s["max_depth"], s["feature_count"], s["train_rows"], s["train_auc"])],
        "trees int, max_depth int, feature_count int, train_rows bigint, train_auc double")


def gbt_validation_curve_job(spark: SparkSession, data_dir: str, reference_date=None,
                             num_trees: int = 250) -> DataFrame:
    """Validation log loss after each boosting round."""
    curve = training.validation_curve(trained_model(spark, data_dir, reference_date, num_trees))
    return spark.createDataFrame(curve, "round int, valid_logloss double")


def batch_score_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250) -> DataFrame:
    """Every snapshot row scored by the saved model, with band and decision."""
    trained = trained_model(spark, data_dir, reference_date, num_trees)
    model, schema = churn_model.load_model_once(spark, trained.uri)
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    churn_model.check_input(snap, schema)
    return churn_model.score(model, churn_model.scoring_frame(snap))


def model_roundtrip_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250) -> DataFrame:
    """Scores of the fitted model and of its saved-then-reloaded copy, side by side."""
    trained = trained_model(spark, data_dir, reference_date, num_trees)
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    path = new_model_path(spark, "churn_gbt_roundtrip")
    # Saving twice to the same version must leave the scores unchanged.
    churn_model.save_model(spark, trained.model, path, snap.schema)
    churn_model.save_model(spark, trained.model, path, snap.schema)
    reloaded, schema = churn_model.load_model(spark.newSession(), path)
    churn_model.check_input(snap, schema)
    first = churn_model.score(trained.model, snap, keep=snap.columns) \
        .withColumnRenamed("churn_probability", "churn_probability_saved") \
        .drop("risk_band", "churn_prediction")
    both = churn_model.score(reloaded, first, keep=("msno", "churn_probability_saved"))
    return both.select("msno", "churn_probability", "churn_probability_saved")
