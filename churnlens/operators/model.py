"""The churn model: feature pipeline, boosted trees, scoring, saving and loading."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.scoring import churn_decision, risk_band
from churnlens.operators.boosting import HistogramGBTClassifier
from churnlens.operators.impute import MedianImputer, ModeImputer
from churnlens.schemas import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES

LABEL = "label"
FEATURES = "features"

# Boosting settings of the churn classifier.
GBT_PARAMS = {
    "maxIter": 250,
    "stepSize": 0.05,
    "maxDepth": 6,
    "subsamplingRate": 0.85,
    "featureSubsetStrategy": "0.85",
    "seed": 42,
    "lossType": "logistic",
}


def _index_col(c: str) -> str:
    return f"{c}__idx"


def _onehot_col(c: str) -> str:
    return f"{c}__onehot"


def feature_stages() -> list:
    """Imputers, one-hot encoding in sorted category order, and the vector assembler.

    An unseen category gets the indexer's extra slot, which the encoder
    drops, so its indicator block is all zeros.
    """
    idx = [_index_col(c) for c in CATEGORICAL_FEATURES]
    hot = [_onehot_col(c) for c in CATEGORICAL_FEATURES]
    return [
        MedianImputer(inputCols=list(NUMERIC_FEATURES)),
        ModeImputer(inputCols=list(CATEGORICAL_FEATURES)),
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=idx,
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES) + hot, outputCol=FEATURES),
    ]


def churn_pipeline(**gbt_overrides) -> Pipeline:
    """Feature stages followed by logistic gradient-boosted trees."""
    params = {"cacheNodeIds": True, "checkpointInterval": 10, **GBT_PARAMS, **gbt_overrides}
    gbt = HistogramGBTClassifier(featuresCol=FEATURES, labelCol=LABEL, **params)
    return Pipeline(stages=feature_stages() + [gbt])


def with_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LABEL, F.col("is_churn").cast("double"))


def training_frame(snapshot: DataFrame) -> DataFrame:
    """Labelled rows with an integer label; non-numeric feature values become NULL for the imputers."""
    return snapshot.where(F.col("is_churn").isNotNull()).withColumns({
        "is_churn": F.col("is_churn").cast("int"),
        **{c: F.col(c).try_cast("double") for c in NUMERIC_FEATURES},
    })


def scoring_frame(snapshot: DataFrame) -> DataFrame:
    """Every row kept; bad, NaN or missing numerics become 0.0 and missing categoricals 'unknown'."""
    numeric = {
        c: F.coalesce(F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")), F.lit(0.0))
        for c in NUMERIC_FEATURES
    }
    categorical = {c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in CATEGORICAL_FEATURES}
    return snapshot.withColumns({**numeric, **categorical})


def score(model: PipelineModel, rows: DataFrame, keep=("msno",)) -> DataFrame:
    """``keep`` columns plus ``churn_probability``, ``risk_band`` and ``churn_prediction``."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(*keep, p.alias("churn_probability")).withColumns({
        "risk_band": risk_band("churn_probability"),
        "churn_prediction": churn_decision("churn_probability"),
    })


def category_slots(model: PipelineModel) -> list[tuple[str, str, int]]:
    """``(feature, category, slot)`` of the fitted one-hot blocks."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    out = []
    for feature, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        out += [(feature, label, i) for i, label in enumerate(labels)]
    return out


def save_model(spark: SparkSession, model: PipelineModel, path: str, input_schema) -> str:
    """Save the fitted pipeline and its input schema under ``path`` (replacing a previous save)."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([(input_schema.json(),)], "schema string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/input_schema")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, str]:
    """The saved pipeline and its input schema (as JSON); fails clearly if it cannot load."""
    try:
        model = PipelineModel.read().session(spark).load(f"{path}/pipeline")
        schema = spark.read.parquet(f"{path}/input_schema").first()["schema"]
    except Exception as exc:
        raise RuntimeError(f"cannot load the churn model at {path}: {exc}") from exc
    return model, schema


_loaded: dict[tuple, tuple[PipelineModel, str]] = {}


def _saved_at(spark: SparkSession, path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/pipeline/metadata")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime()) if fs.exists(hpath) else None


def load_model_once(spark: SparkSession, path: str) -> tuple[PipelineModel, str]:
    """Like :func:`load_model`, but each saved version is read once per process.

    The cache key includes the save time, so saving again to the same path
    is picked up on the next call.
    """
    key = (path, _saved_at(spark, path))
    hit = _loaded.get(key)
    if hit is None:
        hit = load_model(spark, path)
        _loaded[key] = hit
    return hit


def check_input(rows: DataFrame, schema_json: str) -> None:
    """Fail when ``rows`` lack a model input column recorded at save time."""
    expected = {f["name"] for f in json.loads(schema_json)["fields"]} & set(MODEL_FEATURES)
    missing = sorted(expected - set(rows.columns))
    if missing:
        raise ValueError(f"scoring input lacks model columns: {missing}")
