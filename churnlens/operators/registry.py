"""The registry of churn models: which versions there are, and which one is in production."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.model import load_model_once
from churnlens.operators.training import TrainedModel
from churnlens.sources.storage import read_if_exists

ENTRY_SCHEMA = ("model_version int, model_uri string, snapshot_date date, train_rows bigint, test_auc double, "
                "test_logloss double")


def register_version(spark: SparkSession, root: str, trained: TrainedModel, snapshot_date: dt.date) -> int:
    """Add a saved model as the next version, which puts it into production.

    The one row appended here both registers and promotes, so a training that stops
    before it leaves production as it was. Parameters and all metrics lie beside the
    model itself. Only one training at a time may register under ``root``.
    """
    current = production_version(spark, root)
    version = current["model_version"] + 1 if current else 1
    m = trained.metrics
    entry = (version, trained.uri, snapshot_date, m["train_rows"], m["test_auc"], m["test_logloss"])
    spark.createDataFrame([entry], ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/entries")
    return version


def production_version(spark: SparkSession, root: str) -> Row | None:
    """The entry of the newest version, or None before the first."""
    return read_if_exists(spark, f"{root}/entries", ENTRY_SCHEMA).orderBy(F.desc("model_version")).first()


def model_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every entry with its stage: the newest is in ``Production``, all before it are ``Archived``."""
    current = production_version(spark, root)
    newest = F.col("model_version") == (current["model_version"] if current else 0)
    return (read_if_exists(spark, f"{root}/entries", ENTRY_SCHEMA)
            .withColumn("stage", F.when(newest, "Production").otherwise("Archived")))


def version_of(spark: SparkSession, root: str, model_uri: str) -> int:
    """The number under which a saved model is registered."""
    entry = model_versions(spark, root).where(F.col("model_uri") == model_uri).first()
    if entry is None:
        raise LookupError(f"the model at {model_uri} is not registered under {root}")
    return entry["model_version"]


def load_version(spark: SparkSession, root: str, version: int | None = None) -> tuple[PipelineModel, str]:
    """A registered model and its input schema, by default the one in production."""
    if version is None:
        entry = production_version(spark, root)
    else:
        entry = model_versions(spark, root).where(F.col("model_version") == version).first()
    if entry is None:
        raise LookupError(f"no model version {version or 'in production'} under {root}")
    return load_model_once(spark, entry["model_uri"])
