"""Scoring tables of requests from the online store, as the prediction service does."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.scoring import churn_decision
from churnlens.operators.keys import restrict_to
from churnlens.operators.model import score
from churnlens.operators.online import DEFAULT_PREFIX, decode_records


def predict_requests(requests: DataFrame, store: DataFrame, model: PipelineModel, model_uri: str,
                     prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One row per request: found by exact key, probability and decision when found.

    Each distinct requested key is decoded and scored once, then joined back to
    the requests, so popular users asked about many times cost one score.
    """
    keyed = requests.withColumn("key", F.concat(F.lit(prefix), F.col("msno")))
    decoded = decode_records(restrict_to(store, keyed, "key"), prefix).withColumn("key", F.concat(F.lit(prefix), F.col("msno")))
    scores = score(model, decoded, keep=("key",)).select(
        "key", "churn_probability", F.lit(True).alias("_found"))
    return keyed.join(scores, "key", "left").select(
        "request_id",
        "msno",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        "churn_probability",
        churn_decision("churn_probability").alias("churn_prediction"),
        F.lit(model_uri).alias("model_uri"),
    )
