"""Streaming jobs over the prediction log, outcome feedback and scoring requests."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.dates import utc_hour
from churnlens.operators.keys import restrict_to
from churnlens.operators.serving import predict_requests
from churnlens.schemas import SERVICE_SCHEMAS
from churnlens.sources.raw import read_stream
from churnlens.streaming.common import compact_partials, read_partials, start_partials

# --- hourly prediction counts -------------------------------------------------

MONITOR_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("model_version", T.StringType()),
    T.StructField("predictions", T.LongType()), T.StructField("sum_probability", T.DoubleType()),
    T.StructField("positives", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def monitor_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy(utc_hour("created_at").alias("hour"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.sum("churn_probability").alias("sum_probability"),
        F.count_if(F.col("churn_label") == 1).alias("positives"),
    )


def start_prediction_monitor(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = read_stream(spark, source, SERVICE_SCHEMAS["prediction_log"], max_files_per_trigger)
    return start_partials(stream, out_root, checkpoint, monitor_partials, available_now)


def merge_monitor(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour", "model_version").agg(
        F.sum("predictions").alias("predictions"), F.sum("sum_probability").alias("sum_probability"),
        F.sum("positives").alias("positives"))


def compact_prediction_monitor(spark: SparkSession, out_root: str) -> int | None:
    return compact_partials(spark, out_root, MONITOR_SCHEMA, merge_monitor)


def prediction_monitor(spark: SparkSession, out_root: str) -> DataFrame:
    """Predictions, mean probability and positives per UTC hour and model version."""
    merged = merge_monitor(read_partials(spark, out_root, MONITOR_SCHEMA))
    return merged.select("hour", "model_version", "predictions",
                         (F.col("sum_probability") / F.col("predictions")).alias("mean_probability"),
                         "positives")


# --- feedback joined to the prediction it judges ------------------------------

FEEDBACK_JOIN_COLUMNS = ("feedback_id", "prediction_id", "msno", "snapshot_date", "actual_churn",
                         "churn_probability", "model_version")


def join_feedback(feedback: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Feedback rows with the linked prediction's score and version (NULL when unlinked).

    The log is first narrowed to the ids the feedback mentions, so a small
    batch of feedback never shuffles the whole log.
    """
    preds = restrict_to(prediction_log.select("prediction_id", "churn_probability", "model_version"),
                        feedback, "prediction_id").withColumn("_exists", F.lit(True))
    linked = feedback.where(F.col("prediction_id").isNotNull()).join(preds, "prediction_id", "left") \
        .withColumn("prediction_id", F.when(F.col("_exists"), F.col("prediction_id")))
    unlinked = feedback.where(F.col("prediction_id").isNull()).select(
        "*", F.lit(None).cast("double").alias("churn_probability"),
        F.lit(None).cast("string").alias("model_version"))
    return linked.select(*FEEDBACK_JOIN_COLUMNS).unionByName(unlinked.select(*FEEDBACK_JOIN_COLUMNS))


FEEDBACK_JOIN_SCHEMA = T.StructType([
    T.StructField("feedback_id", T.LongType()), T.StructField("prediction_id", T.LongType()),
    T.StructField("msno", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("actual_churn", T.ShortType()), T.StructField("churn_probability", T.DoubleType()),
    T.StructField("model_version", T.StringType()), T.StructField("batch_id", T.LongType()),
])


def start_feedback_join(spark: SparkSession, source: str, prediction_log: DataFrame, out_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Join each micro-batch of feedback to the fixed log, one output folder per batch."""
    stream = read_stream(spark, source, SERVICE_SCHEMAS["label_feedback"], max_files_per_trigger)
    return start_partials(stream, out_root, checkpoint, lambda b: join_feedback(b, prediction_log),
                          available_now)


def joined_feedback(spark: SparkSession, out_root: str) -> DataFrame:
    return read_partials(spark, out_root, FEEDBACK_JOIN_SCHEMA).drop("batch_id")


# --- scoring requests as they arrive ---------------------------------------------

SCORED_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("msno", T.StringType()),
    T.StructField("found", T.BooleanType()), T.StructField("churn_probability", T.DoubleType()),
    T.StructField("churn_prediction", T.IntegerType()), T.StructField("model_uri", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def start_score_requests(spark: SparkSession, source: str, store: DataFrame, model: PipelineModel,
                         model_uri: str, prefix: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Score each micro-batch of requests against the fixed store and model."""
    stream = read_stream(spark, source, SERVICE_SCHEMAS["score_requests"], max_files_per_trigger)
    return start_partials(stream, out_root, checkpoint,
                          lambda b: predict_requests(b, store, model, model_uri, prefix), available_now)


def scored_requests(spark: SparkSession, out_root: str) -> DataFrame:
    return read_partials(spark, out_root, SCORED_REQUEST_SCHEMA).drop("batch_id")
