"""Canonical schemas and feature lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feeds as they arrive: dates are YYYYMMDD text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "churn_labels": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("is_churn", T.ByteType()),
    ]),
    "members": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("city", T.LongType()),
        T.StructField("bd", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registered_via", T.LongType()),
        T.StructField("registration_init_time", T.StringType()),
    ]),
    "payment_txns": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("payment_method_id", T.LongType()),
        T.StructField("payment_plan_days", T.LongType()),
        T.StructField("plan_list_price", T.DoubleType()),
        T.StructField("actual_amount_paid", T.DoubleType()),
        T.StructField("is_auto_renew", T.ByteType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("membership_expire_date", T.StringType()),
        T.StructField("is_cancel", T.ByteType()),
    ]),
    "user_logs": T.StructType([
        T.StructField("msno", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("num_25", T.IntegerType()),
        T.StructField("num_50", T.IntegerType()),
        T.StructField("num_75", T.IntegerType()),
        T.StructField("num_985", T.IntegerType()),
        T.StructField("num_100", T.IntegerType()),
        T.StructField("num_unq", T.IntegerType()),
        T.StructField("total_secs", T.DoubleType()),
    ]),
}

# Service logs, already typed.
SERVICE_SCHEMAS: dict[str, T.StructType] = {
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("msno", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("request_source", T.StringType()),
    ]),
    "prediction_log": T.StructType([
        T.StructField("prediction_id", T.LongType()),
        T.StructField("msno", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("churn_label", T.ShortType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("request_source", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "label_feedback": T.StructType([
        T.StructField("feedback_id", T.LongType()),
        T.StructField("prediction_id", T.LongType()),
        T.StructField("msno", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("actual_churn", T.ShortType()),
        T.StructField("feedback_date", T.DateType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
}

RAW_TABLES = ("churn_labels", "members", "payment_txns", "user_logs")

# YYYYMMDD text columns of each raw feed, parsed to DATE by ingestion.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "churn_labels": (),
    "members": ("registration_init_time",),
    "payment_txns": ("transaction_date", "membership_expire_date"),
    "user_logs": ("date",),
}

LOG_COUNTERS = ("num_25", "num_50", "num_75", "num_985", "num_100")

# Model input order: the numeric features, then the categorical ones.
NUMERIC_FEATURES = (
    "age",
    "listen_days_7d",
    "listen_days_14d",
    "listen_days_30d",
    "num_25_30d",
    "num_50_30d",
    "num_100_30d",
    "total_secs_30d",
    "completion_ratio_30d",
    "engagement_drop_ratio",
    "days_since_last_listen",
    "transaction_count",
    "service_months",
    "latest_is_auto_renew",
    "had_cancel",
)
CATEGORICAL_FEATURES = ("city", "gender", "dominant_payment_method")
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

LOG_FEATURES = (
    "listen_days_7d",
    "listen_days_14d",
    "listen_days_30d",
    "num_25_30d",
    "num_50_30d",
    "num_100_30d",
    "total_secs_30d",
    "completion_ratio_30d",
    "engagement_drop_ratio",
    "days_since_last_listen",
)
TRANSACTION_FEATURES = (
    "transaction_count",
    "service_months",
    "had_cancel",
    "latest_is_auto_renew",
    "dominant_payment_method",
)
MEMBER_FEATURES = ("city", "age", "gender")

# Column order of a stored snapshot.
SNAPSHOT_COLUMNS = ("msno", "is_churn", "snapshot_date") + NUMERIC_FEATURES + CATEGORICAL_FEATURES

UNKNOWN = "unknown"

# A whole number or decimal as text. A cast alone would also take a type suffix, as in 5f or 149d.
NUMBER_TEXT = r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"
