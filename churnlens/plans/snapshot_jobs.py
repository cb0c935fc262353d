"""Feature jobs: reference date, per-source features and the stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import features
from churnlens.operators.snapshot import point_in_time_inputs
from churnlens.plans.inputs import as_date, raw_tables, store_snapshot
from churnlens.operators.features import resolve_reference_date


def _resolve(t: dict[str, DataFrame], reference_date):
    r = as_date(reference_date)
    return r if r is not None else resolve_reference_date(t["payment_txns"], t["user_logs"])


def reference_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default snapshot date: the latest parsed payment, expiry or log date."""
    t = raw_tables(spark, data_dir)
    return features.reference_date(t["payment_txns"], t["user_logs"])


def member_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, age and gender features for every member row."""
    return features.member_features(raw_tables(spark, data_dir)["members"])


def log_features_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """The ten listening features per user (default date: the resolved reference date)."""
    t = raw_tables(spark, data_dir)
    return features.log_features(t["user_logs"], _resolve(t, reference_date))


def transaction_features_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Payment features per user (default date: the resolved reference date)."""
    t = raw_tables(spark, data_dir)
    return features.transaction_features(t["payment_txns"], _resolve(t, reference_date))


def feature_snapshot_job(spark: SparkSession, data_dir: str, reference_date=None,
                         output_path: str | None = None) -> DataFrame:
    """Build the snapshot, replace the stored one and return what was stored."""
    df, _, _ = store_snapshot(spark, data_dir, reference_date, output_path)
    return df


def point_in_time_snapshot_job(spark: SparkSession, data_dir: str, reference_date="2025-05-31",
                               output_path: str | None = None) -> DataFrame:
    """The snapshot at a date from payments and logs dated on or before it."""
    df, _, _ = store_snapshot(spark, data_dir, reference_date, output_path, point_in_time=True)
    return df


__all__ = [
    "feature_snapshot_job",
    "log_features_job",
    "member_features_job",
    "point_in_time_inputs",
    "point_in_time_snapshot_job",
    "reference_date_job",
    "transaction_features_job",
]
