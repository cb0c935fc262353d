"""Shared inputs of the jobs: raw tables and the stored feature snapshot."""

from __future__ import annotations

import datetime as dt
import logging
import threading

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.snapshot import build_point_in_time_snapshot, build_snapshot
from churnlens.sources.storage import write_counted
from churnlens.schemas import RAW_TABLES
from churnlens.sources.raw import load_raw_tables, load_service_table
from churnlens.workspace import checkpoint_root, new_run_path

log = logging.getLogger("churnlens")

_lock = threading.Lock()
_stored: dict[tuple, tuple[str, dt.date]] = {}


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return load_raw_tables(spark, data_dir, RAW_TABLES)


def service_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return load_service_table(spark, data_dir, table)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def store_snapshot(spark: SparkSession, data_dir: str, reference_date=None, path: str | None = None,
                   point_in_time: bool = False) -> tuple[DataFrame, dt.date, int]:
    """Build the snapshot, write it (replacing anything at ``path``) and read it back.

    Returns the stored snapshot, its reference date and the rows written.
    """
    t = raw_tables(spark, data_dir)
    r = as_date(reference_date)
    if point_in_time:
        if r is None:
            raise ValueError("a point-in-time snapshot needs an explicit reference date")
        snap = build_point_in_time_snapshot(t["churn_labels"], t["members"], t["payment_txns"],
                                            t["user_logs"], r)
    else:
        snap, r = build_snapshot(t["churn_labels"], t["members"], t["payment_txns"],
                                 t["user_logs"], r)
    path = path or new_run_path(spark, "feature_snapshot")
    report = write_counted(snap, path)
    log.info("feature snapshot at %s: %d rows written to %s", r, report.rows, path)
    return spark.read.parquet(path), r, report.rows


def stored_snapshot(spark: SparkSession, data_dir: str, reference_date=None,
                    point_in_time: bool = False) -> tuple[DataFrame, dt.date]:
    """The snapshot for ``data_dir`` at ``reference_date``, built once per session.

    Jobs that consume the snapshot (reports, training, publishing) read the
    stored copy, so the feature plan runs once however many jobs follow.
    """
    key = (checkpoint_root(spark), data_dir, as_date(reference_date), point_in_time,
           spark.sparkContext.applicationId)
    with _lock:
        hit = _stored.get(key)
    if hit is not None:
        return spark.read.parquet(hit[0]), hit[1]
    path = new_run_path(spark, "feature_snapshot")
    df, r, _ = store_snapshot(spark, data_dir, reference_date, path, point_in_time)
    with _lock:
        _stored[key] = (path, r)
    return df, r


_unfilled: dict[tuple, str] = {}


def stored_unfilled_labelled(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Labelled snapshot rows before the final fill (NULL where a user lacks a source).

    Imputation fits read it several times, so it is written once per session
    and read back rather than recomputed from the raw feeds on every pass.
    """
    from pyspark.sql import functions as F

    from churnlens.operators.features import resolve_reference_date
    from churnlens.operators.snapshot import join_features

    t = raw_tables(spark, data_dir)
    r = as_date(reference_date) or resolve_reference_date(t["payment_txns"], t["user_logs"])
    key = (checkpoint_root(spark), data_dir, r, spark.sparkContext.applicationId)
    with _lock:
        hit = _unfilled.get(key)
    if hit is None:
        rows = join_features(t["churn_labels"], t["members"], t["payment_txns"], t["user_logs"], r)
        hit = new_run_path(spark, "unfilled_snapshot")
        write_counted(rows.where(F.col("is_churn").isNotNull()), hit)
        with _lock:
            _unfilled[key] = hit
    return spark.read.parquet(hit)
