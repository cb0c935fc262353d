"""Streaming jobs run over a stored table until it is consumed, then read back.

Each job streams one table in its stored order with an available-now
trigger, keeps its checkpoint under a fresh run folder and returns the final
result. Pointing the same source, output and checkpoint at a live folder with
a processing-time trigger runs the same job continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import model as churn_model
from churnlens.operators.online import DEFAULT_PREFIX, decode_records
from churnlens.operators.snapshot import build_snapshot
from churnlens.plans.inputs import as_date, raw_tables, service_table
from churnlens.plans.model_jobs import trained_model
from churnlens.plans.serving_jobs import _fresh_store, publish_features
from churnlens.operators.features import resolve_reference_date
from churnlens.sources.raw import read_stream, table_path
from churnlens.schemas import RAW_SCHEMAS
from churnlens.streaming import lapses, logs, predictions, refresh
from churnlens.streaming.common import run_to_end
from churnlens.workspace import new_run_path


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening logs appended to the typed log table as they arrive."""
    out, ck = _paths(spark, "stream_log_ingest")
    run_to_end(logs.ingest_logs(spark, table_path(data_dir, "user_logs"), out, ck))
    return spark.read.parquet(out)


def stream_daily_listening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user daily listening totals kept current as logs arrive, late rows included."""
    out, ck = _paths(spark, "stream_daily_listening")
    run_to_end(logs.start_daily_listening(spark, table_path(data_dir, "user_logs"), out, ck))
    return logs.daily_listening(spark, out)


def _reference_date(spark: SparkSession, data_dir: str, reference_date):
    r = as_date(reference_date)
    if r is None:
        t = raw_tables(spark, data_dir)
        r = resolve_reference_date(t["payment_txns"], t["user_logs"])
    return r


def stream_log_features_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """The ten listening features at a fixed date, maintained while logs stream in."""
    r = _reference_date(spark, data_dir, reference_date)
    out, ck = _paths(spark, "stream_log_features")
    run_to_end(logs.start_log_features(spark, table_path(data_dir, "user_logs"), r, out, ck))
    return logs.streamed_log_features(spark, out, r)


def stream_log_quality_job(spark: SparkSession, data_dir: str, future_cutoff: str = logs.DEFAULT_FUTURE_CUTOFF
                           ) -> DataFrame:
    """Counts of incoming log rows failing each quality check."""
    out, ck = _paths(spark, "stream_log_quality")
    run_to_end(logs.start_log_quality(spark, table_path(data_dir, "user_logs"), out, ck, future_cutoff))
    return logs.log_quality(spark, out)


def stream_lapse_alerts_job(spark: SparkSession, data_dir: str, last_day="2025-05-31") -> DataFrame:
    """Listeners who fell silent for 30 days, found while the logs arrive, and when they came back."""
    out, ck = _paths(spark, "stream_lapse_alerts")
    run_to_end(lapses.start_lapse_alerts(spark, table_path(data_dir, "user_logs"), as_date(last_day), out, ck))
    return lapses.lapse_alerts(spark, out)


def stream_prediction_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions per UTC hour and model version as the log grows."""
    out, ck = _paths(spark, "stream_prediction_monitor")
    run_to_end(predictions.start_prediction_monitor(spark, table_path(data_dir, "prediction_log"), out, ck))
    return predictions.prediction_monitor(spark, out)


def stream_feedback_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving outcome feedback joined to the logged prediction it judges."""
    out, ck = _paths(spark, "stream_feedback_join")
    run_to_end(predictions.start_feedback_join(
        spark, table_path(data_dir, "label_feedback"), service_table(spark, data_dir, "prediction_log"), out, ck))
    return predictions.joined_feedback(spark, out)


def stream_score_requests_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250,
                              prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Scoring requests scored as they arrive from stored features and the saved model."""
    store = _fresh_store(spark, data_dir, reference_date, prefix)
    uri = trained_model(spark, data_dir, reference_date, num_trees).uri
    model, _ = churn_model.load_model_once(spark, uri)
    out, ck = _paths(spark, "stream_score_requests")
    run_to_end(predictions.start_score_requests(
        spark, table_path(data_dir, "score_requests"), store, model, uri, prefix, out, ck))
    return predictions.scored_requests(spark, out)


def _refresh(spark: SparkSession, data_dir: str, reference_date, feeds: dict, prefix: str) -> DataFrame:
    """The store published without the rows of ``feeds``, after these have arrived as streams."""
    root = new_run_path(spark, "stream_refresh")
    t = raw_tables(spark, data_dir)
    known = {name: rows.where(F.lit(name not in feeds)) for name, rows in t.items()}
    snapshot, r = build_snapshot(t["churn_labels"], t["members"], known["payment_txns"], known["user_logs"], reference_date)
    base, _ = publish_features(spark, snapshot, f"{root}/store", prefix)
    for name, feed in feeds.items():
        arrivals = read_stream(spark, table_path(data_dir, name), RAW_SCHEMAS[name])
        run_to_end(refresh.start_refresh(spark, feed, arrivals, r, root, f"{root}/{feed.name}/checkpoint", prefix))
    return refresh.refreshed_store(spark, base, root)


def stream_online_refresh_job(spark: SparkSession, data_dir: str, reference_date=None,
                              prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Online records kept current for the users whose logs or payments arrive, batch by batch."""
    r = _reference_date(spark, data_dir, reference_date)
    return _refresh(spark, data_dir, r, {"user_logs": refresh.LISTENING, "payment_txns": refresh.PAYMENTS}, prefix)


def stream_payment_refresh_job(spark: SparkSession, data_dir: str, reference_date="2025-05-31",
                               prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The payment features of every online record, kept current as payments arrive."""
    store = _refresh(spark, data_dir, as_date(reference_date), {"payment_txns": refresh.PAYMENTS}, prefix)
    return decode_records(store, prefix, dated=True).select(
        "msno", "snapshot_date", "listen_days_30d", "transaction_count", "service_months", "latest_is_auto_renew",
        "had_cancel", "dominant_payment_method")
