"""Online store and request scoring jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import model as churn_model, online, serving
from churnlens.operators.explain import explain_predictions
from churnlens.plans.inputs import service_table, stored_snapshot
from churnlens.plans.model_jobs import trained_model
from churnlens.sources.storage import publish_version, read_current
from churnlens.workspace import new_run_path

log = logging.getLogger("churnlens")


def publish_features(spark: SparkSession, snapshot: DataFrame, store_root: str,
                     prefix: str = online.DEFAULT_PREFIX, keep_absent: bool = True) -> tuple[DataFrame, int]:
    """Upsert every snapshot user's record into the store at ``store_root``.

    Refuses an empty snapshot. Keys of users absent from the snapshot keep
    their maps, or leave the store if ``keep_absent`` is false. The new store is published as a new version, so readers never
    see a half-written store. Returns the store and the records written.
    """
    if snapshot.isEmpty():
        raise ValueError("the snapshot is empty; nothing to publish")
    seen = Observation()
    records = online.encode_records(snapshot, prefix).observe(seen, F.count(F.lit(1)).alias("records"))
    store = read_current(spark, store_root, online.STORE_SCHEMA).where(F.lit(keep_absent))
    report = publish_version(spark, online.upsert(store, records), store_root)
    written = int(seen.get.get("records", 0))
    log.info("published %d feature records; store now holds %d keys", written, report.rows)
    return read_current(spark, store_root, online.STORE_SCHEMA), written


def _fresh_store(spark: SparkSession, data_dir: str, reference_date=None,
                 prefix: str = online.DEFAULT_PREFIX) -> DataFrame:
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    store, _ = publish_features(spark, snap, new_run_path(spark, "online_store"), prefix)
    return store


def publish_online_features_job(spark: SparkSession, data_dir: str, reference_date=None,
                                store_root: str | None = None, prefix: str = online.DEFAULT_PREFIX) -> DataFrame:
    """The online store after upserting the snapshot (an empty store by default)."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    store, _ = publish_features(spark, snap, store_root or new_run_path(spark, "online_store"), prefix)
    return store


def feature_lookup_job(spark: SparkSession, data_dir: str, reference_date=None,
                       prefix: str = online.DEFAULT_PREFIX) -> DataFrame:
    """Scoring requests with the stored record they find, if any."""
    store = _fresh_store(spark, data_dir, reference_date, prefix)
    return online.lookup(service_table(spark, data_dir, "score_requests"), store, prefix)


def kv_decode_job(spark: SparkSession, data_dir: str, reference_date=None,
                  prefix: str = online.DEFAULT_PREFIX) -> DataFrame:
    """Stored feature maps decoded back into typed model features."""
    return online.decode_records(_fresh_store(spark, data_dir, reference_date, prefix), prefix)


def predict_requests_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250,
                         prefix: str = online.DEFAULT_PREFIX) -> DataFrame:
    """Every scoring request scored from stored features with the saved model."""
    store = _fresh_store(spark, data_dir, reference_date, prefix)
    uri = trained_model(spark, data_dir, reference_date, num_trees).uri
    model, _ = churn_model.load_model_once(spark, uri)
    requests = service_table(spark, data_dir, "score_requests")
    return serving.predict_requests(requests, store, model, uri, prefix)


def explain_predictions_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250,
                            prefix: str = online.DEFAULT_PREFIX) -> DataFrame:
    """The stored features behind each request's score, with what each one added to it."""
    store = _fresh_store(spark, data_dir, reference_date, prefix)
    model, _ = churn_model.load_model_once(spark, trained_model(spark, data_dir, reference_date, num_trees).uri)
    return explain_predictions(service_table(spark, data_dir, "score_requests"), store, model, prefix)
