"""The churn model end to end: training quality, scoring, persistence and request scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators import model as churn_model, training
from churnlens.plans import model_jobs, serving_jobs
from churnlens.plans.inputs import stored_snapshot

R = None  # the default reference date, as the registered jobs use


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return model_jobs.trained_model(spark, sf001, R)


def test_training_meets_acceptance(trained):
    m = trained.metrics
    assert m["feature_count"] == 18
    assert m["train_rows"] + m["valid_rows"] + m["test_rows"] > 0
    for k in ("valid_auc", "test_auc"):
        assert 0.0 <= m[k] <= 1.0
    assert m["test_auc"] > 0.5
    assert trained.params["maxIter"] == 250


def test_parts_are_stored_by_column(trained):
    assert all(name.endswith(".parquet") for name in trained.split.inputFiles()) and trained.split.inputFiles()


def test_run_is_recorded_beside_the_model(spark, trained):
    import json

    row = training.read_run_record(spark, trained.uri).first()
    assert json.loads(row["params"])["maxIter"] == 250
    assert row["test_rows"] == trained.metrics["test_rows"]
    assert row["valid_auc"] == pytest.approx(trained.metrics["valid_auc"])


def test_validation_curve_ends_at_valid_loss(trained):
    curve = training.validation_curve(trained)
    assert len(curve) == 250 and all(v > 0 for _, v in curve)
    assert curve[-1][1] == pytest.approx(trained.metrics["valid_logloss"], rel=1e-9)


def test_batch_scores_are_probabilities_and_reload_equal(spark, sf001, trained):
    scored = model_jobs.batch_score_job(spark, sf001, R)
    snap, _ = stored_snapshot(spark, sf001, R)
    assert scored.count() == snap.count()
    lo, hi = scored.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= lo <= hi <= 1.0
    both = model_jobs.model_roundtrip_job(spark, sf001, R)
    assert both.where(F.abs(F.col("churn_probability") - F.col("churn_probability_saved")) > 1e-12).count() == 0


def test_unseen_category_is_all_zeros(spark, trained):
    snap = trained.split.where("split = 'test'").limit(1).withColumn("city", F.lit("no such city"))
    vec = training.feature_rows(trained.model, snap).select("features").first()["features"].toArray()
    slots = [s for s in churn_model.category_slots(trained.model) if s[0] == "city"]
    assert len(vec) == 15 + len(churn_model.category_slots(trained.model))
    assert not any(vec[15 + s[2]] for s in slots)


def test_feature_vector_length(spark, sf001):
    slots = model_jobs.one_hot_encode_job(spark, sf001, R).count()
    sizes = model_jobs.feature_vector_job(spark, sf001, R).select(F.size("features").alias("n")).distinct().collect()
    assert [r["n"] for r in sizes] == [15 + slots]


def test_requests_score_like_the_batch(spark, sf001, trained):
    req = serving_jobs.predict_requests_job(spark, sf001, R)
    batch = model_jobs.batch_score_job(spark, sf001, R).groupBy("msno").agg(
        F.max("churn_probability").alias("hi"), F.min("churn_probability").alias("lo"))
    joined = req.where("found").join(batch, "msno")
    assert joined.where((F.col("churn_probability") < F.col("lo") - 1e-12)
                        | (F.col("churn_probability") > F.col("hi") + 1e-12)).count() == 0
    assert req.where(~F.col("found") & F.col("churn_probability").isNotNull()).count() == 0
    assert req.count() == spark.read.parquet(f"{sf001}/score_requests.parquet").count()


def test_missing_model_fails_clearly(spark, tmp_path):
    with pytest.raises(RuntimeError, match="cannot load the churn model"):
        churn_model.load_model(spark, str(tmp_path / "nothing"))


@pytest.fixture(scope="module")
def trained_larger(spark, data_root):
    import os

    return model_jobs.trained_model(spark, os.path.join(data_root, "sf0.1"), "2025-05-31")


def test_acceptance_on_the_larger_sample(trained_larger):
    """Held-out loss is judged from 5,000 training rows on: with fewer, 250 trees of depth 6 overfit."""
    m = trained_larger.metrics
    assert m["test_auc"] > 0.5
    train = trained_larger.split.where("split = 'train'")
    rate = train.agg(F.avg(F.col("is_churn").cast("double"))).first()[0]
    y = trained_larger.split.where("split = 'test'").toPandas()["is_churn"].astype(float)
    baseline = float(-(y * math.log(rate) + (1 - y) * math.log(1 - rate)).mean())
    assert m["test_logloss"] < baseline
    curve = training.validation_curve(trained_larger)
    assert curve[-1][1] < curve[0][1]


def test_risk_report_sections_agree(spark, sf001, trained):
    import json

    from churnlens.plans import report_jobs

    doc = json.loads(report_jobs.risk_report_job(spark, sf001, R).first()["report_json"])
    snap, _ = stored_snapshot(spark, sf001, R)
    total = snap.count()
    assert doc["kpis"]["total_users"] == total
    assert [b["risk_band"] for b in doc["risk_overview"]] == ["high", "medium", "low"]
    assert sum(b["count"] for b in doc["risk_overview"]) == total
    assert [f["flag"] for f in sorted(doc["behavior_flags"], key=lambda f: f["flag"])] == \
        ["had_cancel", "inactive_30d", "strong_drop"]
    probs = [w["churn_probability"] for w in doc["watchlist"]]
    assert len(probs) == 15 and probs == sorted(probs, reverse=True)
    for segment, k in (("gender", 4), ("city", 8), ("payment_method", 8)):
        rows = [s for s in doc["segments"] if s["segment"] == segment]
        assert 0 < len(rows) <= k
        assert abs(sum(s["pct"] for s in rows) - 100.0) < 0.05
