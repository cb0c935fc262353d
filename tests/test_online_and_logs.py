"""Online store upserts and exact lookups; reruns of the log and history writers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import online
from churnlens.plans import serving_jobs
from churnlens.plans.inputs import stored_snapshot

R = "2025-05-31"


@pytest.fixture(scope="module")
def snapshot(spark, sf001):
    snap, _ = stored_snapshot(spark, sf001, R)
    return snap


def test_upsert_keeps_absent_keys(spark, snapshot, tmp_path):
    root = str(tmp_path / "store")
    old = spark.createDataFrame([("p:gone", {"age": "1.0"})], online.STORE_SCHEMA)
    from churnlens.sources.storage import publish_version
    publish_version(spark, old, root)
    store, written = serving_jobs.publish_features(spark, snapshot, root, "p:")
    assert written == snapshot.select("msno").distinct().count()
    assert store.count() == written + 1
    assert store.where("key = 'p:gone'").count() == 1
    with pytest.raises(ValueError, match="empty"):
        serving_jobs.publish_features(spark, snapshot.limit(0), root, "p:")


def test_lookup_matches_keys_exactly(spark, snapshot):
    store = online.encode_records(snapshot, "p:")
    some = snapshot.select("msno").first()["msno"]
    # Requests made up for the test: the exact key, a padded, a lower-cased and an empty one.
    requests = spark.createDataFrame(
        [(1, some), (2, f" {some}"), (3, some.lower()), (4, ""), (1, some)], "request_id long, msno string")
    found = {(r["request_id"], r["msno"]): r["found"] for r in online.lookup(requests, store, "p:").collect()}
    assert found[(1, some)] is True
    assert not found[(2, f" {some}")] and not found[(4, "")]
    if some.lower() != some:
        assert not found[(3, some.lower())]
    assert online.lookup(requests, store, "p:").count() == 5


def test_effects_are_score_differences(spark, sf001):
    from churnlens.operators.explain import typical_values
    from churnlens.operators.model import score
    from churnlens.plans.model_jobs import trained_model

    got = serving_jobs.explain_predictions_job(spark, sf001, R, num_trees=3).toPandas()
    assert (got.groupby("request_id")["effect_rank"].agg(sorted).map(tuple) == tuple(range(1, 19))).all()
    assert got["effect"].abs().max() > 0
    strongest = got.loc[got["effect"].abs().idxmax()]
    model = trained_model(spark, sf001, R, num_trees=3).model
    typical = typical_values(model)
    assert len(typical) == 18
    same = [str(typical[f]) == v for f, v in zip(got["feature"], got["value"])]
    assert any(same) and (got["effect"][same] == 0).all()
    user = online.decode_records(serving_jobs.publish_online_features_job(spark, sf001, R)) \
        .where(F.col("msno") == strongest["msno"])
    changed = user.withColumn(strongest["feature"], F.lit(typical[strongest["feature"]]))
    before, after = (score(model, rows).first()["churn_probability"] for rows in (user, changed))
    assert before - after == pytest.approx(strongest["effect"], abs=1e-12)
