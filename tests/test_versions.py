"""Stored versions survive stops and later runs; number text is read strictly. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators.approx import segment_users
from churnlens.operators.metrics import approx_roc_auc, roc_auc
from churnlens.operators.online import STORE_SCHEMA, decode_records
from churnlens.plans import model_jobs
from churnlens.sources.raw import read_feed
from churnlens.sources.storage import current_pointer, move_pointer, publish_version, read_current


def test_a_stopped_pointer_write_keeps_the_version_before(spark, tmp_path):
    root = str(tmp_path / "store")
    publish_version(spark, spark.range(3), root)
    publish_version(spark, spark.range(5), root)
    (tmp_path / "store" / "_current" / "_temporary").mkdir()
    assert read_current(spark, root, "id long").count() == 5
    assert read_current(spark, str(tmp_path / "none"), "id long").count() == 0


def test_a_pointer_whose_first_write_stopped_is_empty(spark, tmp_path):
    (tmp_path / "p" / "_temporary").mkdir(parents=True)
    assert current_pointer(spark, str(tmp_path / "p")) is None
    move_pointer(spark, str(tmp_path / "p"), path="x")
    assert current_pointer(spark, str(tmp_path / "p"))["path"] == "x"


def test_each_training_keeps_its_own_scores(spark, sf0001):
    def scores(date):
        rows = model_jobs.batch_score_job(spark, sf0001, date, num_trees=2)
        return sorted((r.msno, r.churn_probability) for r in rows.collect())

    before = scores("2025-05-31")
    first = model_jobs.current_model_path(spark)
    scores("2025-04-27")
    assert scores("2025-05-31") == before and model_jobs.current_model_path(spark) != first


def test_counters_written_as_decimals(spark, tmp_path):
    header = "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs"
    (tmp_path / "logs.csv").write_text(f"{header}\nu,20250401,3.0,4,5f,1.5,NA,-2,7.25\n")
    row = read_feed(spark, str(tmp_path / "logs.csv"), "user_logs", "csv").first()
    assert list(row)[2:] == [3, 4, None, 1.5, None, -2, 7.25]


def test_text_with_a_type_suffix_is_no_number(spark):
    store = spark.createDataFrame([("features:u", {"total_tracks_30d": "5f"})], STORE_SCHEMA)
    name = next(c for c in decode_records(store).columns if c != "msno")
    store = spark.createDataFrame([("features:u", {name: "5f"})], STORE_SCHEMA)
    with pytest.raises(Exception, match="non-numeric"):
        decode_records(store).collect()


def test_no_labelled_rows_count_as_zero(spark):
    rows = spark.createDataFrame([], "is_churn int, churn_probability double")
    for row in (roc_auc(rows).first(), approx_roc_auc(rows).first()):
        assert (row.auc, row.positives, row.negatives) == (None, 0, 0)


def test_segments_are_named_by_their_column(spark):
    members = spark.createDataFrame([("u", 1, "male")], "msno string, city long, gender string")
    payments = spark.createDataFrame([("u", 41)], "msno string, payment_method_id long")
    found = {(r.segment, r.value, r.users) for r in segment_users(members, payments).collect()}
    assert ("payment_method_id", "41", 1) in found and len(found) == 3
