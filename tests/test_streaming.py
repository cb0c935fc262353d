"""Streams resume from their checkpoints without losing or doubling rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.operators.features import log_features
from churnlens.sources.typed import typed_table
from churnlens.streaming import logs, predictions
from churnlens.streaming.common import run_to_end

from tests.helpers import assert_same_rows

R = "2025-05-31"


@pytest.fixture(scope="module")
def chunks(sf001, tmp_path_factory):
    """The log table cut into four files in stored order."""
    table = pq.read_table(os.path.join(sf001, "user_logs.parquet"))
    folder = tmp_path_factory.mktemp("log_chunks")
    step = -(-table.num_rows // 4)
    paths = []
    for i in range(4):
        p = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _feed(chunks, folder, upto):
    folder.mkdir(exist_ok=True)
    for p in chunks[:upto]:
        target = folder / p.name
        if not target.exists():
            shutil.copy(p, target)


def test_log_features_resume(spark, sf001, chunks, tmp_path):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(chunks, source, 2)
    run_to_end(logs.start_log_features(spark, str(source), R, out, ck, max_files_per_trigger=1))
    _feed(chunks, source, 4)
    run_to_end(logs.start_log_features(spark, str(source), R, out, ck, max_files_per_trigger=1))
    expected = log_features(spark.read.parquet(os.path.join(sf001, "user_logs.parquet")), R)
    assert_same_rows(logs.streamed_log_features(spark, out, R), expected.toPandas())


def test_compaction_keeps_results(spark, sf001, chunks, tmp_path):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(chunks, source, 2)
    run_to_end(logs.start_log_features(spark, str(source), R, out, ck, max_files_per_trigger=1))
    assert logs.compact_log_features(spark, out) == 1
    _feed(chunks, source, 4)
    run_to_end(logs.start_log_features(spark, str(source), R, out, ck, max_files_per_trigger=1))
    expected = log_features(spark.read.parquet(os.path.join(sf001, "user_logs.parquet")), R)
    assert_same_rows(logs.streamed_log_features(spark, out, R), expected.toPandas())
    assert logs.compact_log_features(spark, out) == 3
    assert_same_rows(logs.streamed_log_features(spark, out, R), expected.toPandas())


def test_daily_listening_resume_and_replay(spark, sf001, chunks, tmp_path):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(chunks, source, 1)
    run_to_end(logs.start_daily_listening(spark, str(source), out, ck))
    first = logs.daily_listening(spark, out).toPandas()
    # Running again with nothing new changes nothing.
    run_to_end(logs.start_daily_listening(spark, str(source), out, ck))
    assert_same_rows(logs.daily_listening(spark, out), first)
    _feed(chunks, source, 4)
    run_to_end(logs.start_daily_listening(spark, str(source), out, ck))
    logs.compact_daily_listening(spark, out)
    got = logs.daily_listening(spark, out)
    raw = spark.read.parquet(os.path.join(sf001, "user_logs.parquet"))
    assert got.agg(F.sum("rows")).first()[0] == logs.daily_partials(raw).agg(F.sum("rows")).first()[0]


def test_ingest_resume_keeps_every_row_once(spark, sf001, chunks, tmp_path):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(chunks, source, 3)
    run_to_end(logs.ingest_logs(spark, str(source), out, ck, max_files_per_trigger=2))
    _feed(chunks, source, 4)
    run_to_end(logs.ingest_logs(spark, str(source), out, ck, max_files_per_trigger=2))
    expected = typed_table(spark.read.parquet(os.path.join(sf001, "user_logs.parquet")), "user_logs")
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


def test_quality_counts_have_every_check(spark, tmp_path, chunks):
    source, out, ck = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ck")
    _feed(chunks, source, 1)
    run_to_end(logs.start_log_quality(spark, str(source), out, ck))
    names = [r["check_name"] for r in logs.log_quality(spark, out).collect()]
    assert names == list(logs.QUALITY_CHECKS)
    assert [r["rows"] for r in logs.log_quality(spark, str(tmp_path / "never")).collect()] == [0] * 6


def test_feedback_join_matches_batch_link(spark, sf001, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    plog = spark.read.parquet(os.path.join(sf001, "prediction_log.parquet"))
    run_to_end(predictions.start_feedback_join(spark, os.path.join(sf001, "label_feedback.parquet"), plog, out, ck))
    batch = predictions.join_feedback(spark.read.parquet(os.path.join(sf001, "label_feedback.parquet")), plog)
    assert_same_rows(predictions.joined_feedback(spark, out), batch.toPandas())


def test_online_refresh_matches_full_publish(spark, sf001, chunks, tmp_path):
    """Logs arrive with a restart and a compaction in between, payments in one go."""
    from churnlens.operators.online import decode_records, encode_records
    from churnlens.operators.snapshot import build_snapshot
    from churnlens.plans.inputs import raw_tables
    from churnlens.schemas import RAW_SCHEMAS
    from churnlens.sources.raw import read_stream, table_path
    from churnlens.streaming import refresh

    t = raw_tables(spark, sf001)
    nothing = F.lit(False)
    base, _ = build_snapshot(t["churn_labels"], t["members"], t["payment_txns"].where(nothing),
                             t["user_logs"].where(nothing), R)
    source, root = tmp_path / "in", str(tmp_path / "refresh")
    for upto in (2, 4):
        _feed(chunks, source, upto)
        arrivals = read_stream(spark, str(source), RAW_SCHEMAS["user_logs"], max_files_per_trigger=1)
        run_to_end(refresh.start_refresh(spark, refresh.LISTENING, arrivals, R, root, f"{root}/logs_seen", "p:"))
        if upto == 2:
            refresh.compact_refresh(spark, refresh.LISTENING, root)
    arrivals = read_stream(spark, table_path(sf001, "payment_txns"), RAW_SCHEMAS["payment_txns"])
    run_to_end(refresh.start_refresh(spark, refresh.PAYMENTS, arrivals, R, root, f"{root}/payments_seen", "p:"))
    got = decode_records(refresh.refreshed_store(spark, encode_records(base, "p:"), root), "p:")
    snap, _ = build_snapshot(t["churn_labels"], t["members"], t["payment_txns"], t["user_logs"], R)
    assert_same_rows(got, decode_records(encode_records(snap, "p:"), "p:").toPandas())
