"""Properties every result must satisfy, and invariance to partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics, online, report
from churnlens.operators.ranking import rank_rows
from churnlens.plans.inputs import stored_snapshot
from churnlens.schemas import MODEL_FEATURES

R = "2025-05-31"


@pytest.fixture(scope="module")
def snapshot(spark, sf001):
    snap, _ = stored_snapshot(spark, sf001, R)
    return snap


def test_one_row_per_label_row_and_no_nulls(spark, sf001, snapshot):
    labels = spark.read.parquet(f"{sf001}/churn_labels.parquet")
    members = spark.read.parquet(f"{sf001}/members.parquet")
    expected = labels.join(members.select("msno"), "msno", "left").count()
    assert snapshot.count() == expected
    nulls = snapshot.select([F.count_if(F.col(c).isNull()).alias(c) for c in MODEL_FEATURES]).first()
    assert all(v == 0 for v in nulls)


def test_window_counts_are_nested(snapshot):
    bad = snapshot.where((F.col("listen_days_7d") > F.col("listen_days_14d"))
                         | (F.col("listen_days_14d") > F.col("listen_days_30d"))
                         | (F.col("listen_days_30d") > 30))
    assert bad.count() == 0


def test_band_counts_sum_to_rows(snapshot):
    scored = report.with_stand_in_scores(snapshot)
    overview = report.risk_overview(scored).collect()
    assert [r["risk_band"] for r in overview] == ["high", "medium", "low"]
    assert sum(r["count"] for r in overview) == snapshot.count()


@pytest.mark.parametrize("target_rows", [1_000_000, 37])
def test_ranking_is_a_permutation_by_score(snapshot, target_rows):
    scored = report.with_stand_in_scores(snapshot)
    ranked = report.risk_ranking(scored, target_rows=target_rows).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert ranked["churn_probability"].is_monotonic_decreasing


def test_ranking_splits_a_hot_tie(spark):
    # A third of the rows share one score; the ranking must still be exact.
    rows = [(f"u{i}", 0.5 if i % 3 == 0 else i / 1000.0) for i in range(3000)]
    df = spark.createDataFrame(rows, "msno string, churn_probability double")
    ranked = rank_rows(df, "churn_probability", target_rows=200).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 3001))
    assert ranked["churn_probability"].is_monotonic_decreasing


def test_auc_exact_across_buckets(snapshot):
    scored = report.with_stand_in_scores(snapshot).where(F.col("is_churn").isNotNull())
    one = metrics.roc_auc(scored).first()["auc"]
    many = metrics.roc_auc(scored, target_rows=3).first()["auc"]
    assert one == pytest.approx(many, abs=1e-12)


def test_encode_then_decode_returns_features(spark, snapshot):
    records = online.encode_records(snapshot, "k:")
    decoded = online.decode_records(records, "k:")
    single = snapshot.groupBy("msno").count().where("count = 1").select("msno")
    expected = snapshot.join(single, "msno").select("msno", *MODEL_FEATURES)
    got = decoded.join(single, "msno").select("msno", *MODEL_FEATURES)
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_repartitioning_changes_nothing(snapshot):
    scored = report.with_stand_in_scores(snapshot)
    a = report.segment_distribution(scored).union(
        report.risk_overview(scored).selectExpr("'bands'", "risk_band", "risk_band", "count", "pct"))
    b_scored = report.with_stand_in_scores(snapshot.repartition(7, "city"))
    b = report.segment_distribution(b_scored).union(
        report.risk_overview(b_scored).selectExpr("'bands'", "risk_band", "risk_band", "count", "pct"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_utc_day_and_hour_ignore_session_zone(spark):
    import datetime as dt

    from churnlens.functions.dates import utc_date, utc_hour

    # 23:30 UTC is already the next day in a zone east of UTC.
    instant = dt.datetime(2025, 5, 20, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(utc_date("ts").alias("d"), F.unix_micros(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["d"] == dt.date(2025, 5, 20)
    expected = dt.datetime(2025, 5, 20, 23, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    assert row["h"] == int(expected)
