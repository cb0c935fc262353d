"""The physical plans keep the shapes that matter at scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from churnlens.operators import online, report
from churnlens.operators.features import log_features, transaction_features
from churnlens.operators.snapshot import build_snapshot
from churnlens.plans.inputs import raw_tables, stored_snapshot

R = dt.date(2025, 5, 31)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_log_aggregation_is_one_hashed_shuffle(spark, sf001):
    plan = plan_text(log_features(raw_tables(spark, sf001)["user_logs"], R))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_bit_or" in plan


def test_raw_payment_aggregation_is_hashed(spark, sf001):
    plan = plan_text(transaction_features(raw_tables(spark, sf001)["payment_txns"], R))
    # The raw rows go through a hash aggregate; only the per-(user, method) level may sort.
    assert re.search(r"HashAggregate\(keys=\[msno#\d+, method#\d+L?\], functions=\[partial_count", plan)
    assert plan.count("Exchange hashpartitioning") == 2


def test_snapshot_shuffles_each_input_once(spark, sf001, no_auto_broadcast):
    t = raw_tables(spark, sf001)
    snap, _ = build_snapshot(t["churn_labels"], t["members"], t["payment_txns"], t["user_logs"], R)
    plan = plan_text(snap)
    # labels, members, logs, payments (twice: raw rows, then per-(user, method) rows)
    assert plan.count("Exchange hashpartitioning") == 5
    members_scan = [line for line in plan.splitlines() if "members.parquet" in line][0]
    assert "registered_via" not in members_scan and "registration_init_time" not in members_scan


def test_multi_range_ranking_windows_are_partitioned(spark, sf001):
    snap, _ = stored_snapshot(spark, sf001, R)
    ranked = report.risk_ranking(report.with_stand_in_scores(snap), target_rows=100)
    plan = plan_text(ranked)
    big_window = [line for line in plan.splitlines() if "Window [sum(_w" in line or "Window [sum(1)" in line]
    # Partitioned by range (a constant sub-range is folded away when no key is heavy).
    assert big_window and all(re.search(r"windowspecdefinition\(_b#", line) for line in big_window)


def test_lookup_does_not_shuffle_the_store(spark, sf001):
    snap, _ = stored_snapshot(spark, sf001, R)
    store = online.encode_records(snap, "p:")
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    plan = plan_text(online.lookup(requests, store, "p:"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_point_in_time_bound_reaches_the_scan(spark, sf001):
    from churnlens.operators.snapshot import point_in_time_inputs

    t = raw_tables(spark, sf001)
    _, logs = point_in_time_inputs(t["payment_txns"], t["user_logs"], R)
    scan = [line for line in plan_text(logs).splitlines() if "user_logs.parquet" in line][0]
    assert "LessThanOrEqual(date,20250531)" in scan


def test_log_counters_are_read_only_for_the_window(spark, sf001):
    plan = plan_text(log_features(raw_tables(spark, sf001)["user_logs"], R))
    scans = [line for line in plan.splitlines() if "user_logs.parquet" in line]
    assert len(scans) == 2
    narrow = [s for s in scans if "num_100" not in s]
    windowed = [s for s in scans if "num_100" in s]
    assert narrow and windowed
    assert "GreaterThanOrEqual(date,20250502)" in windowed[0] and "LessThanOrEqual(date,20250531)" in windowed[0]
