"""Lapse alerts across restarts, corrected scores, and quantiles from daily summaries."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import listening
from churnlens.plans import report_jobs
from churnlens.plans.inputs import raw_tables
from churnlens.schemas import RAW_SCHEMAS
from churnlens.sources.storage import read_current
from churnlens.streaming import lapses
from churnlens.streaming.common import run_to_end


def test_late_rows_correct_alerts_after_a_restart(spark, tmp_path):
    """Made-up days of three listeners: one falls silent, one comes back, one turns out not to have been silent."""
    source, out, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    rows = [[("a", "20250301"), ("b", "20250301"), ("b", "20250501"), ("c", "20250301"), (None, "20250101"), ("a", "x")],
            [("c", "20250320"), ("c", "20250401"), ("b", "20250501"), ("a", "20250601")]]
    for batch in rows:
        whole = spark.createDataFrame([r + (None,) * 7 for r in batch], RAW_SCHEMAS["user_logs"])
        whole.coalesce(1).write.mode("append").parquet(source)
        run_to_end(lapses.start_lapse_alerts(spark, source, dt.date(2025, 5, 15), out, ck))
        lapses.compact_lapse_alerts(spark, out)
    found = {(r.msno, str(r.last_listen), str(r.alert_date), str(r.returned_on)) for r in lapses.lapse_alerts(spark, out).collect()}
    assert found == {("a", "2025-03-01", "2025-03-31", "None"), ("b", "2025-03-01", "2025-03-31", "2025-05-01"),
                     ("c", "2025-04-01", "2025-05-01", "None")}


def rising_means(outcomes: list[tuple[float, int]]) -> tuple[list[float], list[float]]:
    """Pools neighbours until the mean outcomes never fall."""
    blocks = []
    for score in sorted({s for s, _ in outcomes}):
        same = [y for s, y in outcomes if s == score]
        blocks.append([sum(same), len(same), [score]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            churned, pairs, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + churned, blocks[-1][1] + pairs, blocks[-1][2] + scores]
    return [s for b in blocks for s in b[2]], [b[0] / b[1] for b in blocks for _ in b[2]]


def test_quantiles_of_any_range(spark, sf0001):
    secs = raw_tables(spark, sf0001)["user_logs"].where("total_secs >= 0 and total_secs < double('inf')").toPandas()
    rows = report_jobs.listening_quantiles_job(spark, sf0001).collect()
    assert len(rows) == 20
    for r in rows:
        inside = secs[(secs.date >= r.first_day.strftime("%Y%m%d")) & (secs.date <= r.last_day.strftime("%Y%m%d"))].total_secs
        rank, error = len(inside) * r.q_pct / 100, 0.01 * len(inside) + 1
        assert r.rows == len(inside)
        assert (inside <= r.value).sum() >= rank - error and (inside < r.value).sum() <= rank + error


def test_only_changed_days_are_summarised_again(spark, tmp_path):
    """Made-up logs of three days; then one day changes and one goes."""
    def logs(*rows):
        return spark.createDataFrame(rows, "date string, total_secs double")

    root = str(tmp_path / "summaries")
    days = [dt.date(2025, 3, d) for d in (1, 2, 3)]
    first = [("20250301", 5.0), ("20250302", 7.0), ("20250303", 1.0), ("20250303", float("nan"))]
    assert listening.refresh_daily_summaries(spark, logs(*first), root) == days
    assert listening.refresh_daily_summaries(spark, logs(*first), root) == []
    assert listening.refresh_daily_summaries(spark, logs(("20250301", 5.0), ("20250302", 8.0)), root) == days[1:2]
    stored = read_current(spark, root, listening.SUMMARY_SCHEMA)
    assert {(r.day, r.rows, r.points[0]) for r in stored.collect()} == {(days[0], 1, 5.0), (days[1], 1, 8.0)}


def test_accounts_over_a_day_are_found_from_even_parts(spark):
    """Made-up logs: one account is over the limit, one only with its repeated rows, one never."""
    def row(msno, date, secs):
        return (msno, date, *[1] * 6, secs)

    made = {f.name: i for i, f in enumerate(RAW_SCHEMAS["user_logs"].fields)}
    assert list(made)[:2] == ["msno", "date"] and list(made)[-1] == "total_secs"
    logs = spark.createDataFrame(
        [row("over", "20250301", 50_000.0), row("over", "20250301", 40_000.0), row("over", "20250302", 10.0),
         row("twice", "20250301", 50_000.0), row("twice", "20250301", 50_000.0), row("within", "20250301", 86_400.0),
         row(None, "20250301", 90_000.0), row("within", "x", 90_000.0)], RAW_SCHEMAS["user_logs"]).coalesce(1)
    found = listening.shared_accounts(logs)
    assert [tuple(r) for r in found.collect()] == [("over", 1, dt.date(2025, 3, 1), 90_000.0, 3)]
    assert "RebalancePartitions" in found._jdf.queryExecution().optimizedPlan().toString()
