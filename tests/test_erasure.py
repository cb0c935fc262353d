"""Members are erased from all tables and stores; everybody else's rows stay as they were."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from churnlens.plans import erasure_jobs
from churnlens.sources.raw import table_path


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_after_a_stop_and_a_second_run(spark, data_root, folder, tmp_path, monkeypatch):
    data, root = os.path.join(data_root, folder), str(tmp_path)
    gone = {r[0] for r in spark.read.parquet(table_path(data, "score_requests")).where(
        "request_source = 'support_console'").select("msno").distinct().collect()}
    with monkeypatch.context() as m:
        m.setattr(erasure_jobs, "_without_links", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure_jobs.erase_members_job(spark, data, root=root, run="a")
    report = {r.table_name: tuple(r)[1:] for r in erasure_jobs.erase_members_job(spark, data, root=root, run="a").collect()}
    assert list(report) == list(erasure_jobs.ERASED_TABLES)
    before = {t: spark.read.parquet(table_path(data, t)).toPandas() for t in report}
    erased = set(before["prediction_log"][before["prediction_log"].msno.isin(gone)].prediction_id)
    for name, rows in before.items():
        hit = rows.msno.isin(gone)
        assert report[name] == (hit.sum(), (~hit).sum(), rows[hit].msno.nunique())
        left = rows[~hit].copy()
        if name == "label_feedback":
            left.loc[left.prediction_id.isin(erased), "prediction_id"] = None
        got = erasure_jobs.stored_table(spark, data, root, name).toPandas()[list(rows.columns)]
        order = list(rows.columns)
        assert (left.astype(str).sort_values(order).to_numpy() == got.astype(str).sort_values(order).to_numpy()).all()
    again = erasure_jobs.erase_members_job(spark, data, spark.createDataFrame([(m,) for m in gone], "msno string"), root)
    assert again.agg(F.sum("rows_removed")).first()[0] == 0
