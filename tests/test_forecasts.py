"""Renewal forecasts and the replayed past, with few trees, against plain pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from churnlens.operators.subscriptions import dated_payments, expiring_members, latest_list_price
from churnlens.plans import forecast_jobs
from churnlens.plans.inputs import service_table
from churnlens.schemas import RAW_TABLES
from churnlens.sources.raw import load_raw_tables

from tests.helpers import assert_same_rows

JUNE = dt.date(2025, 6, 1), dt.date(2025, 6, 30)


def test_later_feeds_change_no_forecast(spark, sf0001, tmp_path):
    """Made-up payments and logs from June on are added for every user."""
    got = forecast_jobs.forecast_renewals_job(spark, sf0001, num_trees=3).toPandas()
    tables = load_raw_tables(spark, sf0001)
    paid = tables["payment_txns"].withColumns({"transaction_date": F.lit("20250601"), "plan_list_price": F.lit(9999.0),
                                               "membership_expire_date": F.lit("20250801")})
    heard = tables["user_logs"].withColumn("date", F.lit("20250602"))
    later = {"payment_txns": paid, "user_logs": heard}
    for name in RAW_TABLES:
        rows = tables[name].unionByName(later[name]) if name in later else tables[name]
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(forecast_jobs.forecast_renewals_job(spark, str(tmp_path), num_trees=3), got)
    assert got["msno"].is_unique and got["churn_probability"].between(0, 1).all() and len(got)
    assert np.allclose(got["expected_loss"], got["churn_probability"] * got["renewal_price"])
    expiring = expiring_members(dated_payments(tables["payment_txns"]), *JUNE)
    assert set(got["msno"]) == {r["msno"] for r in expiring.collect()}


def test_price_of_the_latest_day(spark):
    """Made-up payments: ties on a day, NaN, NULL, cancellations, unusable rows and rows from June on."""
    rows = [("a", "20250501", "20250610", 99.0, 0), ("a", "20250510", "20250611", 149.0, 0),
            ("a", "20250510", "20250612", 129.0, 0), ("a", "20250511", "2025", 999.0, 0),
            ("a", "20250601", "20250801", 999.0, 0),
            ("b", "20250510", "20250611", float("nan"), 0), ("b", "20250401", "20250501", 99.0, 0),
            ("c", "20250510", "20250611", None, 0), ("c", "20250510", "20250611", 5.0, None),
            ("d", "20250510", "20250630", 7.0, 0), ("d", "20250510", "20250510", 7.0, 1),
            (None, "20250510", "20250611", 7.0, 0), ("e", "20250510", "20250701", 7.0, 0)]
    payments = spark.createDataFrame(rows, "msno string, transaction_date string, membership_expire_date string, "
                                           "plan_list_price double, is_cancel tinyint").withColumn("is_auto_renew", F.lit(1))
    found = expiring_members(dated_payments(payments, "plan_list_price"), *JUNE, latest_list_price().alias("price"))
    assert sorted((r[0], r[1].day, r[2]) for r in found.collect()) == [("a", 12, 149.0), ("b", 11, 0.0), ("c", 11, 5.0)]


def test_no_past_month_is_refused(spark, sf0001):
    with pytest.raises(ValueError, match="no labelled rows"):
        forecast_jobs.forecast_renewals_job(spark, sf0001, past=("1999-01-01", "1999-01-31"), num_trees=1)


def _latest(feedback: pd.DataFrame) -> pd.DataFrame:
    order = ["feedback_date", "created_at", "feedback_id"]
    return feedback.sort_values(order).drop_duplicates(["msno", "snapshot_date"], keep="last")


def test_backtest_learns_only_from_what_was_known(spark, sf001):
    feedback = service_table(spark, sf001, "label_feedback").toPandas()
    profiles = load_raw_tables(spark, sf001)["members"].toPandas()["msno"].value_counts()
    feedback["profiles"] = feedback["msno"].map(profiles).fillna(1)
    expected = []
    for day in sorted(feedback["snapshot_date"].unique()):
        train = _latest(feedback[(feedback["snapshot_date"] < day) & (feedback["feedback_date"] <= day)])
        test = _latest(feedback[feedback["snapshot_date"] == day])
        if train["actual_churn"].nunique() < 2:
            continue
        rate = np.average(train["actual_churn"], weights=train["profiles"])
        loss = -np.log(np.where(test["actual_churn"] == 1, rate, 1 - rate))
        expected.append((day, int(train["profiles"].sum()), int(test["profiles"].sum()),
                         pytest.approx(np.average(loss, weights=test["profiles"]))))
    got = forecast_jobs.backtest_churn_model_job(spark, sf001, num_trees=2).collect()
    assert [(r.snapshot_date, r.train_rows, r.test_rows, r.baseline_logloss) for r in got] == expected and got
    assert all(0 <= r.auc <= 1 and r.logloss > 0 for r in got)
