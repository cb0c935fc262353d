"""Replaying the past: what the churn model would have been worth on each snapshot date."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics
from churnlens.operators.model import churn_pipeline, training_frame, with_label
from churnlens.operators.predictions import latest_outcomes
from churnlens.operators.training import boosting_params, evaluate

#: Trainings that run at the same time. Boosting is sequential, so one alone leaves most of a cluster idle.
SIDE_BY_SIDE = 4

BACKTEST_SCHEMA = ("snapshot_date date, train_rows bigint, test_rows bigint, auc double, logloss double, "
                   "baseline_logloss double")


def with_outcomes(features: DataFrame, feedback: DataFrame) -> DataFrame:
    """Rows of ``features`` whose user and snapshot date have an outcome in ``feedback``, with the latest one."""
    outcomes = latest_outcomes(feedback).withColumnRenamed("actual_churn", "is_churn")
    return training_frame(features.drop("is_churn").join(outcomes, ["msno", "snapshot_date"]))


def known_by(feedback: DataFrame, day: dt.date) -> DataFrame:
    """Feedback on earlier snapshots that had arrived by the end of ``day``."""
    return feedback.where((F.col("snapshot_date") < F.lit(day)) & (F.col("feedback_date") <= F.lit(day)))


def backtest(spark: SparkSession, features: DataFrame, feedback: DataFrame, **gbt_overrides) -> list[tuple]:
    """One record, as in ``BACKTEST_SCHEMA``, for each snapshot date by which both outcomes were known.

    ``features`` holds the features of every user and snapshot date in ``feedback``; they
    don't depend on outcomes, so all dates share them. Each model learns from the
    outcomes known by its date and is judged on those that the date's own users had later.
    """
    def judge(day: dt.date) -> tuple | None:
        train = with_label(with_outcomes(features, known_by(feedback, day))).checkpoint()
        size, rate = train.agg(F.count(F.lit(1)), F.avg("is_churn")).first()
        if not size or rate in (0, 1):
            return None
        test = with_outcomes(features, feedback.where(F.col("snapshot_date") == F.lit(day))).checkpoint()
        model = churn_pipeline(**boosting_params(train, **gbt_overrides)).fit(train)
        auc, loss = evaluate(model, test)
        baseline = metrics.log_loss(test.withColumn("churn_probability", F.lit(rate))).first()
        return day, size, baseline["rows"], auc, loss, baseline["logloss"]

    days = [r[0] for r in feedback.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    with ThreadPool(SIDE_BY_SIDE) as pool:
        return [found for found in pool.map(inheritable_thread_target(spark)(judge), days, chunksize=1) if found]
