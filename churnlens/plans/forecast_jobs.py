"""Looking ahead with the churn model, and replaying how it would have done before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import backtest, model as churn_model, training
from churnlens.operators.snapshot import build_dated_snapshots, build_point_in_time_snapshot
from churnlens.operators.subscriptions import (
    dated_payments,
    expiring_members,
    label_expiring_members,
    latest_list_price,
)
from churnlens.plans.inputs import as_date, raw_tables, service_table
from churnlens.plans.model_jobs import new_model_path
from churnlens.sources.storage import write_counted
from churnlens.workspace import new_run_path


def forecast_renewals_job(spark: SparkSession, data_dir: str, past=("2025-04-01", "2025-04-30"),
                          coming=("2025-06-01", "2025-06-30"), num_trees: int = 250) -> DataFrame:
    """Users whose subscription runs out in the ``coming`` month, with their churn score and the revenue at stake.

    The model learns from users whose subscription ran out in the ``past`` month. Both
    months see only what was known on the day before they began. A user with several
    profiles gets the highest of their scores. The fitted model is saved with its metrics.
    """
    t = raw_tables(spark, data_dir)

    def snapshot(users: DataFrame, month_start: dt.date) -> DataFrame:
        path = new_run_path(spark, "renewal_snapshot")
        write_counted(build_point_in_time_snapshot(users, t["members"], t["payment_txns"], t["user_logs"],
                                                   month_start - dt.timedelta(days=1)), path)
        return spark.read.parquet(path)

    first, last = map(as_date, past)
    learnt = snapshot(label_expiring_members(t["payment_txns"], first, last), first)
    trained = training.train_churn_model(spark, learnt, new_model_path(spark, "renewal_gbt"), maxIter=num_trees)

    first, last = map(as_date, coming)
    expiring = expiring_members(dated_payments(t["payment_txns"], "plan_list_price"), first, last,
                                latest_list_price().alias("renewal_price")).checkpoint()
    users = snapshot(expiring.withColumn("is_churn", F.lit(None).cast("tinyint")), first)
    scores = (churn_model.score(trained.model, churn_model.scoring_frame(users)).groupBy("msno")
              .agg(F.max("churn_probability").alias("churn_probability")))
    return expiring.join(scores, "msno").select(
        "msno", "membership_expire_date", "churn_probability", "renewal_price",
        (F.col("churn_probability") * F.col("renewal_price")).alias("expected_loss"))


def backtest_churn_model_job(spark: SparkSession, data_dir: str, num_trees: int = 250) -> DataFrame:
    """For each snapshot date, the model trained on outcomes known by then, judged on that date's users."""
    t = raw_tables(spark, data_dir)
    feedback = service_table(spark, data_dir, "label_feedback")
    users = feedback.select("msno", "snapshot_date").distinct().withColumn("is_churn", F.lit(None).cast("tinyint"))
    path = new_run_path(spark, "backtest_features")
    write_counted(build_dated_snapshots(users, t["members"], t["payment_txns"], t["user_logs"]), path)
    found = backtest.backtest(spark, spark.read.parquet(path), feedback, maxIter=num_trees)
    return spark.createDataFrame(found, backtest.BACKTEST_SCHEMA)
