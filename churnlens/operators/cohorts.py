"""Churn and engagement breakdowns for retention targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.operators.features import log_features
from churnlens.operators.report import SEGMENTS
from churnlens.operators.snapshot import on_or_before


def churn_rate_by_segment(snapshot: DataFrame, segments=SEGMENTS) -> DataFrame:
    """Labelled users, churned users and churn rate per value of each report segment.

    One scan unpivots the segment columns of the labelled snapshot rows and
    aggregates the small ``(segment, value)`` groups; repeated rows count.
    """
    labelled = snapshot.where(F.col("is_churn").isNotNull())
    stacked = labelled.select(
        F.col("is_churn"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("segment"), F.col(col).cast("string").alias("value"))
            for name, col, _ in segments
        ])).alias("s"),
    ).select("s.segment", "s.value", "is_churn")
    return stacked.groupBy("segment", "value").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_churn") == 1).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("users"))


def weekly_listening(user_logs: DataFrame) -> DataFrame:
    """Per week (starting Monday): active users, log rows, plays to the end and listening hours.

    Keyless and undated rows are skipped; NaN seconds are ignored.
    """
    secs = F.col("total_secs")
    logs = user_logs.select(
        "msno", parse_yyyymmdd("date").alias("date"), "num_100",
        F.when(~F.isnan(secs), secs).alias("secs"),
    ).where(F.col("msno").isNotNull() & F.col("date").isNotNull())
    return logs.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.count_distinct("msno").alias("active_users"),
        F.count(F.lit(1)).alias("log_rows"),
        F.coalesce(F.sum("num_100"), F.lit(0)).cast("long").alias("full_plays"),
        (F.coalesce(F.sum("secs"), F.lit(0.0)) / 3600.0).alias("listening_hours"),
    )


# Tenure bands in months: [lower, upper) with labels; the last is open-ended.
TENURE_BANDS = ((None, 1.0, "<1"), (1.0, 3.0, "1-3"), (3.0, 6.0, "3-6"), (6.0, 12.0, "6-12"), (12.0, None, "12+"))


def tenure_band(months: F.Column) -> F.Column:
    """The tenure band label of a service-months value (negative tenure falls in '<1')."""
    band = F.lit(None).cast("string")
    for low, high, label in reversed(TENURE_BANDS):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (months >= low)
        if high is not None:
            cond = cond & (months < high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return band


def tenure_churn(snapshot: DataFrame) -> DataFrame:
    """Labelled users, churned users and churn rate per tenure band and auto-renew flag."""
    labelled = snapshot.where(F.col("is_churn").isNotNull())
    return labelled.groupBy(
        tenure_band(F.col("service_months")).alias("tenure_band"),
        (F.col("latest_is_auto_renew") > 0).alias("auto_renew"),
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_churn") == 1).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("users"))


def churn_by_listening_decay(labels: DataFrame, user_logs: DataFrame, reference_date) -> DataFrame:
    """Labelled users, churned users and churn rate by time since the last listen and by drop in listening.

    Only logs dated on or before ``reference_date`` count; users without any are 'never'.
    """
    listening = log_features(user_logs.where(on_or_before("date", reference_date)), reference_date)
    idle, drop = F.col("days_since_last_listen"), F.coalesce("engagement_drop_ratio", F.lit(0.0))
    return labels.where(F.col("is_churn").isNotNull()).join(listening, "msno", "left").groupBy(
        F.when(idle.isNull(), "never").when(idle < 7, "0-6").when(idle < 14, "7-13").when(idle < 30, "14-29")
        .otherwise("30+").alias("last_listen"),
        F.when(drop >= 0.5, "strong").when(drop > 0, "some").otherwise("none").alias("listening_drop"),
    ).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_churn") == 1).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("users"))
