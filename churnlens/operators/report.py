"""Risk report sections over a scored snapshot.

A scored snapshot is the snapshot plus ``churn_probability``. Every section
is one small aggregate over it (the bands, flags and KPIs are a single pass of
conditional counts; segments aggregate low-cardinality values), so the report
costs a few scans of the snapshot however many users it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import display
from churnlens.functions.scoring import (
    HIGH_THRESHOLD,
    churn_decision,
    percent_of_total,
    risk_band,
    stand_in_score,
)
from churnlens.operators.ranking import rank_rows

BANDS = ("high", "medium", "low")
INACTIVE_MAX_DAYS = 0
STRONG_DROP_RATIO = 0.50


def with_stand_in_scores(snapshot: DataFrame) -> DataFrame:
    """The snapshot with the fixed arithmetic score, its band and decision."""
    p = stand_in_score()
    return snapshot.withColumn("churn_probability", p).withColumns({
        "risk_band": risk_band("churn_probability"),
        "churn_prediction": churn_decision("churn_probability"),
    })


def risk_overview(scored: DataFrame) -> DataFrame:
    """Users in each band with their share of all users; all three bands always appear."""
    band = risk_band("churn_probability")
    agg = scored.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(band == b).alias(b) for b in BANDS],
    )
    long = agg.unpivot(["_total"], list(BANDS), "risk_band", "count")
    return long.select(
        "risk_band",
        F.col("count").cast("long").alias("count"),
        percent_of_total("count", "_total").alias("pct"),
    )


def behavior_flags(snapshot: DataFrame) -> DataFrame:
    """Users inactive for 30 days, with a strong listening drop, or who cancelled before."""
    agg = snapshot.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("listen_days_30d") <= INACTIVE_MAX_DAYS).alias("inactive_30d"),
        F.count_if(F.col("engagement_drop_ratio") >= STRONG_DROP_RATIO).alias("strong_drop"),
        F.count_if(F.col("had_cancel") > 0).alias("had_cancel"),
    )
    long = agg.unpivot(["_total"], ["inactive_30d", "strong_drop", "had_cancel"], "flag", "count")
    return long.select("flag", F.col("count").cast("long").alias("count"),
                       percent_of_total("count", "_total").alias("pct"))


def portfolio_kpis(scored: DataFrame) -> DataFrame:
    """One row of headline figures; evaluating it fails on an empty snapshot."""
    p = F.col("churn_probability")
    agg = scored.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.avg(p).alias("_avg_p"),
        F.avg(F.when(F.col("age") > 0, F.col("age"))).alias("_avg_age"),
        F.count_if(F.col("latest_is_auto_renew") > 0).alias("auto_renew_users"),
        F.max("snapshot_date").alias("snapshot_date"),
        F.count_if(p > HIGH_THRESHOLD).alias("_high"),
        F.count_if(F.col("listen_days_30d") <= INACTIVE_MAX_DAYS).alias("_inactive"),
    )
    total = F.col("total_users")
    guarded = F.when(total == 0, F.raise_error(F.lit("the snapshot is empty"))).otherwise(total)
    return agg.select(
        guarded.cast("long").alias("total_users"),
        F.bround(F.col("_avg_p"), 4).alias("avg_churn_probability"),
        F.coalesce(F.bround(F.col("_avg_age"), 2), F.lit(0.0)).alias("avg_age"),
        F.col("auto_renew_users").cast("long").alias("auto_renew_users"),
        "snapshot_date",
        percent_of_total("_high", total).alias("high_risk_pct"),
        percent_of_total("_inactive", total).alias("inactive_pct"),
        percent_of_total("auto_renew_users", total).alias("auto_renew_pct"),
    )


# Segments of the report and how many values each lists.
SEGMENTS = (("gender", "gender", 4), ("city", "city", 8), ("payment_method", "dominant_payment_method", 8))


def segment_distribution(snapshot: DataFrame, segments=SEGMENTS) -> DataFrame:
    """The most common values of each segment with shares of the listed total.

    One scan unpivots the segment columns and counts ``(segment, value)``
    pairs; only those small counts are ranked.
    """
    stacked = snapshot.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("segment"), F.col(col).cast("string").alias("value"))
        for name, col, _ in segments
    ])).alias("s")).select("s.segment", "s.value")
    normalised = stacked.withColumn(
        "value", F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("unknown"))
        .otherwise(F.col("value")))
    counts = normalised.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("count"))
    limit = F.lit(None).cast("int")
    for name, _, k in segments:
        limit = F.when(F.col("segment") == name, F.lit(k)).otherwise(limit)
    order = Window.partitionBy("segment").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= limit)
    kept_total = F.sum("count").over(Window.partitionBy("segment"))
    label = (F.when(F.col("value") == "unknown", F.lit(display.UNKNOWN_LABEL))
             .when((F.col("segment") == "gender") & (F.col("value") == "male"), F.lit(display.GENDER_LABELS["male"]))
             .when((F.col("segment") == "gender") & (F.col("value") == "female"), F.lit(display.GENDER_LABELS["female"]))
             .otherwise(F.col("value")))
    return top.select(
        "segment", "value", label.alias("label"), F.col("count").cast("long").alias("count"),
        percent_of_total(F.col("count"), kept_total).alias("pct"),
    )


WATCHLIST_COLUMNS = ("msno", "risk_band", "risk_band_label", "churn_probability", "city", "gender",
                     "listen_days_30d", "engagement_drop_ratio", "transaction_count", "service_months",
                     "had_cancel")


def watchlist(scored: DataFrame, k: int = 15, band_labels: dict | None = None) -> DataFrame:
    """The ``k`` riskiest users, ranked on the unrounded score, rounded and labelled for display."""
    top = scored.orderBy(F.col("churn_probability").desc(), F.col("msno").asc()).limit(k)
    band = risk_band("churn_probability")
    return top.select(
        "msno",
        band.alias("risk_band"),
        display.risk_band_label(band, band_labels).alias("risk_band_label"),
        F.bround("churn_probability", 4).alias("churn_probability"),
        display.unknown_label("city").alias("city"),
        display.gender_label("gender").alias("gender"),
        "listen_days_30d",
        F.bround("engagement_drop_ratio", 4).alias("engagement_drop_ratio"),
        "transaction_count",
        F.bround("service_months", 2).alias("service_months"),
        "had_cancel",
    )


def risk_ranking(scored: DataFrame, target_rows: int = 1_000_000) -> DataFrame:
    """Every scored user with its 1-based position by descending probability."""
    ranked = rank_rows(scored.select("msno", "churn_probability"), "churn_probability",
                       descending=True, tie_cols=("msno",), target_rows=target_rows)
    return ranked.select("rank", "msno", "churn_probability",
                         risk_band("churn_probability").alias("risk_band"))
