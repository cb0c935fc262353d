"""Classification metrics computed as distributed aggregates."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.scoring import LOG_LOSS_EPS, clip_probability
from churnlens.operators.ranking import ordered_prefix_sum


def roc_auc(scored: DataFrame, label_col: str = "is_churn", score_col: str = "churn_probability",
            group_cols=(), target_rows: int = 1_000_000) -> DataFrame:
    """Exact area under the ROC curve (ties count one half), per group.

    Rows are first reduced to one per distinct score with its positive and
    negative counts; the negatives below each score come from an exact
    distributed prefix sum over those scores. Returns ``group_cols`` plus
    ``auc``, ``positives`` and ``negatives``; ``auc`` is NULL without both classes.
    """
    groups = list(group_cols)
    y = F.col(label_col)
    # One row per distinct score: small, and read by several passes below, so
    # it is materialised once in the shared checkpoint folder.
    per_score = scored.where(y.isNotNull()).groupBy(*groups, score_col).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y != 1).alias("_neg")).checkpoint(eager=True)
    ranked = ordered_prefix_sum(per_score, score_col, partition_by=groups, weight="_neg",
                                target_rows=target_rows, out="_neg_below")
    wins = F.col("_pos").cast("double") * (F.col("_neg_below") + 0.5 * F.col("_neg"))
    return _auc_result(ranked.groupBy(*groups).agg(
        F.sum(wins).alias("_wins"), F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives")),
        groups)


def _auc_result(agg: DataFrame, groups: list[str]) -> DataFrame:
    p, n = F.col("positives"), F.col("negatives")
    auc = F.when((p > 0) & (n > 0), F.col("_wins") / (p.cast("double") * n.cast("double")))
    return agg.select(*groups, auc.alias("auc"), F.coalesce(p.cast("long"), F.lit(0)).alias("positives"),
                      F.coalesce(n.cast("long"), F.lit(0)).alias("negatives"))


def approx_roc_auc(scored: DataFrame, label_col: str = "is_churn", score_col: str = "churn_probability",
                   max_thresholds: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """ROC AUC from a curve down-sampled to at most ``max_thresholds`` thresholds, or two.

    Thresholds come from approximate quantiles of the negatives' scores; each
    quantile value gets a bin of its own (so tied scores are compared
    exactly), and the ranges between them each hold about
    ``2/max_thresholds`` of the negatives, which bounds the error by about
    that much. Positive and negative counts are exact.
    """
    y = F.col(label_col)
    labelled = scored.where(y.isNotNull()).select(
        F.col(score_col).cast("double").alias("_score"), (y == 1).alias("_pos"))
    # Each quantile takes two thresholds: one below its value and one above.
    quantiles = max(1, max_thresholds // 2)
    probs = [i / (quantiles + 1) for i in range(1, quantiles + 1)]
    qs = labelled.where(~F.col("_pos")).agg(
        F.percentile_approx("_score", probs, accuracy).alias("q")).first()["q"] or []
    values = {float(q) for q in qs if q is not None and not math.isnan(q) and not math.isinf(q)}
    bounds = sorted(values | {math.nextafter(v, math.inf) for v in values}) or [0.0]
    splits = [-math.inf] + bounds + [math.inf]
    binned = Bucketizer(splits=splits, inputCol="_score", outputCol="_bin", handleInvalid="keep") \
        .transform(labelled)
    # At most len(splits) bins: the curve table is small by construction.
    per_bin = binned.groupBy("_bin").agg(F.count_if("_pos").alias("_p"), F.count_if(~F.col("_pos")).alias("_n"))
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    curve = per_bin.withColumn("_n_below", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    wins = F.col("_p").cast("double") * (F.col("_n_below") + 0.5 * F.col("_n"))
    return _auc_result(curve.agg(F.sum(wins).alias("_wins"), F.sum("_p").alias("positives"),
                                 F.sum("_n").alias("negatives")), [])


def log_loss(scored: DataFrame, label_col: str = "is_churn", score_col: str = "churn_probability",
             eps: float = LOG_LOSS_EPS, group_cols=()) -> DataFrame:
    """Mean logistic loss with probabilities clipped to ``[eps, 1 - eps]``, and rows used."""
    y = F.col(label_col)
    p = clip_probability(F.col(score_col).cast("double"), eps)
    loss = F.when(y == 1, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
    return scored.where(y.isNotNull()).groupBy(*group_cols).agg(
        F.avg(loss).alias("logloss"), F.count(F.lit(1)).alias("rows"))


def accuracy(scored: DataFrame, label_col: str, decision_col: str, group_cols=()) -> DataFrame:
    """Share of rows whose decision equals the label."""
    return scored.groupBy(*group_cols).agg(
        F.avg((F.col(decision_col) == F.col(label_col)).cast("double")).alias("accuracy"))
