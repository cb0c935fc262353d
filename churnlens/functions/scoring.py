"""Expressions over churn scores: bands, decisions, shares and the stand-in score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk band edges: a band is closed on the right, so 0.40 is low and 0.70 medium.
LOW_FLOOR = -0.01
MEDIUM_THRESHOLD = 0.40
HIGH_THRESHOLD = 0.70
HIGH_CEILING = 1.0

DECISION_THRESHOLD = 0.5

# Probability clipping for log loss: machine epsilon of a double.
LOG_LOSS_EPS = 2.220446049250313e-16


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def risk_band(p: Column | str) -> Column:
    """``low`` on (-0.01, 0.40], ``medium`` on (0.40, 0.70], ``high`` on (0.70, 1.0], else NULL."""
    p = _c(p)
    return (
        F.when((p > LOW_FLOOR) & (p <= MEDIUM_THRESHOLD), F.lit("low"))
        .when((p > MEDIUM_THRESHOLD) & (p <= HIGH_THRESHOLD), F.lit("medium"))
        .when((p > HIGH_THRESHOLD) & (p <= HIGH_CEILING), F.lit("high"))
    )


def churn_decision(p: Column | str, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 when the probability is at least the threshold, else 0; NULL stays NULL."""
    p = _c(p)
    return F.when(p.isNotNull(), (p >= threshold).cast("int"))


def percent_of_total(value: Column | str, total: Column | str) -> Column:
    """``100 * value / total`` rounded half-even to 2 places; 0.0 when total <= 0."""
    v, t = _c(value), _c(total)
    return F.when(t > 0, F.bround(v.cast("double") * 100.0 / t, 2)).otherwise(F.lit(0.0))


def clip_probability(p: Column | str, eps: float = LOG_LOSS_EPS) -> Column:
    """Clip a probability to ``[eps, 1 - eps]`` so its logarithms stay finite."""
    return F.least(F.greatest(_c(p), F.lit(eps)), F.lit(1.0 - eps))


def stand_in_score() -> Column:
    """Fixed arithmetic churn score over snapshot columns, used in place of a model.

    ``(20*had_cancel + 30*(1 - latest_is_auto_renew) + 30 - listen_days_30d
    + min(transaction_count, 20)) / 100``.
    """
    return (
        F.lit(20.0) * F.col("had_cancel")
        + F.lit(30.0) * (F.lit(1.0) - F.col("latest_is_auto_renew"))
        + F.lit(30.0)
        - F.col("listen_days_30d")
        + F.least(F.col("transaction_count"), F.lit(20.0))
    ).cast("double") / F.lit(100.0)
