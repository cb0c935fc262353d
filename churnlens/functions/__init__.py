"""Column expressions: pure functions from Columns to Columns, all JVM-side."""

from churnlens.functions.cleaning import clean_age, clean_city, clean_gender
from churnlens.functions.dates import parse_yyyymmdd
from churnlens.functions.scoring import (
    churn_decision,
    clip_probability,
    percent_of_total,
    risk_band,
    stand_in_score,
)

__all__ = [
    "churn_decision",
    "clean_age",
    "clean_city",
    "clean_gender",
    "clip_probability",
    "parse_yyyymmdd",
    "percent_of_total",
    "risk_band",
    "stand_in_score",
]
