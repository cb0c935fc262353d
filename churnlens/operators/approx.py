"""Approximate distinct counts for very large inputs (HyperLogLog++ sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.cleaning import clean_city, clean_gender
from churnlens.functions.dates import parse_yyyymmdd
from churnlens.schemas import UNKNOWN

# Relative standard deviation of the sketches: 5% error is five deviations.
DEFAULT_RSD = 0.01


def daily_listeners(user_logs: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct listeners per parsed date; keyless and undated rows are skipped."""
    logs = user_logs.select("msno", parse_yyyymmdd("date").alias("date")) \
        .where(F.col("msno").isNotNull() & F.col("date").isNotNull())
    return logs.groupBy("date").agg(F.approx_count_distinct("msno", rsd).alias("listeners"))


def segment_users(members: DataFrame, payment_txns: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct users per city, gender and payment-method value."""
    m = members.where(F.col("msno").isNotNull())
    p = payment_txns.where(F.col("msno").isNotNull())
    segments = m.select(F.lit("city").alias("segment"), clean_city("city").alias("value"), "msno") \
        .unionByName(m.select(F.lit("gender").alias("segment"), clean_gender("gender").alias("value"), "msno")) \
        .unionByName(p.select(F.lit("payment_method_id").alias("segment"),
                              F.coalesce(F.col("payment_method_id").cast("string"), F.lit(UNKNOWN)).alias("value"),
                              "msno"))
    return segments.groupBy("segment", "value").agg(F.approx_count_distinct("msno", rsd).alias("users"))
