"""Streaming jobs over arriving listening logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.operators.features import finish_log_features, log_partials, merge_log_partials
from churnlens.schemas import LOG_COUNTERS, RAW_SCHEMAS
from churnlens.sources.raw import read_stream
from churnlens.sources.typed import typed_table
from churnlens.streaming.common import (
    compact_partials,
    read_partials,
    run_to_end,
    start_file_sink,
    start_partials,
)

COUNTERS = LOG_COUNTERS + ("num_unq",)
DEFAULT_FUTURE_CUTOFF = "2025-05-31"


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, RAW_SCHEMAS["user_logs"], max_files_per_trigger)


def ingest_logs(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append arriving log rows, typed, to ``table_path`` (exactly once across restarts)."""
    typed = typed_table(log_stream(spark, source, max_files_per_trigger), "user_logs")
    return start_file_sink(typed, table_path, checkpoint, available_now)


# --- per-user daily totals -------------------------------------------------

DAILY_PARTIAL_SCHEMA = T.StructType(
    [T.StructField("msno", T.StringType()), T.StructField("date", T.DateType()),
     T.StructField("rows", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in COUNTERS]
    + [T.StructField("total_secs", T.DoubleType()), T.StructField("batch_id", T.LongType())]
)


def daily_partials(batch: DataFrame) -> DataFrame:
    secs = F.col("total_secs")
    return (batch.select("msno", parse_yyyymmdd("date").alias("date"), *COUNTERS, "total_secs")
            .where(F.col("msno").isNotNull() & F.col("date").isNotNull())
            .groupBy("msno", "date").agg(
                F.count(F.lit(1)).alias("rows"),
                *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in COUNTERS],
                F.sum(F.when(~F.isnan(secs), secs)).alias("total_secs"),
            ))


def start_daily_listening(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    return start_partials(log_stream(spark, source, max_files_per_trigger), out_root, checkpoint,
                          daily_partials, available_now)


def merge_daily(parts: DataFrame) -> DataFrame:
    return parts.groupBy("msno", "date").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(c).alias(c) for c in COUNTERS],
        F.sum("total_secs").alias("total_secs"),
    )


def daily_listening(spark: SparkSession, out_root: str) -> DataFrame:
    """Current per-user daily totals merged from the batch partials."""
    merged = merge_daily(read_partials(spark, out_root, DAILY_PARTIAL_SCHEMA))
    return merged.withColumn("total_secs", F.coalesce(F.col("total_secs"), F.lit(0.0)))


def compact_daily_listening(spark: SparkSession, out_root: str) -> int | None:
    return compact_partials(spark, out_root, DAILY_PARTIAL_SCHEMA, merge_daily)


# --- listening features at a fixed reference date ----------------------------

LOG_PARTIAL_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()), T.StructField("days_mask", T.LongType()),
    T.StructField("n25", T.LongType()), T.StructField("n50", T.LongType()), T.StructField("n100", T.LongType()),
    T.StructField("secs30", T.DoubleType()), T.StructField("plays30", T.LongType()),
    T.StructField("last_week", T.DoubleType()), T.StructField("prev_week", T.DoubleType()),
    T.StructField("last_date", T.DateType()), T.StructField("batch_id", T.LongType()),
])


def start_log_features(spark: SparkSession, source: str, reference_date, out_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    return start_partials(log_stream(spark, source, max_files_per_trigger), out_root, checkpoint,
                          lambda b: log_partials(b, reference_date), available_now)


def compact_log_features(spark: SparkSession, out_root: str) -> int | None:
    return compact_partials(spark, out_root, LOG_PARTIAL_SCHEMA, merge_log_partials)


def streamed_log_features(spark: SparkSession, out_root: str, reference_date) -> DataFrame:
    """The ten listening features from every batch seen so far."""
    parts = read_partials(spark, out_root, LOG_PARTIAL_SCHEMA).drop("batch_id")
    return finish_log_features(merge_log_partials(parts), reference_date)


# --- data-quality counters ----------------------------------------------------

QUALITY_CHECKS = ("null_msno", "null_date", "bad_date", "null_counter", "bad_seconds", "future_date")
QUALITY_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in QUALITY_CHECKS]
                              + [T.StructField("batch_id", T.LongType())])


def quality_partials(batch: DataFrame, future_cutoff=DEFAULT_FUTURE_CUTOFF) -> DataFrame:
    parsed = parse_yyyymmdd("date")
    secs = F.col("total_secs")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COUNTERS])
    return batch.agg(
        F.count_if(F.col("msno").isNull()).alias("null_msno"),
        F.count_if(F.col("date").isNull()).alias("null_date"),
        F.count_if(F.col("date").isNotNull() & parsed.isNull()).alias("bad_date"),
        F.count_if(any_null).alias("null_counter"),
        F.count_if(secs.isNull() | F.isnan(secs) | (secs < 0)).alias("bad_seconds"),
        F.count_if(parsed > F.lit(future_cutoff).cast("date")).alias("future_date"),
    )


def start_log_quality(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                      future_cutoff=DEFAULT_FUTURE_CUTOFF, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    return start_partials(log_stream(spark, source, max_files_per_trigger), out_root, checkpoint,
                          lambda b: quality_partials(b, future_cutoff), available_now)


def compact_log_quality(spark: SparkSession, out_root: str) -> int | None:
    return compact_partials(spark, out_root, QUALITY_SCHEMA,
                            lambda p: p.agg(*[F.sum(c).alias(c) for c in QUALITY_CHECKS]))


def log_quality(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows failing each check so far; every check has a row, zero included."""
    parts = read_partials(spark, out_root, QUALITY_SCHEMA)
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS])
    return totals.unpivot([], list(QUALITY_CHECKS), "check_name", "rows")


__all__ = ["daily_listening", "ingest_logs", "log_quality", "run_to_end", "start_daily_listening",
           "start_log_features", "start_log_quality", "streamed_log_features"]
