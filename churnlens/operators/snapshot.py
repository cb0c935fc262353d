"""Assembling the per-user feature snapshot from the four raw feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.operators.features import (
    daily_logs,
    daily_payments,
    date_literal,
    finish_log_features,
    finish_payment_features,
    log_features,
    log_partials,
    member_features,
    merge_payment_partials,
    resolve_reference_date,
    transaction_features,
)
from churnlens.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SNAPSHOT_COLUMNS, UNKNOWN


def join_features(labels: DataFrame, members: DataFrame, payment_txns: DataFrame,
                  user_logs: DataFrame, reference_date) -> DataFrame:
    """The labelled spine left-joined to member, payment and log features, unfilled.

    One row per label row times each member row of the same ``msno`` (exact
    text); users without a label get no row. Features missing for a user stay
    NULL here; :func:`fill_snapshot` applies the final defaults.
    """
    return _joined(labels, members, transaction_features(payment_txns, reference_date),
                   log_features(user_logs, reference_date), reference_date)


def _joined(labels: DataFrame, members: DataFrame, payments: DataFrame, listening: DataFrame, reference_date) -> DataFrame:
    r = date_literal(reference_date)
    spine = labels.select("msno", "is_churn")
    joined = spine.join(member_features(members), "msno", "left").join(payments, "msno", "left").join(listening, "msno", "left")
    return joined.select(
        "msno",
        F.col("is_churn").cast("tinyint").alias("is_churn"),
        r.alias("snapshot_date"),
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )


def fill_snapshot(unfilled: DataFrame) -> DataFrame:
    """Missing numerics become 0.0 and missing categoricals ``'unknown'``."""
    return unfilled.select(
        "msno",
        "is_churn",
        "snapshot_date",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL_FEATURES],
    ).select(*SNAPSHOT_COLUMNS)


def build_snapshot(labels: DataFrame, members: DataFrame, payment_txns: DataFrame,
                   user_logs: DataFrame, reference_date: dt.date | str | None = None
                   ) -> tuple[DataFrame, dt.date]:
    """The filled snapshot and its reference date (resolved from the data when absent)."""
    if reference_date is None:
        reference_date = resolve_reference_date(payment_txns, user_logs)
    elif isinstance(reference_date, str):
        reference_date = dt.date.fromisoformat(reference_date)
    unfilled = join_features(labels, members, payment_txns, user_logs, reference_date)
    return fill_snapshot(unfilled), reference_date


def point_in_time_inputs(payment_txns: DataFrame, user_logs: DataFrame, reference_date
                         ) -> tuple[DataFrame, DataFrame]:
    """Payments and logs dated on or before the reference date (undated rows dropped).

    Expiry dates after the reference date are kept as they are.
    """
    return payment_txns.where(on_or_before("transaction_date", reference_date)), \
        user_logs.where(on_or_before("date", reference_date))


def on_or_before(col: str, reference_date) -> Column:
    """Parsed date on or before the reference date, plus a text bound the Parquet reader can push down.

    For exactly eight digits, text order is date order, so the text bound never
    drops a valid row; the parsed comparison stays exact for everything else.
    """
    parsed = parse_yyyymmdd(col) <= date_literal(reference_date)
    if isinstance(reference_date, (dt.date, str)):
        day = reference_date if isinstance(reference_date, dt.date) else dt.date.fromisoformat(reference_date)
        return (F.col(col) <= F.lit(day.strftime("%Y%m%d"))) & parsed
    return parsed


def build_point_in_time_snapshot(labels: DataFrame, members: DataFrame, payment_txns: DataFrame,
                                 user_logs: DataFrame, reference_date) -> DataFrame:
    """The snapshot at a date using only payments and logs known by that date."""
    if isinstance(reference_date, str):
        reference_date = dt.date.fromisoformat(reference_date)
    tx, logs = point_in_time_inputs(payment_txns, user_logs, reference_date)
    return fill_snapshot(join_features(labels, members, tx, logs, reference_date))


def build_snapshot_from_days(labels: DataFrame, members: DataFrame, payment_days: DataFrame, log_days: DataFrame,
                             reference_date: dt.date) -> DataFrame:
    """The point-in-time snapshot at a date from the daily rows of both feeds, which serve any number of dates."""
    payments = merge_payment_partials(payment_days.where(F.col("day") <= F.lit(reference_date)))
    listening = log_features(log_days.where(F.col("date") <= F.lit(reference_date)), reference_date)
    return fill_snapshot(_joined(labels, members, finish_payment_features(payments, reference_date), listening, reference_date))


def build_dated_snapshots(labels: DataFrame, members: DataFrame, payment_txns: DataFrame,
                          user_logs: DataFrame) -> DataFrame:
    """Point-in-time snapshots of users who each have dates of their own.

    ``labels`` has ``msno``, ``is_churn`` and ``snapshot_date``. Both feeds are read once and
    shrink to one row for each user and day before these meet the user's dates.
    """
    keys = ["msno", "snapshot_date"]
    dates = labels.select(*keys).dropna().distinct()
    at = F.col("snapshot_date")
    payments = merge_payment_partials(daily_payments(payment_txns).join(dates, "msno").where(F.col("day") <= at), keys)
    logs = log_partials(daily_logs(user_logs).join(dates, "msno").where(F.col("date") <= at), at, keys)
    return fill_snapshot(
        labels.select("msno", F.col("is_churn").cast("tinyint").alias("is_churn"), "snapshot_date")
        .join(member_features(members), "msno", "left").join(finish_payment_features(payments, at, keys), keys, "left")
        .join(finish_log_features(logs, at, keys), keys, "left"))
