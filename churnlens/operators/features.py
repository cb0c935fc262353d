"""Per-user features from member profiles, payments and listening logs.

Each builder shrinks its fact table to one row per user before anything is
joined, with a single hash aggregation (partial aggregation runs before the
shuffle, so a hot account such as a shared device collapses map-side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.cleaning import clean_age, clean_city, clean_gender
from churnlens.functions.dates import parse_yyyymmdd
from churnlens.schemas import LOG_COUNTERS, UNKNOWN

# Sort key of an undated transaction: after every real epoch day.
UNDATED_DAY = 1 << 40

# Trailing windows, in days before the reference date (inclusive).
WINDOW_7D = 7
WINDOW_14D = 14
WINDOW_30D = 30


def date_literal(value: dt.date | str | Column) -> Column:
    """A reference date as a DATE column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def member_features(members: DataFrame) -> DataFrame:
    """``(msno, city, age, gender)`` for every member row; repeats are kept."""
    return members.select(
        "msno",
        clean_city("city").alias("city"),
        clean_age("bd").alias("age"),
        clean_gender("gender").alias("gender"),
    )


def _bits(days_ago: Column, width: int) -> Column:
    """Bit ``days_ago`` set when the day lies in ``0 .. width-1``; else NULL."""
    return F.when(days_ago.between(0, width - 1), F.call_function("shiftleft", F.lit(1).cast("long"), days_ago))


def daily_logs(user_logs: DataFrame) -> DataFrame:
    """The logs with one row for each user and day, which give the same features for every date."""
    secs = F.col("total_secs")
    return (user_logs.select("msno", _as_day(user_logs, "date").alias("date"), *LOG_COUNTERS,
                             F.when(~F.isnan(secs), secs).alias("total_secs")).dropna(subset=["msno", "date"])
            .groupBy("msno", "date").agg(*[F.sum(c).alias(c) for c in (*LOG_COUNTERS, "total_secs")]))


def daily_payments(payment_txns: DataFrame) -> DataFrame:
    """Payment partials for each user, day and payment method."""
    paid = payment_txns.withColumn("day", _as_day(payment_txns, "transaction_date")).dropna(subset=["msno", "day"])
    return payment_partials(paid, ["msno", "day"])


def log_partials(user_logs: DataFrame, reference_date, keys=("msno",)) -> DataFrame:
    """Mergeable per-user listening aggregates at ``reference_date``.

    Distinct listening days are kept as one bitmask per user (bit ``d`` for a
    log ``d`` days before the reference date): exact, and unlike several
    filtered distinct counts it needs no extra shuffle. Sums stay NULL when
    nothing contributed. Partials of disjoint row sets merge with
    :func:`merge_log_partials`.
    """
    r = date_literal(reference_date)
    date_col = F.col("date")
    if dict(user_logs.dtypes).get("date") == "string":
        date_col = parse_yyyymmdd(date_col)
    secs = F.col("total_secs")
    logs = user_logs.select(
        *keys,
        date_col.alias("date"),
        *[F.col(c) for c in ("num_25", "num_50", "num_100")],
        F.when(~F.isnan(secs), secs).alias("secs"),
        sum(F.coalesce(F.col(c), F.lit(0)) for c in LOG_COUNTERS).alias("plays"),
    ).withColumn("d", F.datediff(r, F.col("date")))
    d = F.col("d")
    in30 = d.between(0, WINDOW_30D - 1)
    return logs.groupBy(*keys).agg(
        F.bit_or(_bits(d, WINDOW_30D)).alias("days_mask"),
        F.sum(F.when(in30, F.col("num_25"))).alias("n25"),
        F.sum(F.when(in30, F.col("num_50"))).alias("n50"),
        F.sum(F.when(in30, F.col("num_100"))).alias("n100"),
        F.sum(F.when(in30, F.col("secs"))).alias("secs30"),
        F.sum(F.when(in30, F.col("plays"))).alias("plays30"),
        F.sum(F.when(d.between(0, WINDOW_7D - 1), F.col("secs"))).alias("last_week"),
        F.sum(F.when(d.between(WINDOW_7D, WINDOW_14D - 1), F.col("secs"))).alias("prev_week"),
        F.max("date").alias("last_date"),
    )


LOG_PARTIAL_SUMS = ("n25", "n50", "n100", "secs30", "plays30", "last_week", "prev_week")


def merge_log_partials(partials: DataFrame, keys=("msno",)) -> DataFrame:
    """Combine partials computed over disjoint sets of log rows."""
    return partials.groupBy(*keys).agg(
        F.bit_or("days_mask").alias("days_mask"),
        *[F.sum(c).alias(c) for c in LOG_PARTIAL_SUMS],
        F.max("last_date").alias("last_date"),
    )


def finish_log_features(partials: DataFrame, reference_date, keys=("msno",)) -> DataFrame:
    """The ten listening features from merged partials."""
    r = date_literal(reference_date)
    mask = F.coalesce(F.col("days_mask"), F.lit(0).cast("long"))
    n100 = F.coalesce(F.col("n100"), F.lit(0)).cast("double")
    plays = F.coalesce(F.col("plays30"), F.lit(0)).cast("double")
    a = F.coalesce(F.col("last_week"), F.lit(0.0))
    b = F.coalesce(F.col("prev_week"), F.lit(0.0))
    return partials.select(
        *keys,
        F.bit_count(mask.bitwiseAND(F.lit((1 << WINDOW_7D) - 1).cast("long"))).cast("double").alias("listen_days_7d"),
        F.bit_count(mask.bitwiseAND(F.lit((1 << WINDOW_14D) - 1).cast("long"))).cast("double").alias("listen_days_14d"),
        F.bit_count(mask).cast("double").alias("listen_days_30d"),
        F.coalesce(F.col("n25"), F.lit(0)).cast("double").alias("num_25_30d"),
        F.coalesce(F.col("n50"), F.lit(0)).cast("double").alias("num_50_30d"),
        n100.alias("num_100_30d"),
        F.coalesce(F.col("secs30"), F.lit(0.0)).alias("total_secs_30d"),
        F.when(plays > 0, n100 / plays).otherwise(F.lit(0.0)).alias("completion_ratio_30d"),
        F.when(b > 0, (b - a) / b).otherwise(F.lit(0.0)).alias("engagement_drop_ratio"),
        F.datediff(r, F.col("last_date")).cast("double").alias("days_since_last_listen"),
    )


def window_pruned_logs(user_logs: DataFrame, reference_date) -> DataFrame:
    """The log rows the ten features need, read so that the scan scales with the window.

    Counters matter only inside the 30-day window, while every row still
    counts for the latest listening date. The result is the union of every
    row's ``msno`` and ``date`` (counters NULL) and the window's rows with
    their counters, selected by a range on the date column, ``YYYYMMDD`` text or
    DATE, that the Parquet reader pushes down. Sums see each window row once; the
    latest date and the distinct-day bitmask are unaffected by the repeats.
    """
    if isinstance(reference_date, dt.datetime):
        reference_date = reference_date.date()
    if isinstance(reference_date, str):
        reference_date = dt.date.fromisoformat(reference_date)
    types = dict(user_logs.dtypes)
    if not isinstance(reference_date, dt.date) or types.get("date") not in ("string", "date"):
        return user_logs
    lo, hi = reference_date - dt.timedelta(days=WINDOW_30D - 1), reference_date
    if types["date"] == "string":
        lo, hi = lo.strftime("%Y%m%d"), hi.strftime("%Y%m%d")
    dates_only = user_logs.select(
        "msno", "date", *[F.lit(None).cast(types[c]).alias(c) for c in user_logs.columns
                          if c not in ("msno", "date")])
    window = user_logs.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    return dates_only.unionByName(window)


def log_features(user_logs: DataFrame, reference_date) -> DataFrame:
    """The ten listening features per user at ``reference_date``.

    ``user_logs`` may carry the date as YYYYMMDD text or as a DATE. One hash
    aggregation per user over :func:`window_pruned_logs`; partial aggregation
    runs before the shuffle, so a hot account (a shared device) collapses
    map-side.
    """
    logs = window_pruned_logs(user_logs, reference_date)
    return finish_log_features(log_partials(logs, reference_date), reference_date)


def _as_day(rows: DataFrame, col: str) -> Column:
    """A date column as it is, and YYYYMMDD text parsed."""
    return F.col(col) if dict(rows.dtypes)[col] == "date" else parse_yyyymmdd(col)


def payment_partials(payment_txns: DataFrame, keys=("msno",)) -> DataFrame:
    """Mergeable payment aggregates per key and payment method."""
    tx = payment_txns.select(
        *keys,
        F.col("payment_method_id").alias("method"),
        _as_day(payment_txns, "transaction_date").alias("txn_date"),
        _as_day(payment_txns, "membership_expire_date").alias("expire_date"),
        F.coalesce(F.col("is_cancel"), F.lit(0)).cast("int").alias("cancel"),
        F.coalesce(F.col("is_auto_renew"), F.lit(0)).cast("int").alias("renew"),
    )
    # The latest transaction as one long, so the raw-row aggregate stays a
    # hash aggregate: epoch day * 2 + renewal flag, with undated rows above
    # every date (a NULL date counts as latest).
    day = F.coalesce(F.unix_date("txn_date").cast("long"), F.lit(UNDATED_DAY))
    latest_key = day * 2 + F.col("renew").cast("long")
    return tx.groupBy(*keys, "method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("txn_date").alias("first_txn"),
        F.max("expire_date").alias("last_expire"),
        F.max("cancel").alias("cancel"),
        F.max(latest_key).alias("latest"),
    )


def merge_payment_partials(partials: DataFrame, keys=("msno",)) -> DataFrame:
    """Combine partials computed over disjoint sets of payments."""
    return partials.groupBy(*keys, "method").agg(
        F.sum("rows").alias("rows"), F.min("first_txn").alias("first_txn"), F.max("last_expire").alias("last_expire"),
        F.max("cancel").alias("cancel"), F.max("latest").alias("latest"))


def finish_payment_features(partials: DataFrame, reference_date, keys=("msno",)) -> DataFrame:
    """The five payment features from merged partials."""
    # Most rows wins; ties go to a NULL method, then to the lowest id.
    method_rank = F.struct(
        F.col("rows").alias("rows"),
        F.col("method").isNull().cast("int").alias("is_null"),
        (-F.col("method")).alias("neg_method"),
    )
    per_user = partials.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.min("first_txn").alias("first_txn"),
        F.max("last_expire").alias("last_expire"),
        F.max("cancel").alias("cancel"),
        F.max("latest").alias("latest"),
        F.max(method_rank).alias("dominant"),
    )
    dominant = F.col("dominant")
    return per_user.select(
        *keys,
        F.col("rows").cast("double").alias("transaction_count"),
        F.when(
            F.col("first_txn").isNotNull(),
            F.datediff(F.coalesce(F.col("last_expire"), date_literal(reference_date)), F.col("first_txn")) / F.lit(30.0),
        ).otherwise(F.lit(0.0)).alias("service_months"),
        F.col("cancel").cast("double").alias("had_cancel"),
        F.pmod(F.col("latest"), F.lit(2)).cast("double").alias("latest_is_auto_renew"),
        F.when(dominant["is_null"] == 1, F.lit(UNKNOWN))
        .otherwise((-dominant["neg_method"]).cast("string"))
        .alias("dominant_payment_method"),
    )


def transaction_features(payment_txns: DataFrame, reference_date) -> DataFrame:
    """Count, tenure, cancel, renewal and dominant payment method per user.

    Two chained aggregations: first per ``(msno, payment_method_id)`` (which
    also carries every per-user statistic as a mergeable partial), then per
    ``msno``. The second shuffle moves only the small pre-aggregated rows.
    """
    return finish_payment_features(payment_partials(payment_txns), reference_date)


def reference_date(payment_txns: DataFrame, user_logs: DataFrame) -> DataFrame:
    """One row: the latest parsed transaction, expiry or listening date.

    Expiry dates count, so one far-future expiry moves the date far past the
    last log. Evaluating the result fails when no date parses at all.
    """
    dates = payment_txns.select(
        F.greatest(parse_yyyymmdd("transaction_date"), parse_yyyymmdd("membership_expire_date")).alias("d")
    ).unionByName(user_logs.select(parse_yyyymmdd("date").alias("d")))
    r = F.max("d")
    return dates.agg(
        F.when(r.isNull(), F.raise_error(F.lit("no parseable transaction, expiry or log date")))
        .otherwise(r).cast("date").alias("reference_date")
    )


def resolve_reference_date(payment_txns: DataFrame, user_logs: DataFrame) -> dt.date:
    """The default reference date as a Python date (one small aggregate)."""
    return reference_date(payment_txns, user_logs).first()["reference_date"]
