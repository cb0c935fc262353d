"""Who is subscribed when, derived from payments.

A user's standing on a day is their payment with the latest transaction date up to
then; among payments of that date a cancellation wins, then the latest expiry. It is
packed into one number, so that the standing on many days takes one hash aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_yyyymmdd

#: Days from 0001-01-01 to 1970-01-01; dates with four-digit years then count from 0 and fit in 22 bits.
EARLIEST = 719_162
DAY = 1 << 22
RENEWAL_DAYS = 30


def _day_number(date: Column) -> Column:
    return F.unix_date(date).cast("long") + EARLIEST


def dated_payments(payment_txns: DataFrame, *others: str) -> DataFrame:
    """``(msno, paid, expires, cancelled, renews)`` and ``others`` for payments with a user and two valid dates."""
    return payment_txns.select(
        "msno", parse_yyyymmdd("transaction_date").alias("paid"), parse_yyyymmdd("membership_expire_date").alias("expires"),
        (F.coalesce(F.col("is_cancel"), F.lit(0)) == 1).alias("cancelled"),
        F.coalesce((F.col("is_auto_renew") == 1).cast("int"), F.lit(0)).alias("renews"), *others).dropna(subset=["msno", "paid", "expires"])


def standing(until: Column) -> Column:
    """Aggregate: the packed standing from the payments for which ``until`` holds."""
    packed = (_day_number(F.col("paid")) * 2 + F.col("cancelled").cast("long")) * DAY + _day_number(F.col("expires"))
    return F.max(F.when(until, packed))


def expiry(standing: Column) -> Column:
    return F.date_from_unix_date((F.pmod(standing, F.lit(DAY)) - EARLIEST).cast("int"))


def expiring_members(payments: DataFrame, first: dt.date, last: dt.date, *figures: Column) -> DataFrame:
    """``(msno, membership_expire_date)`` for users whose standing before ``first`` expires from then until ``last``.

    ``figures`` are further aggregates of the same users' payments before ``first``.
    """
    return (payments.where(F.col("paid") < F.lit(first)).groupBy("msno")
            .agg(expiry(standing(F.lit(True))).alias("membership_expire_date"), *figures)
            .where(F.col("membership_expire_date").between(F.lit(first), F.lit(last))))


def latest_list_price() -> Column:
    """Aggregate: the highest list price among the payments of a user's latest day, 0 where none is a number."""
    price = F.nanvl(F.col("plan_list_price").cast("double"), F.lit(None).cast("double"))
    return F.coalesce(F.max(F.struct("paid", price.alias("price")))["price"], F.lit(0.0))


def label_expiring_members(payment_txns: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(msno, membership_expire_date, is_churn)`` for users whose standing before ``first`` expires by ``last``.

    They have churned unless a payment from ``first`` until 30 days after the expiry
    carries them beyond it. Payments within these days shrink to one row per user and
    day before they meet the expiries.
    """
    payments = dated_payments(payment_txns)
    expiring = expiring_members(payments, first, last)
    in_time = F.col("paid").between(F.lit(first), F.lit(last + dt.timedelta(days=RENEWAL_DAYS)))
    renewals = payments.where(~F.col("cancelled") & in_time).groupBy("msno", "paid").agg(F.max("expires").alias("expires"))
    renewed = (F.col("paid") <= F.date_add("membership_expire_date", RENEWAL_DAYS)) \
        & (F.col("expires") > F.col("membership_expire_date"))
    return (expiring.join(renewals, "msno", "left").groupBy("msno", "membership_expire_date")
            .agg(F.when(F.max(renewed), 0).otherwise(1).cast("tinyint").alias("is_churn")))


def subscriber_movement(payment_txns: DataFrame, days: list[dt.date]) -> DataFrame:
    """``(month_end, active, gained, lost, churn_rate)`` for each of ``days`` but the first, against the one before."""
    standings = dated_payments(payment_txns).groupBy("msno").agg(
        *[standing(F.col("paid") <= F.lit(day)).alias(f"standing{i}") for i, day in enumerate(days)])
    active = standings.select(*[F.coalesce(expiry(F.col(f"standing{i}")) >= F.lit(day), F.lit(False)).alias(f"active{i}")
                               for i, day in enumerate(days)])
    months = []
    for i, day in list(enumerate(days))[1:]:
        now, before = F.col(f"active{i}"), F.col(f"active{i - 1}")
        months.append(F.struct(F.lit(day).alias("month_end"), F.count_if(now).alias("active"),
                               F.count_if(now & ~before).alias("gained"), F.count_if(before & ~now).alias("lost"),
                               F.count_if(before).alias("before")))
    return (active.agg(F.array(*months).alias("months")).select(F.inline("months"))
            .select("month_end", "active", "gained", "lost", F.try_divide("lost", "before").alias("churn_rate")))
