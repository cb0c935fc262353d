"""Continuous subscriptions, the breaks between them, and how long they last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.snapshot import on_or_before
from churnlens.operators.subscriptions import RENEWAL_DAYS, dated_payments, expiry, standing


def _active_days(payments: DataFrame) -> DataFrame:
    """``(msno, first, last, renews)``: the stretches of days on which one payment keeps a user active.

    A payment stands until the day before the next one. Payments shrink to one row for each
    user and day first, so a user's window never holds more rows than there are days.
    """
    days = payments.groupBy("msno", "paid").agg(standing(F.lit(True)).alias("standing"), F.max("renews").alias("renews"))
    following = F.lead("paid").over(Window.partitionBy("msno").orderBy("paid"))
    return (days.select("msno", F.col("paid").alias("first"), "renews",
                        F.least(expiry(F.col("standing")), F.date_sub(following, 1)).alias("last"))
            .where("last >= first"))


def subscription_spells(payment_txns: DataFrame) -> DataFrame:
    """``(msno, spell, first_day, last_day, active_days, days_away, auto_renew)``, one row for each continuous subscription.

    Active days at most 30 days apart belong together, since a renewal within 30 days is no
    churn. ``days_away`` is the time since the user's previous spell; ``auto_renew`` tells
    whether a payment of the first day renews itself.
    """
    by_time = Window.partitionBy("msno").orderBy("first")
    new = F.coalesce(F.datediff("first", F.lag("last").over(by_time)) > RENEWAL_DAYS, F.lit(True))
    numbered = _active_days(dated_payments(payment_txns)).withColumn("new", new.cast("int")).withColumn(
        "spell", F.sum("new").over(by_time).cast("int"))
    spells = numbered.groupBy("msno", "spell").agg(
        F.min("first").alias("first_day"), F.max("last").alias("last_day"),
        F.sum(F.datediff("last", "first") + 1).alias("active_days"), F.max(F.col("new") * F.col("renews")).alias("auto_renew"))
    before = F.lag("last_day").over(Window.partitionBy("msno").orderBy("spell"))
    return spells.select("msno", "spell", "first_day", "last_day", "active_days",
                         F.datediff("first_day", before).alias("days_away"), "auto_renew")


def subscription_survival(payment_txns: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(auto_renew, days, at_risk, ended, survival)``: the share of subscriptions that outlast each length.

    Kaplan-Meier estimate from the payments known at ``cutoff``. A spell has ended if it
    could have been renewed until then and wasn't; those still running count as long as they
    have been seen. There is one row for each length in days at which a spell ended.
    """
    until = F.lit(cutoff)
    known = payment_txns.where(on_or_before("transaction_date", cutoff))
    lengths = subscription_spells(known).select(
        "auto_renew", (F.datediff(F.least("last_day", until), "first_day") + 1).alias("days"),
        (F.date_add("last_day", RENEWAL_DAYS) <= until).alias("over"))
    counts = lengths.groupBy("auto_renew", "days").agg(F.count("*").alias("spells"), F.count_if("over").alias("ended"))
    # One row for each group and length in days, so both windows stay small.
    longer = Window.partitionBy("auto_renew").orderBy(F.desc("days"))
    shorter = Window.partitionBy("auto_renew").orderBy("days")
    return (counts.withColumn("at_risk", F.sum("spells").over(longer)).where("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
            .select("auto_renew", "days", "at_risk", "ended", "survival"))
