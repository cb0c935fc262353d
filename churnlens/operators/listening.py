"""Listening habits from the daily logs: lasting drops, shared accounts and quantiles over any range of days."""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.operators.snapshot import on_or_before
from churnlens.schemas import LOG_COUNTERS
from churnlens.sources.storage import publish_version, read_current

log = logging.getLogger("churnlens")

SECONDS_A_DAY = 86_400


def _valid_seconds(col: str) -> F.Column:
    secs = F.col(col)
    return secs.isNotNull() & ~F.isnan(secs) & (secs >= 0) & (secs < math.inf)


def listening_breaks(user_logs: DataFrame, reference_date: dt.date) -> DataFrame:
    """``(msno, break_date, plays_before, plays_after)``: the largest lasting drop of each listener who has one.

    The days from a user's first log to ``reference_date`` are cut in two where the plays so
    far exceed an even spread by most; the earliest such day counts. On days without plays the
    excess only shrinks, so the cut comes right after a day with logs, and days without any need no rows.
    """
    plays = sum(F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in LOG_COUNTERS)
    daily = (user_logs.where(F.col("msno").isNotNull() & on_or_before("date", reference_date))
             .groupBy("msno", parse_yyyymmdd("date").alias("day")).agg(F.sum(plays).alias("plays")))
    user = Window.partitionBy("msno")
    first = F.min("day").over(user)
    days = daily.select(
        "msno", "day", F.sum("plays").over(user.orderBy("day")).alias("so_far"), F.sum("plays").over(user).alias("total"),
        (F.datediff("day", first) + 1).cast("long").alias("k"), (F.datediff(F.lit(reference_date), first) + 1).cast("long").alias("n"))
    excess = F.col("n") * F.col("so_far") - F.col("k") * F.col("total")
    cut = days.where("k < n").groupBy("msno").agg(F.max(F.struct(
        excess.alias("excess"), (-F.col("k")).alias("earliest"), "day", "so_far", "total", "n")).alias("cut")).select("msno", "cut.*")
    k = -F.col("earliest")
    return cut.where("excess > 0").select(
        "msno", F.date_add("day", 1).alias("break_date"), (F.col("so_far") / k).alias("plays_before"),
        ((F.col("total") - F.col("so_far")) / (F.col("n") - k)).alias("plays_after"))


def shared_accounts(user_logs: DataFrame) -> DataFrame:
    """``(msno, days_over, first_day_over, max_day_secs, log_rows)`` of accounts that play more than 24 hours in a day.

    Repeated rows count once. Only accounts that exceed a day with their repeated rows can
    do so without them, so rows are compared for these few accounts alone. To find them, the
    sums of all days are kept by a hash of the account, which takes less memory than its
    name. An account that shares its hash with one of them is compared too, and drops out.
    """
    day, account = parse_yyyymmdd("date"), F.xxhash64("msno")
    rows = user_logs.where(F.col("msno").isNotNull() & day.isNotNull() & _valid_seconds("total_secs"))
    # Sums may differ in their last digits by the order of rows, hence the margin.
    # Large files hold so many accounts and days that the sums of one would fill a task's memory: parts are made even first.
    suspects = rows.select(account.alias("account"), F.unix_date(day).alias("day"), "total_secs").hint("rebalance") \
        .groupBy("account", "day").agg(F.sum("total_secs").alias("secs")) \
        .where(F.col("secs") > SECONDS_A_DAY * (1 - 1e-9)).select("account").distinct()
    daily = rows.join(suspects, account == F.col("account"), "left_semi").distinct().groupBy("msno", day.alias("day")).agg(
        F.sum("total_secs").alias("secs"), F.count("*").alias("rows"))
    exceeds = F.col("secs") > SECONDS_A_DAY
    return daily.groupBy("msno").agg(
        F.count_if(exceeds).alias("days_over"), F.min(F.when(exceeds, F.col("day"))).alias("first_day_over"),
        F.max("secs").alias("max_day_secs"), F.sum("rows").alias("log_rows")).where("days_over > 0")


#: Points that stand for one day's values; each has the same weight.
POINTS = 500
SUMMARY_SCHEMA = "day date, rows bigint, content decimal(38,0), points array<double>"


def refresh_daily_summaries(spark: SparkSession, user_logs: DataFrame, root: str) -> list[dt.date]:
    """Bring the summaries of listening time under ``root`` up to date; returns the days summarised anew.

    A summary holds evenly spaced quantiles of one day's seconds. Counts and sums of hashes tell
    which days' logs have changed; only these are summarised again. Days without logs leave the store.
    """
    values = user_logs.where(_valid_seconds("total_secs")).select(parse_yyyymmdd("date").alias("day"), "total_secs").where(
        "day is not null")
    now = values.groupBy("day").agg(F.count("*").alias("rows"), F.sum(F.xxhash64("total_secs").cast("decimal(38,0)"))
                                    .cast("decimal(38,0)").alias("content")).checkpoint()
    stored = read_current(spark, root, SUMMARY_SCHEMA)
    kept = stored.join(now, ["day", "rows", "content"], "left_semi")
    changed = now.join(stored, ["day", "rows", "content"], "left_anti")
    levels = [(i + 0.5) / POINTS for i in range(POINTS)]
    points = values.join(F.broadcast(changed.select("day")), "day").groupBy("day").agg(
        F.percentile_approx("total_secs", levels, 20 * POINTS).alias("points"))
    publish_version(spark, kept.unionByName(changed.join(points, "day")), root)
    days = sorted(r["day"] for r in changed.select("day").collect())
    log.info("summarised the listening time of %d days anew", len(days))
    return days


def listening_quantiles(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]], percents=(10, 25, 50, 75, 90)) -> DataFrame:
    """``(first_day, last_day, q_pct, rows, value)`` for ranges of days, from their summaries alone.

    Ranks are off by about 0.1% of the values. Ranges may overlap; those without values have no row.
    """
    asked = F.explode(F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in ranges)))
    days = summaries.select("day", "rows", "points", asked.alias("r")).select("r.*", "day", "rows", "points").where(
        F.col("day").between(F.col("first_day"), F.col("last_day"))).distinct()
    key = ["first_day", "last_day"]
    weighted = days.select(*key, "rows", F.explode("points").alias("value")).groupBy(*key, "value").agg(
        F.sum(F.col("rows") / POINTS).alias("weight"))
    # A range has at most POINTS values for each of its days.
    up_to = weighted.withColumn("rank", F.sum("weight").over(Window.partitionBy(*key).orderBy("value")))
    totals = days.groupBy(*key).agg(F.sum("rows").alias("rows")).withColumn(
        "q_pct", F.explode(F.array(*(F.lit(p) for p in percents))))
    reached = F.col("rank") >= F.col("rows") * F.col("q_pct") / 100 - 1e-6
    return (totals.join(up_to, key).groupBy(*key, "q_pct", "rows").agg(F.min(F.when(reached, F.col("value"))).alias("value"))
            .select(*key, "q_pct", "rows", "value"))
