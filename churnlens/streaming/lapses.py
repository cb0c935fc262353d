"""Alerts for listeners who fall silent, raised by a timer of their own while logs stream in."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.schemas import RAW_SCHEMAS
from churnlens.sources.raw import read_stream
from churnlens.streaming.common import compact_partials, read_partials, start_partials

SILENT_DAYS = 30
DAY_MS = 86_400_000
EPOCH = dt.date(1970, 1, 1)

#: What one micro-batch says about a silence; the latest batch is right. ``stands`` is false for withdrawn alerts.
EVENT_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()), T.StructField("last_listen", T.IntegerType()),
    T.StructField("returned_on", T.IntegerType()), T.StructField("stands", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
])


def silences(days: list[int], today: int) -> dict[int, int | None]:
    """The last day before each silence that was long enough by ``today``, with the day of return if there is one."""
    return {a: b for a, b in zip(days, [*days[1:], None], strict=False)
            if a + SILENT_DAYS <= today and (b is None or b > a + SILENT_DAYS)}


def _once_a_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated days go before the shuffle, so a shared account with very many rows stays small."""
    for rows in batches:
        yield rows.drop_duplicates()


def start_lapse_alerts(spark: SparkSession, source: str, last_day: dt.date | None, out_root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Follow the listening days of every user and write alerts, and corrections to them, for each micro-batch.

    A user's state is the set of their listening days. A timer wakes it when the silence
    after the last one has lasted long enough, without another row of the user. Rows may come
    however late: one that falls into a silence moves or withdraws its alert. Days after
    ``last_day`` don't count; without it the clock decides which silences are over.
    """
    end = None if last_day is None else (last_day - EPOCH).days

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(state.get[0]) if state.exists else []
        days = sorted(set(known).union(*(rows["day"].tolist() for rows in batches)))
        clock = state.getCurrentProcessingTimeMs()
        today = clock // DAY_MS if end is None else min(end, clock // DAY_MS)
        before, now = silences(known, today), silences(days, today)
        state.update((days,))
        due = days[-1] + SILENT_DAYS
        if today < due and (end is None or due <= end):
            state.setTimeoutDuration(due * DAY_MS - clock)
        rows = [(key[0], day, back, True) for day, back in now.items()]
        rows += [(key[0], day, None, False) for day in before.keys() - now.keys()]
        yield pd.DataFrame(rows, columns=["msno", "last_listen", "returned_on", "stands"]).astype({"returned_on": "Int32"})

    logs = read_stream(spark, source, RAW_SCHEMAS["user_logs"], max_files_per_trigger)
    days = logs.select("msno", F.unix_date(parse_yyyymmdd("date")).alias("day")).dropna()
    days = days if end is None else days.where(F.col("day") <= end)
    events = days.mapInPandas(_once_a_day, "msno string, day int").groupBy("msno").applyInPandasWithState(
        follow, "msno string, last_listen int, returned_on int, stands boolean", "days array<int>", "append",
        GroupStateTimeout.ProcessingTimeTimeout)
    # Timers ask for one batch after another, also without new rows. A run that only takes what is there has to end.
    setting, usual = "spark.sql.streaming.noDataMicroBatches.enabled", None
    if available_now:
        usual = spark.conf.get(setting)
        spark.conf.set(setting, "false")
    try:
        return start_partials(events, out_root, checkpoint, lambda batch: batch, available_now)
    finally:
        if usual is not None:
            spark.conf.set(setting, usual)


def _latest(events: DataFrame) -> DataFrame:
    newest = F.max(F.struct("batch_id", "stands", "returned_on")).alias("newest")
    return events.groupBy("msno", "last_listen").agg(newest).select("msno", "last_listen", "newest.*")


def compact_lapse_alerts(spark: SparkSession, out_root: str) -> int | None:
    """Merge what all micro-batches have said so far into one table."""
    return compact_partials(spark, out_root, EVENT_SCHEMA, lambda events: _latest(events).drop("batch_id"))


def lapse_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """``(msno, last_listen, alert_date, returned_on)`` of all alerts that stand."""
    day = F.date_from_unix_date
    return _latest(read_partials(spark, out_root, EVENT_SCHEMA)).where("stands").select(
        "msno", day("last_listen").alias("last_listen"), day(F.col("last_listen") + SILENT_DAYS).alias("alert_date"),
        day("returned_on").alias("returned_on"))
