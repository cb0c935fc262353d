"""Writing job outputs and reading them back."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("churnlens")


@dataclass(frozen=True)
class WriteReport:
    path: str
    rows: int


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> WriteReport:
    """Write ``df`` as Parquet and count its rows during the same pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get.get("rows", 0) or 0)
    return WriteReport(path, rows)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when absent."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def move_pointer(spark: SparkSession, pointer: str, **values) -> None:
    """Record ``values`` as the newest entry of ``pointer``.

    Entries are only ever added, so a stop while one is written leaves the one before it in force.
    """
    last = current_pointer(spark, pointer)
    entry = {"entry": last["entry"] + 1 if last else 0, **values}
    spark.createDataFrame([entry]).coalesce(1).write.mode("append").parquet(pointer)


def current_pointer(spark: SparkSession, pointer: str) -> Row | None:
    """The newest complete entry, or None before the first."""
    if not path_exists(spark, pointer):
        return None
    try:
        return spark.read.parquet(pointer).orderBy(F.desc("entry")).first()
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # the first entry was never completed
            return None
        raise


def publish_version(spark: SparkSession, df: DataFrame, root: str) -> WriteReport:
    """Write ``df`` as a new version under ``root`` and then point ``root`` at it.

    Readers follow the pointer, so they see either the previous version or the
    new one, never a half-written table.
    """
    root = root.rstrip("/")
    path = f"{root}/versions/{uuid.uuid4().hex}"
    report = write_counted(df, path)
    move_pointer(spark, f"{root}/_current", path=path)
    return report


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current version under ``root``, or an empty frame of ``schema`` before the first."""
    root = root.rstrip("/")
    current = current_pointer(spark, f"{root}/_current")
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current["path"])


DATE_ENTRY = "day date, path string, entry bigint, run string"


def date_entries(spark: SparkSession, root: str) -> DataFrame:
    """Which folder holds the rows of each date of a dated table: the newest entry of the date."""
    newest = F.max(F.struct("entry", "path", "run")).alias("newest")
    return (read_if_exists(spark, f"{root.rstrip('/')}/_dates", DATE_ENTRY).groupBy("day").agg(newest)
            .select("day", "newest.*"))


def replace_dates(spark: SparkSession, rows: DataFrame, root: str, date_col: str, dates: Iterable[dt.date],
                  run: str = "") -> WriteReport:
    """Make ``rows`` everything that a dated table holds for ``dates``, also where there are none.

    Rows go to a new folder, partitioned by date, which then becomes the one that counts for
    these dates. Until then, and after a stop, readers see the rows from before.
    """
    root = root.rstrip("/")
    last = date_entries(spark, root).agg(F.max("entry")).first()[0]
    report = write_counted(rows, f"{root}/data/{uuid.uuid4().hex}", partition_by=[date_col])
    entry = 0 if last is None else last + 1
    spark.createDataFrame([(day, report.path, entry, run) for day in dates], DATE_ENTRY).coalesce(1).write.mode(
        "append").parquet(f"{root}/_dates")
    return report


def read_dates(spark: SparkSession, root: str, schema, date_col: str) -> DataFrame:
    """The rows that count for each date of a dated table."""
    current: dict[str, list[dt.date]] = {}
    for e in date_entries(spark, root).collect():
        current.setdefault(e["path"], []).append(e["day"])
    table = spark.createDataFrame([], schema)
    for path, days in sorted(current.items()):
        table = table.unionByName(spark.read.schema(schema).parquet(path).where(F.col(date_col).isin(days)))
    return table
