"""Erasing members who ask for it from every table and store that holds their data."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.online import DEFAULT_PREFIX, STORE_SCHEMA
from churnlens.schemas import RAW_SCHEMAS, RAW_TABLES, SERVICE_SCHEMAS
from churnlens.sources.raw import table_path
from churnlens.sources.storage import (
    current_pointer,
    date_entries,
    move_pointer,
    path_exists,
    publish_version,
    read_current,
    read_dates,
    replace_dates,
    write_counted,
)
from churnlens.workspace import new_run_path

log = logging.getLogger("churnlens")

SCHEMAS = {**RAW_SCHEMAS, **SERVICE_SCHEMAS}
#: Feedback comes before the predictions that it points to, while these are still there.
ERASED_TABLES = (*RAW_TABLES, "score_requests", "label_feedback", "prediction_log")
REPORT_SCHEMA = "table_name string, rows_removed bigint, rows_left bigint, members_removed bigint"


def stored_table(spark: SparkSession, data_dir: str, root: str, table: str) -> DataFrame:
    """What erasures under ``root`` have left of a table, or the table as it came before the first one."""
    current = current_pointer(spark, f"{root}/{table}/_current")
    return spark.read.schema(SCHEMAS[table]).parquet(current["path"] if current else table_path(data_dir, table))


def _members(spark: SparkSession, data_dir: str, root: str, run: str, members: DataFrame | None) -> DataFrame:
    """The members to erase, fixed by the first attempt of a run."""
    path = f"{root}/_members/{run}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        if members is None:
            members = stored_table(spark, data_dir, root, "score_requests").where("request_source = 'support_console'")
        write_counted(members.select("msno").dropna().distinct(), path)
    return spark.read.schema("msno string").parquet(path)


def erase_members_job(spark: SparkSession, data_dir: str, members: DataFrame | None = None, root: str | None = None,
                      run: str | None = None) -> DataFrame:
    """Write all seven tables anew without ``members``; one row of sizes for each table.

    ``members`` has a column ``msno``; by default these are the members whose requests came
    from the support console. Keys are compared exactly. Feedback on an erased prediction that
    stays loses its link. Each table is replaced at once by a new version under ``root``, so none is
    ever half rewritten. A run that was stopped goes on when it gets its ``run`` name again. The
    versions from before stay on disk until they are deleted there.
    """
    root = (root or new_run_path(spark, "erasure")).rstrip("/")
    run = run or uuid.uuid4().hex
    gone = _members(spark, data_dir, root, run, members)
    report = []
    for name in ERASED_TABLES:
        pointer = f"{root}/{name}/_current"
        done = current_pointer(spark, pointer)
        if done is None or done["run"] != run:
            table = stored_table(spark, data_dir, root, name)
            removed = table.join(gone, "msno", "left_semi").agg(F.count("*"), F.count_distinct("msno")).first()
            left = table.join(gone, "msno", "left_anti").select(*table.columns)
            if name == "label_feedback":
                left = _without_links(left, stored_table(spark, data_dir, root, "prediction_log").join(gone, "msno", "left_semi"))
            written = write_counted(left, f"{root}/{name}/versions/{uuid.uuid4().hex}")
            move_pointer(spark, pointer, path=written.path, run=run, rows_removed=removed[0], rows_left=written.rows,
                         members_removed=removed[1])
            log.info("erased %d rows of %d members from %s", *removed, name)
            done = current_pointer(spark, pointer)
        report.append((name, done["rows_removed"], done["rows_left"], done["members_removed"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _without_links(feedback: DataFrame, predictions: DataFrame) -> DataFrame:
    """Feedback whose links to ``predictions`` are cleared."""
    ids = predictions.select("prediction_id").dropna().distinct().withColumn("_gone", F.lit(True))
    return feedback.join(ids, "prediction_id", "left").withColumn(
        "prediction_id", F.when(F.col("_gone").isNull(), F.col("prediction_id"))).select(*feedback.columns)


def erase_from_stores(spark: SparkSession, members: DataFrame, snapshot_root: str | None = None,
                      history_root: str | None = None, store_root: str | None = None, prefix: str = DEFAULT_PREFIX) -> None:
    """Erase members from a published snapshot, from the snapshot history and from the online store, as far as given.

    Running it again after a stop finishes the work.
    """
    gone = members.select("msno").dropna().distinct()
    if snapshot_root and (current := current_pointer(spark, f"{snapshot_root}/_current")):
        snapshot = spark.read.parquet(current["path"])
        publish_version(spark, snapshot.join(gone, "msno", "left_anti").select(*snapshot.columns), snapshot_root)
    if store_root:
        keys = gone.select(F.concat(F.lit(prefix), "msno").alias("key"))
        publish_version(spark, read_current(spark, store_root, STORE_SCHEMA).join(keys, "key", "left_anti"), store_root)
    entry = date_entries(spark, history_root).orderBy("day").first() if history_root else None
    if entry:
        schema = spark.read.parquet(entry["path"]).schema
        history = read_dates(spark, history_root, schema, "snapshot_date")
        days = [r[0] for r in history.join(gone, "msno", "left_semi").select("snapshot_date").distinct().collect()]
        if days:
            left = history.where(F.col("snapshot_date").isin(days)).join(gone, "msno", "left_anti").select(*history.columns)
            replace_dates(spark, left, history_root, "snapshot_date", days)
