"""Refreshing online feature records as listening logs and payments arrive.

Each feed is a stream of its own. A micro-batch is reduced to partial aggregates
under its batch id; then, for the users in the batch only, all their partials are
merged into the feed's features and written as changed entries. The store is the
published base with the latest changes of each feed laid over it, so a batch rewrites
neither the store nor the raw feeds, and a replayed batch replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators.features import (
    finish_log_features,
    finish_payment_features,
    log_partials,
    merge_log_partials,
    merge_payment_partials,
    payment_partials,
)
from churnlens.operators.keys import restrict_to
from churnlens.operators.online import DEFAULT_PREFIX, STORE_SCHEMA, apply_changes, encode_changes
from churnlens.streaming.common import compact_partials, read_partials
from churnlens.streaming.logs import LOG_PARTIAL_SCHEMA

PAYMENT_PARTIAL_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()), T.StructField("method", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("first_txn", T.DateType()), T.StructField("last_expire", T.DateType()),
    T.StructField("cancel", T.IntegerType()), T.StructField("latest", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
CHANGE_SCHEMA = T.StructType([*STORE_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class Feed:
    """How the rows of one feed become features: partials, their union, and the finished columns."""

    name: str
    schema: T.StructType
    reduce: Callable[[DataFrame, object], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, object], DataFrame]


LISTENING = Feed("listening", LOG_PARTIAL_SCHEMA, log_partials, merge_log_partials, finish_log_features)
PAYMENTS = Feed("payments", PAYMENT_PARTIAL_SCHEMA, lambda rows, _: payment_partials(rows), merge_payment_partials,
                finish_payment_features)


def refresh_batch(spark: SparkSession, feed: Feed, batch: DataFrame, batch_id: int, reference_date, root: str,
                  prefix: str = DEFAULT_PREFIX) -> None:
    """Store the batch's partials, then the features of its users from everything seen so far."""
    partials = f"{root}/{feed.name}/partials"
    feed.reduce(batch, reference_date).write.mode("overwrite").parquet(f"{partials}/batch_id={batch_id}")
    stored = read_partials(spark, partials, feed.schema)
    mine = restrict_to(stored, stored.where(F.col("batch_id") == batch_id), "msno")
    changes = encode_changes(feed.finish(feed.merge(mine), reference_date), prefix)
    changes.write.mode("overwrite").parquet(f"{root}/{feed.name}/changes/batch_id={batch_id}")


def start_refresh(spark: SparkSession, feed: Feed, arrivals: DataFrame, reference_date, root: str, checkpoint: str,
                  prefix: str = DEFAULT_PREFIX, available_now: bool = True) -> StreamingQuery:
    """Start keeping the features of ``feed`` current under ``root``, all at one reference date."""
    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: refresh_batch(spark, feed, batch, batch_id, reference_date, root.rstrip("/"), prefix))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(changes: DataFrame) -> DataFrame:
    return changes.groupBy("key").agg(F.max_by("fields", "batch_id").alias("fields"))


def refreshed_store(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """The published store ``base`` with the latest features of every feed refreshed under ``root``.

    Users without a record in ``base`` get none.
    """
    for feed in (LISTENING, PAYMENTS):
        base = apply_changes(base, _latest(read_partials(spark, f"{root.rstrip('/')}/{feed.name}/changes", CHANGE_SCHEMA)))
    return base


def compact_refresh(spark: SparkSession, feed: Feed, root: str) -> None:
    """Merge what past batches wrote, so that later batches and readers open few files."""
    compact_partials(spark, f"{root.rstrip('/')}/{feed.name}/partials", feed.schema, feed.merge)
    compact_partials(spark, f"{root.rstrip('/')}/{feed.name}/changes", CHANGE_SCHEMA, _latest)
