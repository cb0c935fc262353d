"""Shared plumbing: per-batch partial sinks and running queries to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlens.sources.storage import current_pointer, move_pointer, path_exists


def batch_partials_sink(out_root: str, reduce_batch: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``reduce_batch(batch)`` to ``<out_root>/batch_id=<id>``.

    Replaying a batch id (after a restart) overwrites its own folder, so every
    input row is counted exactly once in the union of the folders.
    """
    root = out_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce_batch(batch).write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def start_partials(stream: DataFrame, out_root: str, checkpoint: str,
                   reduce_batch: Callable[[DataFrame], DataFrame], available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_partials_sink(out_root, reduce_batch)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_file_sink(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet table with the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(out_path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _compacted_root(out_root: str) -> str:
    return out_root.rstrip("/") + "_compacted"


def _raw_partials(spark: SparkSession, out_root: str, schema) -> DataFrame:
    if not path_exists(spark, out_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_root)


def read_partials(spark: SparkSession, out_root: str, schema) -> DataFrame:
    """All partials so far: the latest compaction plus the batches written after it."""
    from pyspark.sql import functions as F

    parts = _raw_partials(spark, out_root, schema)
    pointer = f"{_compacted_root(out_root)}/_current"
    cur = current_pointer(spark, pointer)
    if cur is None:
        return parts
    compacted = spark.read.schema(schema).parquet(cur["path"])
    return compacted.unionByName(parts.where(F.col("batch_id") > F.lit(cur["upto"])))


def compact_partials(spark: SparkSession, out_root: str, schema,
                     merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Merge every partial written so far into one table, so reads stay cheap as batches pile up.

    The merged rows go to a new folder and a pointer records the last batch
    they cover; batch folders are left in place and later batches are still
    read on top. Returns the last covered batch id (None before any batch).
    """
    from pyspark.sql import functions as F

    current = read_partials(spark, out_root, schema)
    upto = current.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    root = _compacted_root(out_root)
    path = f"{root}/upto={upto}"
    merged = merge(current.where(F.col("batch_id") <= upto)).withColumn(
        "batch_id", F.lit(upto).cast("long"))
    merged.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(path)
    move_pointer(spark, f"{root}/_current", path=path, upto=int(upto))
    return int(upto)
