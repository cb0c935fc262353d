"""The offline snapshot history and the point-in-time backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schemas import MODEL_FEATURES


def history_rows(snapshot: DataFrame, source_pipeline: str | None, created_at) -> DataFrame:
    """One JSON feature document per distinct ``(msno, snapshot_date)``.

    ``snapshot_id`` is a 64-bit hash of the natural key, so reruns produce the
    same ids. A user with several differing rows keeps the greatest one.
    """
    one = snapshot.groupBy("msno", "snapshot_date").agg(
        F.max(F.struct(*[F.col(c) for c in MODEL_FEATURES])).alias("f"))
    return one.select(
        F.xxhash64(F.col("msno"), F.col("snapshot_date")).alias("snapshot_id"),
        "msno",
        "snapshot_date",
        F.to_json(F.col("f")).alias("features"),
        F.lit(source_pipeline).cast("string").alias("source_pipeline"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def shared_ids(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``snapshot_id`` of rows whose id another row has as well, among them or in the history."""
    within = rows.groupBy("snapshot_id").count().where("count > 1").select("snapshot_id")
    return within.unionByName(rows.join(history.select("snapshot_id"), "snapshot_id", "left_semi").select("snapshot_id"))
