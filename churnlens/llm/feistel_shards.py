"""A reproducible shuffle of a whole table into shards of equal length.

Rows are numbered by their ids. A Feistel network permutes the numbers, so the
place of a row follows from its number, the number of rows and a key: nothing is
sorted by random values, and the shuffle can be computed again for one row alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser with multiply and shift steps as the round function."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, key: int = 0) -> np.ndarray:
    """A permutation of ``range(size)``, applied to some of its numbers.

    The network permutes the next even power of two. A number that lands outside the
    range walks on along its cycle until it is inside again, four steps on average at most.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key * ROUNDS + r + 1) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, id_col: str = "doc_id", key: int = 0) -> DataFrame:
    """All columns of ``rows``, with ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and the slots of a shard run from 0 without
    gaps. The order of ids alone decides the place; null ids count as smallest, and rows
    with equal ids take the places of neighbours in any order. An empty table stays empty.

    Rows are dealt into ranges of ids and sorted there. Their numbers follow from the
    counts of the ranges, which are as few as the partitions.
    """
    ordered = (rows.repartitionByRange(id_col).sortWithinPartitions(id_col)
               .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part, inside = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = ordered.groupBy(part.alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    size = ordered.count()

    @F.arrow_udf("long")
    def place(number: pa.Array) -> pa.Array:
        return pa.array(permute(number.to_numpy(zero_copy_only=False), size, key))

    return (ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("_place", place(F.col("_start") + inside))
            .select(*rows.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).alias("slot")))
