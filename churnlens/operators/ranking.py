"""Exact positions in a global order without a single-task window.

A window without ``PARTITION BY`` moves every row into one task. Instead the
order key is cut into ranges at approximate quantiles, each range is numbered
by its own window, and the ranges are shifted by the running totals of the
ranges before them (a small table). A key value holding a large share of rows
(for example one score shared by a third of users) gets a range of its own,
which is split again by a hash of the tie-break columns, since rows with equal
keys may be ordered by that hash. Every window therefore holds about
``target_rows`` rows however skewed the key is.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_prefix_sum(df: DataFrame, order_col: str | Column, *, partition_by=(), weight: str | None = None,
                       descending: bool = False, tie_cols=(), target_rows: int = 1_000_000,
                       out: str = "prefix") -> DataFrame:
    """Add ``out``: the total ``weight`` (default 1 per row) of rows strictly before each row.

    Rows are ordered within ``partition_by`` by ``order_col`` (ascending, or
    descending), then by a hash of ``tie_cols``, then by ``tie_cols``. NULL
    keys sort last.
    """
    key = F.col(order_col) if isinstance(order_col, str) else order_col
    key = key.cast("double")
    if descending:
        key = -key
    key = F.coalesce(key, F.lit(float("inf")))
    parts = list(partition_by)
    ties = list(tie_cols)
    h = F.xxhash64(*[F.col(c) for c in ties]) if ties else F.lit(0).cast("long")
    d = df.withColumns({
        "_k": key,
        "_h": h,
        "_w": (F.col(weight) if weight else F.lit(1)).cast("long"),
    })
    buckets = max(2, math.ceil(d.count() / max(1, target_rows)))
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(10_000, 20 * buckets)
    qs = d.agg(F.percentile_approx("_k", probs, accuracy).alias("q")).first()["q"]
    qs = [float(q) for q in qs or [] if q is not None and not math.isinf(q) and not math.isnan(q)]
    mult = Counter(qs)
    heavy = {v: m for v, m in mult.items() if m >= 2}
    bounds = sorted(set(qs) | {math.nextafter(v, math.inf) for v in heavy}) or [0.0]
    splits = [-math.inf] + bounds + [math.inf]
    d = Bucketizer(splits=splits, inputCol="_k", outputCol="_bd", handleInvalid="keep") \
        .transform(d).withColumn("_b", F.col("_bd").cast("int")).drop("_bd")
    sub = F.lit(0).cast("long")
    for v, m in heavy.items():
        bits = min(16, max(1, math.ceil(math.log2(2 * m))))
        idx = splits.index(v)
        sub = F.when(F.col("_b") == idx, F.shiftright(F.col("_h"), 64 - bits)).otherwise(sub)
    d = d.withColumn("_s", sub)
    group = parts + ["_b", "_s"]
    totals = d.groupBy(*group).agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*parts).orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, F.coalesce(F.sum("_bw").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group).orderBy("_k", "_h", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        d.join(offsets, group, "inner")
        .withColumn(out, F.col("_off") + F.coalesce(F.sum("_w").over(inner), F.lit(0)))
        .drop("_k", "_h", "_w", "_b", "_s", "_off")
    )


def rank_rows(df: DataFrame, score_col: str, *, descending: bool = True, partition_by=(),
              tie_cols=("msno",), target_rows: int = 1_000_000, out: str = "rank") -> DataFrame:
    """1-based position of each row by score; equal scores are ordered by a hash of ``tie_cols``."""
    ranked = ordered_prefix_sum(df, score_col, partition_by=partition_by, descending=descending,
                                tie_cols=tie_cols, target_rows=target_rows, out="_before")
    return ranked.withColumn(out, (F.col("_before") + 1).cast("long")).drop("_before")
