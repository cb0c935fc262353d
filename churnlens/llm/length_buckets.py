"""Packing documents into padded batches with little padding.

A sequence is padded to the upper length of its bucket. The bucket lengths are
chosen by dynamic programming over the histogram of all sequence lengths, so
that no other choice of as many buckets pads less. Batches are then filled
inside each bucket up to a budget of padded tokens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.chunk_tokens import PieceTokenizer
from churnlens.llm.columns import id_and_text, text_slices

#: Rows that one window numbers at once. Each such group ends with a batch that may not be full.
GROUP_ROWS = 32_768


def token_counts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens)`` of each whole text, end id included; a null text counts as empty."""
    source = id_and_text(docs, id_col, text_col)

    def count(batches):
        tokenizer = PieceTokenizer(model)
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(tokenizer.count(part.column("text")), pa.int64())],
                    ["doc_id", "n_tokens"])

    return source.mapInArrow(count, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def best_bucket_lengths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets that pad the given sequences least.

    ``best[j]`` is the least padding for the j shortest lengths with the buckets
    used so far; one more bucket ends at length j and starts behind some length i.
    """
    order = np.argsort(lengths)
    size = np.asarray(lengths, dtype=np.int64)[order]
    count = np.asarray(counts, dtype=np.int64)[order]
    n = len(size)
    if n <= buckets:
        return size.tolist()
    rows = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(count * size)])
    best = np.concatenate([[0], size * rows[1:] - tokens[1:]])
    cuts = []
    for _ in range(buckets - 1):
        ends, cut = best.copy(), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            padded = best[:j] + size[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = int(padded.argmin())
            ends[j] = padded[cut[j]]
        best = ends
        cuts.append(cut)
    chosen, j = [int(size[-1])], n
    for cut in reversed(cuts):
        j = int(cut[j])
        if not j:
            break
        chosen.append(int(size[j - 1]))
    return chosen[::-1]


def pack_batches(documents: DataFrame, max_length: int = 2048, buckets: int = 16, token_budget: int = 65_536,
                 id_col: str = "doc_id", length_col: str = "n_tokens") -> DataFrame:
    """Deal every token of every document to one place of one batch.

    Documents longer than ``max_length`` are cut into sequences of that length and a
    rest. Returns a row for each sequence: ``doc_id``, ``piece`` (its number in the
    document), ``start`` and ``length`` in tokens, ``bucket_length`` it is padded to,
    ``batch_id`` and ``slot`` in the batch. The slots of a batch times its bucket
    length stay within ``token_budget``, or it holds one sequence. A null or zero
    length gives one sequence of length 0. An empty table gives no rows.

    ``documents`` is read twice, so it should be stored. The histogram that comes to
    the driver has at most ``max_length + 1`` rows.
    """
    length = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    last = F.greatest(F.ceil(length / max_length) - 1, F.lit(0))
    sequences = (documents.select(F.col(id_col).alias("doc_id"), length.alias("total"),
                                  F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("piece"))
                 .withColumn("start", F.col("piece") * max_length)
                 .withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(max_length)))
                 .drop("total"))
    histogram = sequences.groupBy("length").count().collect()
    tops = best_bucket_lengths([r["length"] for r in histogram], [r["count"] for r in histogram], buckets)
    inside = {top: 0 for top in tops}
    for r in histogram:
        inside[next(top for top in tops if r["length"] <= top)] += r["count"]
    capacity = {top: max(1, token_budget // max(1, top)) for top in tops}
    groups = {top: math.ceil(rows / GROUP_ROWS) for top, rows in inside.items()}

    def by_bucket(values: dict[int, int]) -> Column:
        found = F.lit(None).cast("long")
        for top in reversed(tops):
            found = F.when(F.col("length") <= top, F.lit(values[top]).cast("long")).otherwise(found)
        return found

    mixed = F.xxhash64("doc_id", "piece")
    numbered = Window.partitionBy("bucket_length", "group").orderBy(mixed, "doc_id", "piece")
    return (sequences.withColumn("bucket_length", by_bucket({top: top for top in tops}))
            .withColumn("group", F.pmod(mixed, by_bucket(groups)))
            .withColumn("place", F.row_number().over(numbered) - 1)
            .withColumn("capacity", by_bucket(capacity))
            .select("doc_id", "piece", "start", "length", "bucket_length",
                    F.concat_ws("-", "bucket_length", "group",
                                F.floor(F.col("place") / F.col("capacity"))).alias("batch_id"),
                    (F.col("place") % F.col("capacity")).cast("int").alias("slot")))
