"""Token ids in binary files, with document boundaries in Elias-Fano form.

**File format.** A token table is a Parquet folder. Each row is one block of
documents in ascending id order:

========= =================================================================
shard     number of the file the block belongs to; files follow document ids
block     number of the block within its file
first_id  ids in the file before this block
n_ids     ids in this block
no_doc_id documents without an identifier; they come first in the block
first_doc smallest identifier in the block, null where it has none
last_doc  greatest identifier in the block
docs      the other documents' identifiers less ``first_doc``, as a sequence
ends      where each document ends among the block's ids, as a sequence
width     2 where every id fits into 16 bits, else 4
ids       all token ids, one after the other, little-endian, ``width`` bytes each
========= =================================================================

Both sequences ascend and have these fields:

======== ==================================================================
count    how many numbers there are
low_bits bits of each number that are stored plainly
low      these bits, packed, least significant first
high     the rest of each number in unary: the i-th set bit lies at high part + i
samples  byte of ``high`` and set bits before it, for every 256th number
======== ==================================================================

A number takes about two bits and its low bits, where a plain table takes 64.
``Ascending.select`` finds one of them without decoding the others, so
``read_tokens`` gets single documents out of large blocks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnlens.llm.chunk_tokens import ByteLevelTokenizer, TokenLists
from churnlens.llm.columns import id_and_text, text_slices

SAMPLE_EVERY = 256
#: Text that makes one block, or a single longer document.
BLOCK_BYTES = 8 << 20


@dataclass
class Ascending:
    """An ascending sequence of numbers from 0 to 2^64 - 1, Elias-Fano encoded."""

    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: list[int]

    @staticmethod
    def encode(values: np.ndarray) -> Ascending:
        n = len(values)
        values = values.astype(np.uint64)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(at[-1]) + 1 if n else 0, dtype=np.uint8)
        unary[at] = 1
        bytes_at = at[::SAMPLE_EVERY] // 8
        before = np.searchsorted(at, bytes_at * 8)
        return Ascending(n, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
                         np.packbits(unary, bitorder="little").tobytes(),
                         np.stack([bytes_at, before], axis=1).ravel().tolist())

    def _low(self, first: int, count: int) -> np.ndarray:
        start = first * self.low_bits
        raw = np.frombuffer(self.low, np.uint8)[start // 8:(start + count * self.low_bits + 7) // 8]
        bits = np.unpackbits(raw, bitorder="little")[start % 8:][:count * self.low_bits]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return bits.reshape(count, self.low_bits).astype(np.uint64) @ weights

    def all(self) -> np.ndarray:
        at = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((at - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)) + self._low(0, self.count)

    def select(self, i: int) -> int:
        """The i-th number, read from the nearest sample on."""
        sample = i // SAMPLE_EVERY * 2
        byte, seen = self.samples[sample:sample + 2]
        while seen + (ones := self.high[byte].bit_count()) <= i:
            seen, byte = seen + ones, byte + 1
        inside = [bit for bit in range(8) if self.high[byte] >> bit & 1][i - seen]
        return (byte * 8 + inside - i << self.low_bits) + int(self._low(i, 1)[0])

    def places(self, value: int) -> range:
        """Where ``value`` stands in the sequence."""
        return range(bisect_left(range(self.count), value, key=self.select),
                     bisect_right(range(self.count), value, key=self.select))


SEQUENCE = pa.struct({"count": pa.int32(), "low_bits": pa.int32(), "low": pa.binary(), "high": pa.binary(),
                      "samples": pa.list_(pa.int64())})
BLOCK = pa.schema({"shard": pa.int32(), "block": pa.int32(), "first_id": pa.int64(), "n_ids": pa.int64(),
                   "no_doc_id": pa.int32(), "first_doc": pa.int64(), "last_doc": pa.int64(), "docs": SEQUENCE,
                   "ends": SEQUENCE, "width": pa.int32(), "ids": pa.binary()})
BLOCK_COLUMNS = from_arrow_schema(BLOCK)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids as a new token table at ``path``.

    Documents are dealt into files by ranges of their ids and sorted inside them;
    null identifiers come first, repeated ones follow each other. A null text counts
    as empty. Each document ends with ``end_id``.
    """
    ordered = (id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def blocks(batches):
        tokenizer = ByteLevelTokenizer(definition, end_id)
        shard, number, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in text_slices(batch, limit=BLOCK_BYTES):
                tokens = tokenizer.encode(part.column("text"))
                yield _block(shard, number, first, part.column("doc_id"), tokens)
                number, first = number + 1, first + len(tokens.ids)

    ordered.mapInArrow(blocks, BLOCK_COLUMNS).write.parquet(path)


def _block(shard: int, number: int, first: int, doc_ids: pa.Array, tokens: TokenLists) -> pa.RecordBatch:
    width = 2 if tokens.ids.max() < 1 << 16 else 4
    known = doc_ids.drop_null().to_numpy()
    # Differences of 64-bit numbers may exceed 63 bits; unsigned arithmetic keeps them right.
    above = known.astype(np.uint64) - known[:1].astype(np.uint64)
    row = {"shard": shard, "block": number, "first_id": first, "n_ids": len(tokens.ids), "no_doc_id": doc_ids.null_count,
           "first_doc": int(known[0]) if len(known) else None, "last_doc": int(known[-1]) if len(known) else None,
           "docs": asdict(Ascending.encode(above)), "ends": asdict(Ascending.encode(tokens.offsets[1:])),
           "width": width, "ids": tokens.ids.astype(f"<u{width}").tobytes()}
    return pa.RecordBatch.from_pylist([row], BLOCK)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document of a token table.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` covers its ids as little-endian unsigned 32-bit integers.
    """
    table = spark.read.schema(BLOCK_COLUMNS).parquet(path)

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield _documents(batch.slice(row, 1).to_pylist()[0])

    rows = table.mapInArrow(documents, "doc_id long, shard int, at long, n_tokens long, ids_crc32 long")
    # One row for each file, so no more than the job that wrote them had tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (table.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start")))
    return (rows.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def _documents(block: dict) -> pa.RecordBatch:
    ends = Ascending(**block["ends"]).all().astype(np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    known = Ascending(**block["docs"]).all() + np.array(block["first_doc"] or 0).astype(np.uint64)
    doc_ids = pa.concat_arrays([pa.nulls(block["no_doc_id"], pa.int64()), pa.array(known.astype(np.int64))])
    ids = np.frombuffer(block["ids"], f"<u{block['width']}")
    crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.full(len(ends), block["shard"], dtype=np.int32)),
         pa.array(starts + block["first_id"]), pa.array(ends - starts), pa.array(crcs, pa.int64())],
        ["doc_id", "shard", "at", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """``(doc_id, ids)`` of the documents with these identifiers, the end id included.

    Only blocks whose range of identifiers holds one of them are read, and in these only the
    documents asked for are decoded. A repeated identifier gives all its documents; an
    unknown one gives none.
    """
    wanted = sorted(set(doc_ids))
    holds = [F.lit(d).between(F.col("first_doc"), F.col("last_doc")) for d in wanted]
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path).where(reduce(Column.__or__, holds, F.lit(False)))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(_find(batch.slice(row, 1).to_pylist()[0], wanted))
                yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in found], pa.int64()),
                                                  pa.array([ids for _, ids in found], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, ids array<int>")


def _find(block: dict, wanted: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    docs, ends = Ascending(**block["docs"]), Ascending(**block["ends"])
    for doc_id in wanted[bisect_left(wanted, block["first_doc"]):bisect_right(wanted, block["last_doc"])]:
        for place in docs.places(doc_id - block["first_doc"]):
            i = block["no_doc_id"] + place
            start, end = ends.select(i - 1) if i else 0, ends.select(i)
            yield doc_id, np.frombuffer(block["ids"], f"<u{block['width']}", end - start, start * block["width"])
