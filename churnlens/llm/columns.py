"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once inside a task; larger Arrow batches are cut into such slices.
SLICE_BYTES = 16 << 20
#: Size up to which a table is sent to all tasks; larger ones are joined by shuffle.
SENT_BYTES = 64 << 20


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the identifier and the text, null texts as empty ones, under fixed names."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_bytes(table: DataFrame) -> Column:
    """About how many bytes a row takes in memory, texts and maps at their real size."""
    sizes = {"string": lambda c: F.octet_length(c), "map": lambda c: 48 * F.size(c)}
    return sum((F.coalesce(sizes[kind.split("<")[0]](F.col(c)), F.lit(0)) for c, kind in table.dtypes
                if kind.split("<")[0] in sizes), F.lit(16 + 8 * len(table.columns))).cast("long")


def sent_if_small(table: DataFrame) -> DataFrame:
    """The table with a broadcast hint if it takes ``SENT_BYTES`` at most. It should be stored, as it is read for this."""
    size = table.agg(F.coalesce(F.sum(row_bytes(table)), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= SENT_BYTES else table


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes at most.

    A single longer text makes a slice of its own.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def fold_is(id_col: Column | str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of the identifier, as text, leaves remainder ``fold``."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(col.cast("string"), F.lit("")).cast("binary")) % folds == fold
