"""Encoding texts with a sentencepiece model, and decoding them again.

Pieces of the supported models never cross the marker that stands for a space.
Each distinct marked word of a slice of texts is therefore segmented once, and
the ids are joined back by position (see ``chunk_tokens``). Models that don't
allow this are refused.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.chunk_tokens import PieceTokenizer
from churnlens.llm.columns import id_and_text, text_slices


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the ids of each whole text, with the model's end id behind them.

    A null text counts as empty and has the end id alone. Rows are encoded one by
    one, so repeated rows come out as often as they go in.
    """
    source = id_and_text(docs, id_col, text_col)

    def encode(batches):
        tokenizer = PieceTokenizer(model)
        for batch in batches:
            for part in text_slices(batch):
                ids = tokenizer.encode(part.column("text")).arrow()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    return source.mapInArrow(encode, f"doc_id {_kind(source)}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes, id_col: str = "doc_id",
               ids_col: str = "ids") -> DataFrame:
    """``(doc_id, ids, text)``: the text that the ids stand for; null ids give an empty one."""
    source = encoded.select(encoded[id_col].alias("doc_id"), encoded[ids_col].alias("ids"))

    def decode(batches):
        processor = PieceTokenizer(model).processor
        for batch in batches:
            ids = batch.column("ids")
            texts = [processor.decode(ids.slice(i, 1).flatten().to_pylist()) if ids[i].is_valid else ""
                     for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return source.mapInArrow(decode, f"doc_id {_kind(source)}, ids array<int>, text string")


def _kind(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()
