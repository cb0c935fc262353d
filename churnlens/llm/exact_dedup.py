"""Exact deduplication by content hash, with a comparison of the bytes behind equal hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import id_and_text

BLANKS = " \t\n\v\f\r"


def content_hash(text: Column) -> Column:
    """128 bits of the text."""
    return F.unhex(F.md5(text.cast("binary")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for each document.

    Texts are copies when they are equal apart from ASCII white space; a null text
    counts as empty, and all empty texts are copies of each other. Of a group, the
    document with the longest original text stays, then the one with the smallest
    id; a null id comes last. Rows that share an id stay or go together.

    Bytes are compared by a grouping on hash and text together, in which equal texts
    merge within each task before they travel; a hash that is left with several texts
    has collided. All else works on narrow rows. The groups are stored before the join,
    so that adaptive execution can split a group that holds much of the table.
    """
    bare = F.translate("text", BLANKS, "")
    source = id_and_text(docs, id_col, text_col)
    hashed = source.select("doc_id", hash_text(bare).alias("hash"), F.sha2(bare.cast("binary"), 256).alias("text_sha256"),
                           F.char_length("text").alias("n_chars")).checkpoint()
    variants = source.select(hash_text(bare).alias("hash"), bare.alias("bare")).groupBy("hash", "bare").count()
    collided = variants.groupBy("hash").count().where("count > 1").select("hash").checkpoint()
    key = ["hash"]
    if not collided.isEmpty():
        key = ["hash", "bare"]
        hashed = _with_colliding_texts(source.withColumn("bare", bare), collided, hash_text)
    first = F.min(F.struct((-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = (hashed.groupBy(*key).agg(F.count("*").alias("group_size"), first.alias("first"))
              .select(*key, "group_size", F.col("first.doc_id").alias("keep_id")).checkpoint())
    return (hashed.join(groups, key)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def _with_colliding_texts(source: DataFrame, collided: DataFrame, hash_text: Callable[[Column], Column]) -> DataFrame:
    """The hashed rows, with the text itself as part of the key where a hash has several texts."""
    found = collided.withColumn("several", F.lit(True))
    return (source.select("doc_id", hash_text(F.col("bare")).alias("hash"), "bare",
                          F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"),
                          F.char_length("text").alias("n_chars"))
            .join(found, "hash", "left")
            .withColumn("bare", F.when(F.col("several"), F.col("bare")).otherwise(F.lit(""))).drop("several"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay when each group of copies keeps one, with all their columns."""
    dropped = duplicate_groups(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col))
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
