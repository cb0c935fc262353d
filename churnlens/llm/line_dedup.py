"""Removing lines that many documents share, such as menus, footers and licence notices.

Lines are compared by 128-bit hashes. The hashes are partitioned by range, each followed
by its documents and positions in order, so the first line of a hash within each document
comes first in its stream and the others are passed over. A hash that very many documents
hold spreads over several ranges, and what each range has counted is added up. Texts don't
travel here: a document's result is a compressed bitmap of the lines it keeps.

Everything is made of DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import id_and_text
from churnlens.workspace import new_run_path

BLANKS = " \t\n\v\f\r"
#: The columns that stand for one document: its id and a hash of its text.
DOCUMENT = ["doc_id", "text_hash"]
HASH = ["hash1", "hash2"]


def text_lines(text: Column) -> Column:
    """The lines of a text; an empty text has one empty line."""
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, and A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    only_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``(doc_id, text_hash, n_lines, position, hash1, hash2)`` of every line with a key long enough, stored."""
    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_length, F.struct(F.xxhash64(key).alias("hash1"),
                                                                 F.xxhash64(F.lit(1), key).alias("hash2")))

    lines = text_lines(F.col("text"))
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(lines, hashed).alias("hashes"))
            .select(*DOCUMENT, F.size("hashes").alias("n_lines"), F.posexplode("hashes").alias("position", "hash"))
            .where("hash is not null").select(*DOCUMENT, "n_lines", "position", "hash.*"))
    path = new_run_path(docs.sparkSession, "line_hashes")
    rows.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_bitmaps(docs: DataFrame, min_documents: int, min_length: int = 1, keep_first: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, n_lines, keep)`` for each document that loses lines; all others keep every line.

    A line goes if its key has ``min_length`` characters or more and stands in
    ``min_documents`` documents or more. With ``keep_first`` its first occurrence, by
    document id and position, stays. ``keep`` is a bitmap over the lines in run-length
    form: the place of the first line and the number of lines of each run that stays.

    Null texts count as empty. Repeated rows count as one document; rows that differ in
    id or text, null ids included, are documents of their own. ``text_hash`` is xxhash64 of
    the text and tells rows apart that share an id.
    """
    lines = _hashed_lines(id_and_text(docs, id_col, text_col), min_length)
    by_hash = [*HASH, *DOCUMENT]
    firsts = (lines.repartitionByRange(*by_hash).sortWithinPartitions(*by_hash, "position")
              .groupBy(*by_hash).agg(F.min("position").alias("position")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "position"))
    shared = (firsts.groupBy(*HASH).agg(F.count("*").alias("documents"), *([first.alias("first")] if keep_first else []))
              .where(F.col("documents") >= min_documents).drop("documents").checkpoint())
    dropped = lines.join(shared, HASH)
    if keep_first:
        here = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "position")
        dropped = dropped.where(here != F.col("first"))
    places = F.array_sort(F.collect_set("position"))
    return dropped.groupBy(*DOCUMENT, "n_lines").agg(places.alias("dropped")).select(
        *DOCUMENT, "n_lines", _kept_runs(F.col("dropped"), F.col("n_lines")).alias("keep"))


def _kept_runs(dropped: Column, n_lines: Column) -> Column:
    """The runs of lines between the dropped ones, whose places are ascending."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(n_lines))
    runs = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("lines")))
    return F.filter(runs, lambda run: run["lines"] > 0)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of a text that its bitmap keeps; all of them where there is no bitmap."""
    lines = text_lines(text)
    runs = F.transform(keep, lambda run: F.array_join(F.slice(lines, run["first"] + 1, run["lines"]), "\n"))
    return F.when(keep.isNull(), text).otherwise(F.array_join(runs, "\n"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, n_lines, keep)`` for every row, null texts as empty ones; ``keep`` is null where every line stays."""
    source = id_and_text(docs, id_col, text_col)
    same = (F.col("d.doc_id").eqNullSafe(F.col("b.doc_id"))
            & (F.xxhash64("d.text") == F.col("b.text_hash")))
    return (source.alias("d").join(bitmaps.alias("b"), same, "left")
            .select("d.doc_id", "d.text", F.size(text_lines(F.col("d.text"))).cast("long").alias("n_lines"), "b.keep"))
