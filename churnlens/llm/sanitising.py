"""Finding and removing personal data, and the terms that give it away.

Addresses and numbers are found by their form. Other terms can reveal them too: a
nickname or project name that hardly occurs except beside one mail address says as
much as the address. So the corpus is counted: how often a term occurs at all, and how
often near each protected value. The share of a value's information that a term
carries decides whether the term is generalised or removed.

Everything is made of DataFrame expressions. Patterns are possessive, so that a long
run of digits or letters costs no more than its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import id_and_text

BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"


@dataclass(frozen=True)
class Kind:
    """A form of personal data: a pattern, a sign that texts need to hold any, and a check of each match."""

    name: str
    pattern: str
    sign: str
    valid: Callable[[Column], Column]


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda found: found.isNotNull()),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9][.][0-9]",
         lambda found: found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]",
         lambda found: F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "[+][0-9]",
         lambda found: F.length(_digits(found)).between(9, 15)),
)
TERM = "term"
SPAN = "array<struct<start:int,kind:int,end:int>>"
WORD = r"\p{L}++"
#: Holds a document's terms while they are joined to its other columns.
_TERMS = "_revealing_terms"
#: Characters before and after a value whose words count as near it.
NEAR = 64
#: Rows up to which the table of revealing terms is sent to all tasks; a larger one is joined by shuffle.
BROADCAST_ROWS = 100_000


def _spans(text: Column, kind: int, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Valid matches as ``(start, kind, end)`` in code points, from the lengths of matches and the text between."""
    pieces = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
                          F.split(text, pattern, -1).alias("gap"))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(piece["found"].isNotNull() & valid(piece["found"]),
                                                F.array_append(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def personal_data(text: Column) -> Column:
    """All spans of the four kinds, by start and then in the order of ``KINDS``."""
    none = F.array().cast(SPAN)
    found = [F.when(text.rlike(k.sign), _spans(text, i, F.lit(k.pattern), k.valid)).otherwise(none)
             for i, k in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def revealing_terms(found: DataFrame, contexts: int = 3, share: float = 0.9) -> DataFrame:
    """``(term, share)`` of the terms that reveal a protected value.

    ``found`` has whole texts as ``text`` and their spans as ``spans``. A value ``v`` with
    probability p(v) among all words carries log(1 / p(v)) of information; seeing the term
    leaves log(1 / p(v | term)). The share is what the term has taken away. Terms count
    from ``share`` on if they stood near the value in as many different ``contexts``:
    copies of one text are no evidence. All words of all texts are counted.
    """
    def mention(span: Column) -> Column:
        text = F.col("text")
        # One character more than the window tells whether its edge cuts a word.
        before = F.when(span["start"] > NEAR, F.regexp_replace(
            F.substring(text, span["start"] - NEAR, F.lit(NEAR + 1)), r"^\S+", "")).otherwise(
            F.substring(text, F.lit(1), span["start"]))
        after = F.substring(text, span["end"] + 1, F.lit(NEAR + 1))
        after = F.when(F.length(after) > NEAR, F.regexp_replace(after, r"\S+$", "")).otherwise(after)
        return F.struct(F.lower(F.substring(text, span["start"] + 1, span["end"] - span["start"])).alias("value"),
                        F.lower(F.concat_ws(" ", before, after)).alias("near"))

    mentions = found.where(F.size("spans") > 0).select(F.explode(F.transform("spans", mention)).alias("m")).select("m.*")
    beside = (mentions.select("value", F.xxhash64("near").alias("context"),
                              F.explode(F.array_distinct(F.regexp_extract_all("near", F.lit(WORD), F.lit(0)))).alias("term"))
              .groupBy("value", "term", "context").agg(F.count("*").alias("n"))
              .groupBy("value", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
              .where(F.col("contexts") >= contexts))
    words = (found.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n_term")).checkpoint())
    total = words.agg(F.coalesce(F.sum("n_term"), F.lit(0))).first()[0]
    values = mentions.groupBy("value").agg(F.count("*").alias("n_value"))
    left = F.log2(F.greatest(F.col("n_term") / F.col("together"), F.lit(1.0)))
    information = F.log2(F.lit(float(total + 2)) / F.col("n_value"))
    return (beside.join(values, "value").join(words, "term")
            .withColumn("share", 1 - left / F.greatest(information, F.lit(1.0)))
            .where(F.col("share") >= share).groupBy("term").agg(F.max("share").alias("share")))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, spans)``: what each whole text gives away, as ``(start, kind, end)``.

    ``kind`` counts through ``KINDS``, with revealing terms last. A null text counts as
    empty. Spans of different kinds may overlap. Documents with a null id get no terms.
    """
    source = id_and_text(docs, id_col, text_col)
    found = source.withColumn("spans", personal_data(F.col("text")))
    having = _documents_with_terms(source, revealing_terms(found))
    if having is None:
        return found
    return (found.join(having, "doc_id", "left")
            .select("doc_id", "text", with_terms(F.col("text"), F.col("spans"), F.col("terms")).alias("spans")))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with a mark in place of whatever ``find_personal_data`` finds.

    Null texts stay null, and texts that give nothing away stay as they are.
    """
    source = id_and_text(docs, id_col, text_col)
    having = _documents_with_terms(source, revealing_terms(source.withColumn("spans", personal_data(F.col("text")))))
    text, spans = F.col(text_col), personal_data(F.col(text_col))
    if having is None:
        return docs.withColumn(text_col, redacted(text, spans))
    having = having.select(F.col("doc_id").alias(id_col), F.col("terms").alias(_TERMS))
    return (docs.join(having, id_col, "left").withColumn(text_col, redacted(text, with_terms(text, spans, F.col(_TERMS))))
            .select(*docs.columns))


def _documents_with_terms(source: DataFrame, terms: DataFrame) -> DataFrame | None:
    """``(doc_id, terms)`` for the documents that hold any of the terms; nothing where there are no terms."""
    terms = terms.checkpoint()
    count = terms.count()
    if not count:
        return None
    terms = F.broadcast(terms) if count <= BROADCAST_ROWS else terms
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return (source.select("doc_id", F.explode(words).alias("term")).join(terms, "term")
            .groupBy("doc_id").agg(F.collect_set("term").alias("terms")))


def with_terms(text: Column, spans: Column, terms: Column) -> Column:
    """The spans with every place where one of ``terms`` stands as a word of its own, if there are terms."""
    either = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    return F.when(terms.isNull(), spans).otherwise(
        F.array_sort(F.concat(spans, _spans(text, len(KINDS), either, lambda term: term.isNotNull()))))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k.name) for k in KINDS), F.lit(TERM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with the kind of each span in its place; overlapping spans leave one mark."""
    marks = F.array(*(F.lit(f"[{k.name.upper()}]") for k in KINDS), F.lit(f"[{TERM.upper()}]"))

    def step(so_far: Column, span: Column) -> Column:
        fresh = span["start"] >= so_far["at"]
        kept = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(so_far["parts"], F.array(kept, F.get(marks, span["kind"]))))
                        .otherwise(so_far["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))))
