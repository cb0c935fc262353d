"""Toxicity by two Kneser-Ney language models, one for toxic and one for ordinary texts.

The models predict the letters of a word from the letters before them, so that
they know inflected and compounded forms of an expression too. Both back off to one
shared distribution, built from the continuation counts of both classes: a rare
expression tells them nothing apart. A word's evidence is the difference of its
two log-likelihoods. A text is judged by its strongest word, per word and per
letter, and by its mean over all words; a logistic curve turns these into a score.

The models are a table and may grow with the labelled texts. Each distinct word of the
texts to score is looked up in it once, and the texts are then joined to their words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.columns import SENT_BYTES, id_and_text, row_bytes, sent_if_small
from churnlens.workspace import new_run_path

#: Letters of an n-gram: the one predicted and those before it.
ORDER = 5
DISCOUNT = 0.75
FEATURES = ["strongest", "densest", "mean"]
#: Evidence is kept in whole parts of this size, so that sums don't depend on the order of rows.
UNIT = 1e-6
#: Penalty on the squared weights of the logistic curve, so that separable examples give finite ones.
RIDGE = 1.0


@dataclass
class ToxicityModel:
    """``grams`` holds ``(before, unknown, known)`` for the letters before a predicted one.

    ``known`` maps each letter seen there to its evidence, ``unknown`` is that of all others.
    ``weights`` are the intercept and the slopes of the logistic curve.
    """

    grams: DataFrame
    weights: np.ndarray


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), F.lit(0))


def _stored(table: DataFrame) -> DataFrame:
    """The table written out and read again; Parquet takes a fraction of a checkpoint's space."""
    path = new_run_path(table.sparkSession, "toxicity")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _grams(word: Column) -> Column:
    """The n-grams of a word, whose start and end are spaces."""
    padded = F.concat(F.lit(" " * (ORDER - 1)), word, F.lit(" "))
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{ORDER}}}))."), F.lit(1))


def _but_last(letters: str, count: int) -> Column:
    return F.substring(letters, 1, count - 1)


def _continuation(grams: DataFrame) -> DataFrame:
    """``(short, shared)``: how likely the last letter of each n-gram follows the letters before it but the first.

    Counts at each shorter length are the number of different letters in front.
    """
    sizes, longer = {}, grams.select(F.col("gram").alias("short"))
    for count in range(ORDER - 1, 0, -1):
        longer = longer.groupBy(F.substring("short", -count, count).alias("short")).agg(F.count("*").alias("size"))
        sizes[count] = longer
    below = None
    for count in range(1, ORDER):
        same_before = Window.partitionBy(_but_last("short", count))
        rows = sizes[count].select("short", "size", F.sum("size").over(same_before).alias("total"),
                                   F.count("*").over(same_before).alias("different"))
        if below is None:
            rows = rows.withColumn("shared", 1 / F.col("different"))
        else:
            rows = rows.withColumn("end", F.substring("short", 1 - count, count - 1)).join(
                below.withColumnRenamed("short", "end"), "end")
        below = rows.select("short", ((F.greatest(F.col("size") - DISCOUNT, F.lit(0.0))
                                       + DISCOUNT * F.col("different") * F.col("shared")) / F.col("total")).alias("shared"))
    return below


def kneser_ney_evidence(words: DataFrame) -> DataFrame:
    """Both models as one table of differences, from ``(word, in_toxic, in_ordinary)``."""
    grams = _stored(words.select(F.explode(_grams(F.col("word"))).alias("gram"), "in_toxic", "in_ordinary")
                    .groupBy("gram").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_ordinary").alias("in_ordinary")))
    same_before = Window.partitionBy("before")
    table = grams.withColumn("before", _but_last("gram", ORDER))
    for n in ("in_toxic", "in_ordinary"):
        total, kinds = F.sum(n).over(same_before), F.sum((F.col(n) > 0).cast("long")).over(same_before)
        table = (table.withColumn(f"total_{n}", F.greatest(total, F.lit(1)))
                 .withColumn(f"backoff_{n}", F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)))
    table = table.withColumn("short", F.substring("gram", 1 - ORDER, ORDER - 1)).join(_continuation(grams), "short")
    toxic, ordinary = (F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / F.col(f"total_{n}") + F.col(f"backoff_{n}") * F.col("shared")
                       for n in ("in_toxic", "in_ordinary"))
    unknown = F.round(F.log(F.col("backoff_in_toxic") / F.col("backoff_in_ordinary")) / UNIT).cast("long")
    known = F.round(F.log(toxic / ordinary) / UNIT).cast("long")
    letter = F.struct(F.substring("gram", ORDER, 1), known.cast("int"))
    return _stored(table.groupBy("before").agg(F.max(unknown.cast("int")).alias("unknown"),
                                               F.map_from_entries(F.collect_list(letter)).alias("known")))


def text_features(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """Every row of ``texts`` with the three features in place of its column ``text``."""
    counted = _stored(texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
                      .withColumn("word_id", F.monotonically_increasing_id()))
    evidence = F.coalesce(F.try_element_at("known", F.substring("gram", ORDER, 1)), F.col("unknown"), F.lit(0))
    # Only the number of a word goes with its n-grams, as a word may be very long.
    found = (counted.select("word_id", F.explode(_grams(F.col("word"))).alias("gram"))
             .join(sent_if_small(grams), _but_last("gram", ORDER) == F.col("before"), "left")
             .groupBy("word_id").agg(F.sum(evidence).alias("evidence")))
    words = _stored(counted.join(found, "word_id").drop("word_id")
                    .withColumn("density", F.col("evidence") / (F.length("word") + 1)))
    doublings = F.floor(F.log2("n"))
    least, sent = 0, 0
    sizes = words.groupBy(doublings.alias("doublings")).agg(F.sum(row_bytes(words)).alias("size"))
    for row in sizes.orderBy(F.desc("doublings")).collect():
        sent += row["size"]
        if sent > SENT_BYTES:
            least = row.doublings + 1
            break
    frequent = doublings >= least
    ids = ["_row", *(c for c in texts.columns if c != "text")]
    found = [F.max("evidence").alias("strongest"), F.max("density").alias("densest"), F.sum("evidence").alias("sum")]
    placed = (texts.withColumn("_row", F.monotonically_increasing_id())
              .select(*ids, F.explode_outer(_words(F.col("text"))).alias("word"))
              .join(F.broadcast(words.where(frequent).drop("n")), "word", "left"))
    if not least:
        rows = placed.groupBy(*ids).agg(*found, F.count("word").alias("words"))
    else:
        rare = F.when(F.col("evidence").isNull(), F.col("word")).alias("rare")
        parts = _stored(placed.groupBy(*ids, rare).agg(*found, F.count("word").alias("words")))
        others = (parts.where("rare is not null").select(*ids, F.col("rare").alias("word"), "words")
                  .join(words.where(~frequent), "word")
                  .select(*ids, F.col("evidence").alias("strongest"), F.col("density").alias("densest"),
                          (F.col("evidence") * F.col("words")).alias("sum"), "words"))
        rows = parts.where("rare is null").drop("rare").unionByName(others).groupBy(*ids).agg(
            *(F.max(c).alias(c) for c in ("strongest", "densest")), *(F.sum(c).alias(c) for c in ("sum", "words")))
    values = {"strongest": F.greatest("strongest", F.lit(0)), "densest": F.greatest("densest", F.lit(0.0)),
              "mean": F.coalesce("sum", F.lit(0)) / F.greatest("words", F.lit(1))}
    return rows.select(*ids[1:], *((values[c] * UNIT).alias(c) for c in FEATURES))


def learn_model(docs: DataFrame, labels: DataFrame, examples: int = 5000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Learn the models from all documents with a label of 0 or 1, and fit the curve.

    The curve has four weights and is fitted on about ``examples`` documents of each class
    at most, weighted to their natural mix. They come from a quarter of the documents, and
    the models that judge them are learnt from the others. Where either part lacks a class,
    the curve is fitted on documents that the models know. Without labelled documents of
    both classes there is no model.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    labelled = id_and_text(docs, id_col, text_col).join(sent_if_small(known), "doc_id").withColumn(
        "apart", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) == 0)
    sizes = {(r.toxic, r.apart): r["count"] for r in labelled.groupBy("toxic", "apart").count().collect()}
    if len({toxic for toxic, _ in sizes}) < 2:
        return None
    sides = [F.count(F.when(F.col("toxic") == label, 1)).alias(name) for label, name in ((1, "in_toxic"), (0, "in_ordinary"))]
    words = _stored(labelled.select("toxic", "apart", F.explode(_words(F.col("text"))).alias("word"))
                    .groupBy("word", "apart").agg(*sides))
    grams = judges = kneser_ney_evidence(words)
    if len(sizes) == 4:
        judges, labelled = kneser_ney_evidence(words.where("not apart")), labelled.where("apart")
        sizes = {key: n for key, n in sizes.items() if key[1]}
    each = {label: sum(n for (toxic, _), n in sizes.items() if toxic == label) for label in (0, 1)}
    place = F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.where(place < F.when(F.col("toxic") == 1, examples / each[1]).otherwise(examples / each[0]))
    rows = text_features(_stored(chosen.select("toxic", "text")), judges).toPandas()
    return ToxicityModel(grams, _fit_curve(rows, each))


def _fit_curve(rows: pd.DataFrame, each: dict[int, int]) -> np.ndarray:
    """Intercept and weights of a ridge-penalised logistic regression, by Newton steps.

    ``each`` has the number of documents that the rows of each class stand for.
    """
    rows = rows.sort_values(["toxic", *FEATURES])
    x, y = rows[FEATURES].to_numpy(float), rows["toxic"].to_numpy()
    stands_for = rows["toxic"].map(pd.Series(each) / rows["toxic"].value_counts()).to_numpy(float)
    stands_for /= stands_for.mean()
    centre, spread = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    design = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    penalty = np.diag([1e-6, *[RIDGE] * len(FEATURES)])
    weights = np.zeros(len(FEATURES) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve(design.T * (stands_for * p * (1 - p)) @ design + penalty,
                               design.T @ (stands_for * (y - p)) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[1:] / spread
    return np.concatenate([[weights[0] - slopes @ centre], slopes])


def toxicity_scores(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """Every row with a ``score`` from 0 to 1 in place of its text, higher where label 1 is likelier.

    Null texts count as empty, and an empty text scores as one without any evidence.
    Without a model every score is 0.
    """
    if model is None:
        return docs.drop(text_col).withColumn("score", F.lit(0.0))
    others = [c for c in docs.columns if c != text_col]
    texts = docs.select(*others, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    intercept, *slopes = model.weights.tolist()
    power = sum((F.col(c) * w for c, w in zip(FEATURES, slopes, strict=True)), F.lit(intercept))
    return text_features(texts, model.grams).select(*others, (1 / (1 + F.exp(-power))).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = [F.xxhash64(text), F.xxhash64(F.lit(1), text)]
    texts = docs.select(keys[0].alias("key"), keys[1].alias("key2"), text.alias("text"))
    toxic = toxicity_scores(texts, model).where(F.col("score") >= threshold).select("key", "key2").distinct().checkpoint()
    toxic = sent_if_small(toxic)
    return docs.join(toxic, (keys[0] == toxic["key"]) & (keys[1] == toxic["key2"]), "left_anti")
