"""Language identification by rank-order profiles of character n-grams.

A language is described by its most frequent n-grams in order of frequency. A
text's own most frequent n-grams are compared with that order: each one counts by
how far it is out of place, and by the greatest distance where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.columns import text_slices
from churnlens.llm.letters import lower_letters

UNKNOWN = "und"
PROFILE_SIZE = 400
LONGEST = 3
#: Bits that hold any code point; three of them fit into one number.
POINT_BITS = 21
#: Characters whose n-grams are counted at once; longer texts are counted piece by piece.
PIECE = 1 << 20


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters within words, as numbers in ascending order, and their counts.

    A word has a space on each side, which counts as a letter next to others.
    """
    found = [_piece_counts(text[k:k + PIECE]) for k in range(0, len(text), PIECE)]
    if len(found) == 1:
        return found[0]
    return merge_counts([f[0] for f in found], [f[1] for f in found])


def merge_counts(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not grams:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _piece_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = lower_letters()[np.concatenate([[32], points, [32]])]
    blank = letters == 32
    kept = np.concatenate([[True], ~(blank[1:] & blank[:-1])])
    letters, blank = letters[kept].astype(np.uint64), blank[kept]
    shift = np.uint64(POINT_BITS)
    two = letters[:-1] << shift | letters[1:]
    three = two[:-1] << shift | letters[2:]
    grams = np.sort(np.concatenate([letters[~blank], two, three[~blank[1:-1]]]))
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, np.int64)
    return grams[starts], np.diff(np.append(starts, len(grams)))


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equal counts are ordered by the n-gram's number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(examples: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of each language over all examples with a text and a language.

    Tasks add up counts before the shuffle. What comes to the driver is ``size``
    n-grams for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in text_slices(batch):
                by_lang: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
                for text, lang in zip(part.column("text"), part.column("lang").to_pylist(), strict=True):
                    by_lang.setdefault(lang, []).append(ngram_counts(text.as_py()))
                for lang, found in by_lang.items():
                    found += [totals[lang]] if lang in totals else []
                    totals[lang] = merge_counts([f[0] for f in found], [f[1] for f in found])
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])

    known = (examples.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
             .where("text is not null and lang is not null"))
    totals = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, dtype=np.int64).view(np.uint64) for lang, grams in profiles.items()}


def language_of(text_col: Column | str, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """A struct ``(lang_pred, score)`` for a column of whole texts.

    ``score`` is the share of the greatest possible distance that the best language
    stays below, so 1 is a perfect match. Texts that are null or have no letter, and
    all texts where no profile was learnt, are ``und`` with score 0. Of equally near
    languages the first in alphabetical order is chosen.
    """
    langs = sorted(profiles)
    grams = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.empty(0, np.uint64)
    places = np.full((len(langs), len(grams) + 1), -1, dtype=np.int64)
    for i, lang in enumerate(langs):
        places[i, np.searchsorted(grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        top = most_frequent(*ngram_counts(text), size) if text and langs else ()
        if not len(top):
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, top)
        at[grams[np.minimum(at, len(grams) - 1)] != top] = len(grams)
        place = places[:, at]
        distance = np.where(place < 0, size, np.abs(place - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (size * len(top))

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [nearest(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return identify(text_col)
