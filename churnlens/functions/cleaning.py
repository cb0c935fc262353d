"""Cleaning rules that turn member profile fields into model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.schemas import UNKNOWN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_city(col: Column | str) -> Column:
    """City code as decimal text; a missing or non-integer code is ``'unknown'``."""
    return F.coalesce(_c(col).try_cast("long").cast("string"), F.lit(UNKNOWN))


def clean_age(col: Column | str, low: int = 10, high: int = 100) -> Column:
    """Age in years as a double when ``low <= bd <= high``, else NULL."""
    bd = _c(col)
    return F.when(bd.between(low, high), bd.cast("double"))


def clean_gender(col: Column | str) -> Column:
    """``'male'`` or ``'female'`` after lower-casing (not trimming), else ``'unknown'``.

    Padded text, single letters, full-width letters and text with invisible
    characters therefore stay ``'unknown'``.
    """
    g = F.lower(_c(col))
    return F.when(g.isin("male", "female"), g).otherwise(F.lit(UNKNOWN))
