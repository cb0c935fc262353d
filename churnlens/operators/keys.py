"""Narrowing a table to the keys that another one mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_keys(df: DataFrame, cols) -> DataFrame:
    """Distinct key tuples of ``df`` without NULLs."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).dropna(subset=cols).distinct()


def restrict_to(big: DataFrame, small: DataFrame, cols) -> DataFrame:
    """Rows of ``big`` whose key appears in ``small``.

    Adaptive execution picks the join by the keys' size in bytes.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    return big.join(distinct_keys(small, cols), cols, "left_semi")
