"""Typed versions of the raw feeds, as ingestion writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.schemas import DATE_COLUMNS


def typed_table(raw: DataFrame, table: str) -> DataFrame:
    """Parse every YYYYMMDD column of ``table`` to DATE and turn NaN seconds into NULL.

    All rows are kept, repeats included, with the same column names; every
    other value is unchanged (keys are neither trimmed nor case-folded).
    """
    cols = []
    for name in raw.columns:
        c = F.col(name)
        if name in DATE_COLUMNS[table]:
            c = parse_yyyymmdd(c)
        elif table == "user_logs" and name == "total_secs":
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(name))
    return raw.select(*cols)
