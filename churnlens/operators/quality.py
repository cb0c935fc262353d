"""Data-quality audits over the raw feeds: counts, keys, lengths and dates.

Audits report violations as rows instead of rejecting a load. Each table is
scanned once with a single aggregate; the per-rule results are unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_yyyymmdd
from churnlens.schemas import DATE_COLUMNS, RAW_TABLES

MSNO_MAX_CHARS = 255
GENDER_MAX_CHARS = 20


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_table_counts(tables: dict[str, DataFrame], names=RAW_TABLES) -> DataFrame:
    """``(table_name, row_count)`` for each table, repeats and NULL rows included."""
    return _union([
        tables[n].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ])


def _duplicate_keys(key: str) -> F.Column:
    """Rows with a non-NULL key minus distinct non-NULL keys."""
    return F.count(key) - F.count_distinct(key)


def _too_long(col: str, limit: int) -> F.Column:
    return F.count_if(F.char_length(F.col(col)) > limit)


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared keys, NOT NULL rules and length limits, one row per rule."""
    members = tables["members"].agg(
        F.count_if(F.col("msno").isNull()).alias("members.msno not null"),
        _duplicate_keys("msno").alias("members.msno unique"),
        _too_long("msno", MSNO_MAX_CHARS).alias("members.msno length"),
        _too_long("gender", GENDER_MAX_CHARS).alias("members.gender length"),
    )
    labels = tables["churn_labels"].agg(
        _duplicate_keys("msno").alias("churn_labels.msno unique"),
        _too_long("msno", MSNO_MAX_CHARS).alias("churn_labels.msno length"),
    )
    payments = tables["payment_txns"].agg(
        _too_long("msno", MSNO_MAX_CHARS).alias("payment_txns.msno length"))
    logs = tables["user_logs"].agg(
        _too_long("msno", MSNO_MAX_CHARS).alias("user_logs.msno length"))
    frames = []
    for agg in (members, labels, payments, logs):
        rules = agg.columns
        frames.append(agg.unpivot([], [F.col(f"`{r}`").alias(r) for r in rules],
                                  "rule", "violations"))
    return _union(frames).select("rule", F.col("violations").cast("long"))


def date_parse_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per YYYYMMDD column: rows, NULLs, unparseable values and the parsed date range."""
    frames = []
    for table in ("members", "payment_txns", "user_logs"):
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for col in DATE_COLUMNS[table]:
            parsed = parse_yyyymmdd(col)
            aggs += [
                F.count_if(F.col(col).isNull()).alias(f"{col}__missing"),
                F.count_if(F.col(col).isNotNull() & parsed.isNull()).alias(f"{col}__unparseable"),
                F.min(parsed).alias(f"{col}__min"),
                F.max(parsed).alias(f"{col}__max"),
            ]
        one = df.agg(*aggs)
        for col in DATE_COLUMNS[table]:
            frames.append(one.select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"{col}__missing").cast("long").alias("missing"),
                F.col(f"{col}__unparseable").cast("long").alias("unparseable"),
                F.col(f"{col}__min").alias("min_date"),
                F.col(f"{col}__max").alias("max_date"),
            ))
    return _union(frames)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: its rows, NULLs and distinct other values.

    Every column is counted by itself, so that a task holds the values of one column and not whole rows.
    """
    def profile(table: str, column: str) -> DataFrame:
        values = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")

    return _union([profile(table, column) for table, df in tables.items() for column in df.columns])


def label_member_preview(labels: DataFrame, members: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` label rows left-joined to member cities, by msno, label, city.

    Every label row yields at least one joined row, and label rows tied on
    ``(msno, is_churn)`` yield identical joined rows, so only the first
    ``limit`` label rows (a top-k, not a sort) and the members sharing their
    keys take part in the join.
    """
    first = labels.select("msno", "is_churn").orderBy(
        F.col("msno").asc(), F.col("is_churn").asc_nulls_first()).limit(limit)
    keys = F.broadcast(first.select("msno").distinct())
    matched = members.select("msno", "city").join(keys, "msno", "left_semi")
    joined = first.join(matched, "msno", "left")
    return joined.orderBy(F.col("msno").asc(), F.col("is_churn").asc_nulls_first(),
                          F.col("city").asc_nulls_first()).limit(limit)
