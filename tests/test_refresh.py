"""Refreshing, retraining and tuning the churn model, with few trees; CSV text and exact decimals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnlens.operators.quality import column_profile
from churnlens.operators.snapshot import build_snapshot
from churnlens.operators.training import feature_rows
from churnlens.operators.model import load_model, score
from churnlens.sources.raw import load_raw_tables, read_feed


def _rows(df):
    return {r["stage"]: r["rows"] for r in df.collect()}


def test_snapshot_from_typed_tables_is_the_one_from_raw_feeds(spark, sf0001, tmp_path):
    from churnlens.sources.typed import typed_table

    raw = load_raw_tables(spark, sf0001)
    one, _ = build_snapshot(*raw.values(), "2025-05-31")
    other, _ = build_snapshot(*(typed_table(df, name) for name, df in raw.items()), "2025-05-31")
    rounded = [[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes] for df in (one, other)]
    one, other = one.select(*rounded[0]), other.select(*rounded[1])
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_csv_text_is_kept_exactly(spark, tmp_path):
    """Made-up rows with quotes, commas, line breaks, outer spaces and texts that mean missing."""
    (tmp_path / "m.csv").write_text(
        'bd,city,gender,msno,registered_via,registration_init_time\n'
        '30.0,1.0," a ""b"", \\c\nd ","NA",7.0,20150101\n'
        '"#N/A N/A",-1.#IND,Nan, x ,1.5,<NA>\n', newline="")
    a, b = read_feed(spark, str(tmp_path / "m.csv"), "members", "csv").collect()
    assert tuple(a) == (None, 1, 30, ' a "b", \\c\nd ', 7, "20150101")
    assert tuple(b) == (" x ", None, None, "Nan", None, None)


def test_large_csv_files_are_split(spark, tmp_path, monkeypatch):
    """Made-up logs in one file; it is split only where quoted text holds no line breaks."""
    lines = "".join(f'"u,{i}",20250301,1.0,,,,2,3,4.5\n' for i in range(5000))
    (tmp_path / "l.csv").write_text("msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\n" + lines)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        whole, split = (read_feed(spark, str(tmp_path / "l.csv"), "user_logs", "csv", breaks) for breaks in (True, False))
        parts = [df.select(F.spark_partition_id()).distinct().count() for df in (whole, split)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert parts[0] == 1 < parts[1] and sorted(whole.collect()) == sorted(split.collect())


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert [tuple(r) for r in column_profile({"t": empty}).collect()] == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]


def test_profile_counts_each_column_by_itself(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), (None, float("nan")), ("b", None)], "name string, size double")
    profile = column_profile({"t": rows})
    assert sorted(map(tuple, profile.collect())) == [("t", "name", 4, 1, 2), ("t", "size", 4, 1, 2)]
    assert "Expand" not in profile._jdf.queryExecution().toString()
