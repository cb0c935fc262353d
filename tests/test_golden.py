"""Hand-derived edge cases for the feature, report and metric operators.

All rows here are made up for the tests; they pin down window edges, NULL
handling, ties and rounding.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions import display
from churnlens.functions.dates import parse_yyyymmdd
from churnlens.functions.scoring import churn_decision, percent_of_total, risk_band
from churnlens.operators import metrics, report
from churnlens.operators.features import member_features, reference_date
from churnlens.operators.impute import median_table, mode_table
from churnlens.operators.online import decode_records
from churnlens.operators.snapshot import build_snapshot
from churnlens.schemas import RAW_SCHEMAS

LABELS = [("A", 0), ("B", 1), ("C", 0), ("D", 1), ("E", 0)]
MEMBERS = [
    ("A", 1, 10, "Male", 7, "20150101"),
    ("B", None, 101, None, 7, "20150231"),
    ("C", 13, 100, " female", 9, "20160101"),
    ("E", 5, 9, "FEMALE", 3, None),
    ("Z", 4, 30, "male", 3, "20160101"),
]
TXNS = [
    ("A", 41, 30, 149.0, 149.0, 1, "20170101", "20170131", 0),
    ("A", 9, 30, 149.0, 149.0, 0, "20170301", "20170331", 1),
    ("B", None, 30, 99.0, 99.0, 1, None, None, None),
    ("B", 40, 30, 99.0, 99.0, 0, "20170315", None, 0),
    ("C", 38, 30, 99.0, 0.0, None, "20170320", "20170305", 0),
    ("E", 38, 30, 99.0, 99.0, 1, None, "20170430", 0),
]
LOGS = [
    ("A", "20170331", 1, 0, 0, 0, 3, 4, 100.0),
    ("A", "20170331", 0, 1, 0, 0, 1, 2, 50.0),
    ("A", "20170325", 0, 0, 1, 1, 2, 4, 50.0),
    ("A", "20170324", 2, 0, 0, 0, 2, 4, 300.0),
    ("A", "20170318", None, None, 0, 0, 2, 2, 100.0),
    ("A", "20170317", 1, 1, 0, 0, 0, 2, 10.0),
    ("A", "20170302", 0, 0, 0, 0, 2, 2, 20.0),
    ("A", "20170301", 9, 9, 9, 9, 9, 9, 999.0),
    ("B", "20170402", 1, 1, 1, 1, 1, 5, 500.0),
    ("C", "20170329", 0, 0, 0, 0, 0, 0, 300.0),
    ("C", "20170321", 0, 0, 0, 0, 0, 0, 100.0),
    ("E", "20170321", 1, 0, 0, 0, 3, 4, 80.0),
]
EXPECTED = {
    # msno: age, ld7, ld14, ld30, n25, n50, n100, secs, completion, drop, since, tx, months, renew, cancel, city, gender, method
    "A": (10, 2, 4, 6, 4, 2, 12, 630, 0.6, 0.5, 0, 2, 2.9667, 0, 1, "1", "male", "9"),
    "B": (0, 0, 0, 0, 0, 0, 0, 0, 0, 0, -2, 2, 0.5333, 1, 0, "unknown", "unknown", "unknown"),
    "C": (100, 1, 2, 2, 0, 0, 0, 400, 0, -2, 2, 1, -0.5, 0, 0, "13", "unknown", "38"),
    "D": (0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, "unknown", "unknown", "unknown"),
    "E": (0, 0, 1, 1, 1, 0, 3, 80, 0.75, 1, 10, 1, 0, 1, 0, "5", "female", "38"),
}
FEATURE_ORDER = ("age", "listen_days_7d", "listen_days_14d", "listen_days_30d", "num_25_30d", "num_50_30d",
                 "num_100_30d", "total_secs_30d", "completion_ratio_30d", "engagement_drop_ratio",
                 "days_since_last_listen", "transaction_count", "service_months", "latest_is_auto_renew",
                 "had_cancel", "city", "gender", "dominant_payment_method")


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "churn_labels": spark.createDataFrame(LABELS, RAW_SCHEMAS["churn_labels"]),
        "members": spark.createDataFrame(MEMBERS, RAW_SCHEMAS["members"]),
        "payment_txns": spark.createDataFrame(TXNS, RAW_SCHEMAS["payment_txns"]),
        "user_logs": spark.createDataFrame(LOGS, RAW_SCHEMAS["user_logs"]),
    }


def test_snapshot_golden_rows(tables):
    snap, r = build_snapshot(tables["churn_labels"], tables["members"], tables["payment_txns"],
                             tables["user_logs"], dt.date(2017, 3, 31))
    rows = {row["msno"]: row for row in snap.collect()}
    assert set(rows) == set(EXPECTED)
    for msno, expected in EXPECTED.items():
        got = rows[msno]
        assert got["snapshot_date"] == r
        for name, want in zip(FEATURE_ORDER, expected):
            if isinstance(want, str):
                assert got[name] == want, (msno, name)
            else:
                assert got[name] == pytest.approx(want, abs=1e-4), (msno, name)


def test_default_reference_date_counts_expiry(tables):
    r = reference_date(tables["payment_txns"], tables["user_logs"]).first()["reference_date"]
    assert r == dt.date(2017, 4, 30)


def test_reference_date_fails_without_dates(spark):
    empty_tx = spark.createDataFrame([("A", None, None, None, None, None, "NA", "0", None)],
                                     RAW_SCHEMAS["payment_txns"])
    empty_logs = spark.createDataFrame([], RAW_SCHEMAS["user_logs"])
    with pytest.raises(Exception, match="no parseable"):
        reference_date(empty_tx, empty_logs).collect()


def test_parse_yyyymmdd(spark):
    values = ["20170301", "20170231", "abc", "", None, "20250229", "2025-04-01", "20250401.0", "0", "20240229"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["d"] for r in df.select(parse_yyyymmdd("t").alias("d")).collect()]
    assert got == [dt.date(2017, 3, 1), None, None, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_gender_rules(spark):
    # Made-up profile values with odd spellings, padding and invisible characters.
    raw = ["Male", "FEMALE", " female", "male ", "ＭＡＬＥ", "Female​", "M", "f", "", None]
    df = spark.createDataFrame([("x", 1, 20, g, 1, None) for g in raw], RAW_SCHEMAS["members"])
    got = [r["gender"] for r in member_features(df).collect()]
    assert got == ["male", "female"] + ["unknown"] * 8


def test_risk_band_edges_and_decision(spark):
    ps = [0.0, 0.40, 0.41, 0.70, 0.71, 1.0, 1.01, -0.5, 0.4999, 0.5]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    rows = df.select(risk_band("p").alias("b"), churn_decision("p").alias("d")).collect()
    assert [r["b"] for r in rows] == ["low", "low", "medium", "medium", "high", "high", None, None, "medium", "medium"]
    assert [r["d"] for r in rows][-2:] == [0, 1]


def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 32), (5, 0), (2675, 100000)], "v long, t long")
    got = [r["p"] for r in df.select(percent_of_total("v", "t").alias("p")).collect()]
    assert got == [3.12, 0.0, 2.68]


def test_segment_share_of_kept_rows(spark):
    rows = [("u%d" % i, "a") for i in range(5)] + [("v%d" % i, "b") for i in range(3)] + [("w1", "c"), ("w2", "c")]
    df = spark.createDataFrame(rows, "msno string, city string").withColumns(
        {"gender": F.lit("male"), "dominant_payment_method": F.lit("41")})
    seg = report.segment_distribution(df, segments=(("city", "city", 2),)).collect()
    assert sorted((r["value"], r["count"], r["pct"]) for r in seg) == [("a", 5, 62.5), ("b", 3, 37.5)]


def test_gender_display_labels(spark):
    df = spark.createDataFrame([(" Male ",), ("female",), ("unknown",), ("",), ("other",)], "g string")
    got = [r["l"] for r in df.select(display.gender_label("g").alias("l")).collect()]
    assert got == ["Nam", "Nữ", "Chưa rõ", "Chưa rõ", "other"]


def test_auc_and_log_loss_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "is_churn int, churn_probability double")
    auc = metrics.roc_auc(df).first()
    assert auc["auc"] == pytest.approx(0.875)
    assert (auc["positives"], auc["negatives"]) == (2, 2)
    assert metrics.log_loss(df).first()["logloss"] == pytest.approx(0.4389, abs=1e-4)
    assert metrics.approx_roc_auc(df).first()["auc"] == pytest.approx(0.875, abs=0.01)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.4)], "is_churn int, churn_probability double")
    assert metrics.roc_auc(df).first()["auc"] is None


def test_median_and_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    assert median_table(df, ["x"]).first()["median"] == 2.5
    assert mode_table(df, ["c"]).first()["mode"] == "a"
    empty = spark.createDataFrame([(None,)], "x double")
    assert median_table(empty, ["x"]).first()["median"] is None


def test_decode_defaults_and_failure(spark):
    store = spark.createDataFrame([("p:u1", {"age": "", "listen_days_7d": "1.0E7"})], "key string, fields map<string,string>")
    row = decode_records(store, "p:").first()
    assert row["msno"] == "u1" and row["age"] == 0.0 and row["listen_days_7d"] == 1e7 and row["city"] == "unknown"
    bad = spark.createDataFrame([("p:u2", {"age": "old"})], "key string, fields map<string,string>")
    with pytest.raises(Exception, match="non-numeric age"):
        decode_records(bad, "p:").collect()


def test_tenure_band_edges(spark):
    from churnlens.operators.cohorts import tenure_band

    months = [-0.5, 0.0, 0.99, 1.0, 2.99, 3.0, 6.0, 11.99, 12.0, 40.0]
    df = spark.createDataFrame([(m,) for m in months], "m double")
    got = [r["b"] for r in df.select(tenure_band(F.col("m")).alias("b")).collect()]
    assert got == ["<1", "<1", "<1", "1-3", "1-3", "3-6", "6-12", "6-12", "12+", "12+"]


def test_parse_matches_calendar_rules(spark):
    import random

    rng = random.Random(7)
    values = []
    for _ in range(3000):
        y, m, d = rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32)
        values.append(f"{y:04d}{m:02d}{d:02d}")
    values += ["2024022a", "+2024021", "202402 9", "１２３４５６７８"]

    def expected(v):
        if len(v) != 8 or not all("0" <= ch <= "9" for ch in v):
            return None
        try:
            return dt.datetime.strptime(v, "%Y%m%d").date()
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", parse_yyyymmdd("t").alias("d")).collect()}
    assert all(got[v] == expected(v) for v in values)
