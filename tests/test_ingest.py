"""CSV feeds, typed ingestion and the all-or-nothing strict reload."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from churnlens.sources.raw import read_feed, table_path
from churnlens.schemas import RAW_TABLES

# Made-up CSV rows: a missing-value token, an empty field and a bad date.
LOG_CSV = """msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs
A,20170331,1,0,0,0,3,4,100.5
B,NA,,1,0,0,1,2,NaN
C,20250229,0,0,0,0,0,0,
"""


def test_csv_feed_reads_tokens_as_missing(spark, tmp_path):
    path = tmp_path / "user_logs.csv"
    path.write_text(LOG_CSV)
    rows = read_feed(spark, str(path), "user_logs", fmt="csv").orderBy("msno").collect()
    assert rows[0]["num_100"] == 3 and rows[0]["total_secs"] == 100.5
    assert rows[1]["date"] is None and rows[1]["num_25"] is None and rows[1]["total_secs"] is None
    assert rows[2]["date"] == "20250229"


def test_missing_feed_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_feed(spark, str(tmp_path / "absent.parquet"), "members").count()


def _clean_copy(spark, sf001, folder):
    """The sample tables without rows that break declared types, lengths or the member key."""
    digits = r"^[0-9]{1,9}$"
    t = {name: spark.read.parquet(table_path(sf001, name)) for name in RAW_TABLES}
    t["members"] = t["members"].where(F.col("msno").isNotNull()).dropDuplicates(["msno"]) \
        .where(F.coalesce(F.col("registration_init_time").rlike(digits), F.lit(True))
               | (F.col("registration_init_time") == ""))
    t["payment_txns"] = t["payment_txns"].where(
        F.coalesce(F.col("transaction_date").rlike(digits) | (F.col("transaction_date") == ""), F.lit(True))
        & F.coalesce(F.col("membership_expire_date").rlike(digits) | (F.col("membership_expire_date") == ""),
                     F.lit(True)))
    t["user_logs"] = t["user_logs"].where(
        F.coalesce(F.col("date").rlike(digits) | (F.col("date") == ""), F.lit(True))
        & F.coalesce(F.length("msno") <= 255, F.lit(True)))
    paths = {}
    for name, df in t.items():
        paths[name] = str(folder / f"{name}.parquet")
        df.write.parquet(paths[name])
    return paths


# Made-up CSV feeds: one holds an NA token in an integer column.
LABELS_CSV = "msno,is_churn\nA,0\nB,1\n"
MEMBERS_CSV = "msno,city,bd,gender,registered_via,registration_init_time\nA,1,20,male,7,20150101\nB,,30,,7,\n"
PAYMENTS_CSV = ("msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,is_auto_renew,"
                "transaction_date,membership_expire_date,is_cancel\nA,41,30,149,149,1,20170101,20170131,0\n")
LOGS_GOOD = "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\nA,20170331,1,0,0,0,3,4,NaN\n"
LOGS_BAD = "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\nA,NA,1,0,0,0,3,4,100\n"


def _write_feeds(folder, logs):
    paths = {}
    for name, text in (("churn_labels", LABELS_CSV), ("members", MEMBERS_CSV),
                       ("payment_txns", PAYMENTS_CSV), ("user_logs", logs)):
        p = folder / f"{name}.csv"
        p.write_text(text)
        paths[name] = str(p)
    return paths
