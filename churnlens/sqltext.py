"""Reference SQL (DuckDB dialect) kept beside the operators it describes.

Each ``.sql`` file states what one job returns over the raw tables registered
as views under their own names. ``{reference_date}`` stands for the snapshot
date: a DATE literal, or by default the SQL that resolves it from the data.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

# DuckDB expression for the default reference date (latest parsed payment,
# expiry or log date).
DEFAULT_REFERENCE_DATE_SQL = """(SELECT greatest(
    (SELECT max(CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}')
                     THEN try_strptime(transaction_date, '%Y%m%d')::DATE END) FROM payment_txns),
    (SELECT max(CASE WHEN regexp_full_match(membership_expire_date, '[0-9]{8}')
                     THEN try_strptime(membership_expire_date, '%Y%m%d')::DATE END) FROM payment_txns),
    (SELECT max(CASE WHEN regexp_full_match("date", '[0-9]{8}')
                     THEN try_strptime("date", '%Y%m%d')::DATE END) FROM user_logs)))"""


def sql_text(package: str, name: str, reference_date: dt.date | str | None = None, **params) -> str:
    """The SQL file ``name`` of ``package`` with its placeholders filled in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    r = DEFAULT_REFERENCE_DATE_SQL if reference_date is None else f"DATE '{reference_date}'"
    values = {"reference_date": r, **params}
    for key, value in values.items():
        text = text.replace("{" + key + "}", str(value))
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def feature_snapshot_sql(reference_date=None, payment_view: str = "payment_txns",
                         log_view: str = "user_logs") -> str:
    """Reference SQL of the filled snapshot, composed from the per-source feature SQL."""
    pkg = "churnlens.operators"
    parts = {
        "member_features": _strip_comments(sql_text(pkg, "member_features")),
        "transaction_features": _strip_comments(sql_text(pkg, "transaction_features", reference_date)),
        "log_features": _strip_comments(sql_text(pkg, "log_features", reference_date)),
    }
    if payment_view != "payment_txns":
        parts["transaction_features"] = parts["transaction_features"].replace(
            "FROM payment_txns", f"FROM {payment_view}")
    if log_view != "user_logs":
        parts["log_features"] = parts["log_features"].replace("FROM user_logs", f"FROM {log_view}")
    return sql_text(pkg, "feature_snapshot", reference_date, **parts)


def _parsed(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(\"{col}\", '[0-9]{{8}}') "
            f"THEN try_strptime(\"{col}\", '%Y%m%d')::DATE END AS \"{col}\"")


def typed_table_sql(table: str) -> str:
    """Reference SQL of a typed table."""
    from churnlens.schemas import DATE_COLUMNS, RAW_SCHEMAS

    cols = []
    for f in RAW_SCHEMAS[table].fields:
        if f.name in DATE_COLUMNS[table]:
            cols.append(_parsed(f.name))
        elif table == "user_logs" and f.name == "total_secs":
            cols.append("CASE WHEN NOT isnan(total_secs) THEN total_secs END AS total_secs")
        else:
            cols.append(f'"{f.name}"')
    return sql_text("churnlens.sources", "typed_tables", None, table=table, columns=", ".join(cols))


def snapshot_report_sql(name: str, reference_date=None) -> str:
    """Reference SQL of a report query over the snapshot at ``reference_date``."""
    pkg = "churnlens.operators"
    snapshot = _strip_comments(feature_snapshot_sql(reference_date))
    stand_in = ""
    if name == "risk_overview":
        stand_in = _strip_comments(sql_text(pkg, "stand_in_scores", reference_date, snapshot=snapshot))
        stand_in = stand_in.replace(f"WITH snap AS ({snapshot}),", "WITH")
    return sql_text(pkg, name, reference_date, snapshot=snapshot, stand_in=stand_in)


def unfilled_features_sql(name: str, reference_date=None) -> str:
    """Reference SQL of an imputation fit over the unfilled labelled snapshot."""
    pkg = "churnlens.operators"
    parts = {
        "member_features": _strip_comments(sql_text(pkg, "member_features")),
        "transaction_features": _strip_comments(sql_text(pkg, "transaction_features", reference_date)),
        "log_features": _strip_comments(sql_text(pkg, "log_features", reference_date)),
    }
    return sql_text(pkg, name, reference_date, **parts)


def point_in_time_snapshot_sql(reference_date) -> str:
    """Reference SQL of the point-in-time snapshot at ``reference_date``."""
    r = f"DATE '{reference_date}'"
    tx = ("(SELECT * FROM payment_txns WHERE CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}') "
          f"THEN try_strptime(transaction_date, '%Y%m%d')::DATE END <= {r}) payment_txns")
    logs = ("(SELECT * FROM user_logs WHERE CASE WHEN regexp_full_match(\"date\", '[0-9]{8}') "
            f"THEN try_strptime(\"date\", '%Y%m%d')::DATE END <= {r}) user_logs")
    return feature_snapshot_sql(reference_date, payment_view=tx, log_view=logs)


def snapshot_backfill_sql(dates) -> str:
    """Reference SQL of the backfill: the union of point-in-time snapshots, one per date."""
    from churnlens.plans.log_jobs import BACKFILL_COLUMNS

    cols = ", ".join(BACKFILL_COLUMNS)
    parts = [f"SELECT {cols} FROM ({_strip_comments(point_in_time_snapshot_sql(d))})" for d in dates]
    return "\nUNION ALL\n".join(parts)
