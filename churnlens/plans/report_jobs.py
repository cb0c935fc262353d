"""Report and metric jobs over the stored snapshot.

The report sections here use the stand-in score (a fixed arithmetic score)
so that their numbers can be checked without a model; ``risk_report_job``
scores with the trained model, as the published report does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import listening, metrics, model as churn_model, report, spells
from churnlens.operators.approx import daily_listeners, segment_users
from churnlens.operators.cohorts import churn_by_listening_decay, churn_rate_by_segment, tenure_churn, weekly_listening
from churnlens.operators.renewal_effect import auto_renew_effect
from churnlens.operators.report_document import risk_report
from churnlens.operators.split import stratified_split
from churnlens.operators.subscriptions import label_expiring_members, subscriber_movement
from churnlens.plans.inputs import as_date, raw_tables, stored_snapshot
from churnlens.plans.model_jobs import trained_model
from churnlens.sources.storage import read_current, write_counted
from churnlens.workspace import new_run_path


def _stand_in(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    return report.with_stand_in_scores(snap)


def stand_in_scores_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Every snapshot row with the stand-in score, band and decision."""
    return _stand_in(spark, data_dir, reference_date).select(
        "msno", "churn_probability", "risk_band", "churn_prediction")


def risk_overview_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Users per risk band with their share of all users."""
    return report.risk_overview(_stand_in(spark, data_dir, reference_date))


def behavior_flags_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Users per churn warning sign with their share of all users."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    return report.behavior_flags(snap)


def portfolio_kpis_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Headline figures of the risk report; fails on an empty snapshot."""
    return report.portfolio_kpis(_stand_in(spark, data_dir, reference_date))


def segment_distribution_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Most common genders, cities and payment methods with shares of the listed total."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    return report.segment_distribution(snap)


def watchlist_job(spark: SparkSession, data_dir: str, reference_date=None, k: int = 15) -> DataFrame:
    """The riskiest users with the fields retention staff act on."""
    return report.watchlist(_stand_in(spark, data_dir, reference_date), k)


def risk_ranking_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """All users ranked from most to least likely to churn."""
    return report.risk_ranking(_stand_in(spark, data_dir, reference_date))


def _labelled_stand_in(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    return _stand_in(spark, data_dir, reference_date).where(F.col("is_churn").isNotNull())


def roc_auc_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Exact ROC AUC of the stand-in score against churn labels."""
    return metrics.roc_auc(_labelled_stand_in(spark, data_dir, reference_date))


def approx_roc_auc_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """ROC AUC from a curve with at most 1,000 thresholds."""
    return metrics.approx_roc_auc(_labelled_stand_in(spark, data_dir, reference_date))


def log_loss_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Mean clipped logistic loss of the stand-in score against churn labels."""
    return metrics.log_loss(_labelled_stand_in(spark, data_dir, reference_date))


def stratified_split_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Labelled snapshot rows split 70/15/15 with the churn rate kept in each part."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    labelled = snap.where(F.col("is_churn").isNotNull())
    return stratified_split(labelled).select(
        "msno", F.col("is_churn").cast("int").alias("is_churn"), "split")


def approx_daily_listeners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listening users per day (within 5%)."""
    return daily_listeners(raw_tables(spark, data_dir)["user_logs"])


def approx_segment_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per city, gender and payment-method value (within 5%)."""
    t = raw_tables(spark, data_dir)
    return segment_users(t["members"], t["payment_txns"])


def risk_report_job(spark: SparkSession, data_dir: str, reference_date=None, num_trees: int = 250,
                    generated_at=None) -> DataFrame:
    """The whole risk report as one JSON document, scored by the saved model."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    uri = trained_model(spark, data_dir, reference_date, num_trees).uri
    model, _ = churn_model.load_model_once(spark, uri)
    scores = churn_model.score(model, churn_model.scoring_frame(snap), keep=snap.columns).drop(
        "risk_band", "churn_prediction")
    # Each section reads the scored snapshot; keep it for the job's few passes.
    scored = scores.persist()
    try:
        doc = risk_report(scored, uri, generated_at or dt.datetime.now(dt.timezone.utc))
        path = new_run_path(spark, "risk_report")
        write_counted(doc, path)
        return spark.read.parquet(path)
    finally:
        scored.unpersist()


def churn_rate_by_segment_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Churn rate per gender, city and dominant payment method of labelled snapshot users."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    return churn_rate_by_segment(snap)


def weekly_listening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active listeners, plays and listening hours."""
    return weekly_listening(raw_tables(spark, data_dir)["user_logs"])


def tenure_churn_job(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """Churn rate per tenure band and auto-renew flag of labelled snapshot users."""
    snap, _ = stored_snapshot(spark, data_dir, reference_date)
    return tenure_churn(snap)


def churn_by_listening_decay_job(spark: SparkSession, data_dir: str, reference_date="2025-05-31") -> DataFrame:
    """Churn rates by time since the last listen and by drop in listening."""
    t = raw_tables(spark, data_dir)
    return churn_by_listening_decay(t["churn_labels"], t["user_logs"], as_date(reference_date))


def label_expiring_members_job(spark: SparkSession, data_dir: str, first="2025-04-01", last="2025-04-30") -> DataFrame:
    """Fresh churn labels for members whose subscription ran out between two days."""
    return label_expiring_members(raw_tables(spark, data_dir)["payment_txns"], as_date(first), as_date(last))


def subscriber_movement_job(spark: SparkSession, data_dir: str, last_month="2025-05-31", months: int = 12) -> DataFrame:
    """Active, gained and lost members at the end of each of the last ``months`` months."""
    end = as_date(last_month)
    ends = [_month_start(end, 1 - back) - dt.timedelta(days=1) for back in range(months, -1, -1)]
    return subscriber_movement(raw_tables(spark, data_dir)["payment_txns"], ends)


def subscription_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's continuous subscriptions and the breaks between them."""
    return spells.subscription_spells(raw_tables(spark, data_dir)["payment_txns"]).drop("auto_renew")


def subscription_survival_job(spark: SparkSession, data_dir: str, cutoff="2025-05-31") -> DataFrame:
    """What share of subscriptions lasts how long, with and without automatic renewal."""
    return spells.subscription_survival(raw_tables(spark, data_dir)["payment_txns"], as_date(cutoff))


def auto_renew_effect_job(spark: SparkSession, data_dir: str, reference_date="2025-05-31") -> DataFrame:
    """Churn with and without automatic renewal among members who are otherwise alike."""
    return auto_renew_effect(stored_snapshot(spark, data_dir, reference_date, point_in_time=True)[0],
                             new_run_path(spark, "models/auto_renewal"))


def listening_breaks_job(spark: SparkSession, data_dir: str, reference_date="2025-05-31") -> DataFrame:
    """When each listener's largest lasting drop in listening began."""
    return listening.listening_breaks(raw_tables(spark, data_dir)["user_logs"], as_date(reference_date))


def shared_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that play more than 24 hours of music in a day."""
    return listening.shared_accounts(raw_tables(spark, data_dir)["user_logs"])


#: March, April and May 2025, and the three months together.
SPRING = (("2025-03-01", "2025-03-31"), ("2025-04-01", "2025-04-30"), ("2025-05-01", "2025-05-31"), ("2025-03-01", "2025-05-31"))


def listening_quantiles_job(spark: SparkSession, data_dir: str, ranges=SPRING, root: str | None = None) -> DataFrame:
    """How listening time was spread over ranges of days, from stored daily summaries that are brought up to date first."""
    root = root or new_run_path(spark, "listening_summaries")
    listening.refresh_daily_summaries(spark, raw_tables(spark, data_dir)["user_logs"], root)
    return listening.listening_quantiles(read_current(spark, root, listening.SUMMARY_SCHEMA),
                                         [(as_date(a), as_date(b)) for a, b in ranges])


def _month_start(day: dt.date, later: int) -> dt.date:
    """The first day of the month ``later`` months after that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + later, 12)
    return dt.date(year, month + 1, 1)
