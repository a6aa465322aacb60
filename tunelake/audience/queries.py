"""Entry points for running the audience reports on a full snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunelake.audience import engagement, experiments, sessions, subscriptions, travel
from tunelake.sources.snapshot import Snapshot


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, time range, request counts, and entry and exit pages."""
    return sessions.summarize_sessions(Snapshot(spark, data_dir).page_views())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page transition probabilities, including exits, and mean dwell times."""
    return sessions.page_moves(Snapshot(spark, data_dir).page_views())


def upgrade_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches an upgrade from each page."""
    return sessions.upgrade_chances(Snapshot(spark, data_dir).page_views())


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate, inferring skips from the next song's start time."""
    return sessions.compute_skip_rates(Snapshot(spark, data_dir).listens())


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, plus new users, by day."""
    return engagement.active_users(Snapshot(spark, data_dir).page_views())


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly listening retention for each registration-week cohort."""
    return engagement.retention(Snapshot(spark, data_dir).listens())


def user_listening_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's totals, artist count, top three artists and longest daily streak."""
    return engagement.build_listening_recaps(Snapshot(spark, data_dir).listens())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel from free listening through the upgrade page to paid listening."""
    return subscriptions.compute_funnel(Snapshot(spark, data_dir).page_views())


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity, upgrade and cancellation metrics between treatment and control users."""
    return experiments.compare_experiment_arms(Snapshot(spark, data_dir).page_views())


def listen_level_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listen's logged subscription level with the change log as of its timestamp."""
    snapshot = Snapshot(spark, data_dir)
    return subscriptions.audit_entitlements(
        snapshot.listens(), snapshot.level_changes()
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag potentially shared or compromised accounts by impossible travel between requests."""
    return travel.detect_impossible_travel(Snapshot(spark, data_dir).page_views())


def paid_subscription_survival(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 11, 13)
) -> DataFrame:
    """Estimate the share of paid subscriptions still active by days since upgrade."""
    snapshot = Snapshot(spark, data_dir)
    return subscriptions.estimate_paid_survival(
        snapshot.level_changes(), snapshot.page_views(), cutoff
    )
