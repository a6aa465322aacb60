"""Dashboard report queries that run over a full snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.reports import capacity, charts, listening, payouts, traffic
from tunelake.sources.snapshot import Snapshot


def top_songs_by_state_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played songs per state and day."""
    snapshot = Snapshot(spark, data_dir)
    return charts.state_song_chart(
        snapshot.listens(), snapshot.songs(), snapshot.state_codes()
    )


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 artists, with previous week's rank and weeks on the chart."""
    snapshot = Snapshot(spark, data_dir)
    return charts.artist_chart(snapshot.listens(), snapshot.songs())


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's twenty fastest rising songs, relative to their own previous week."""
    snapshot = Snapshot(spark, data_dir)
    return charts.rising_songs(snapshot.listens(), snapshot.songs())


def top_cities_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top five cities and their share of the state's plays."""
    snapshot = Snapshot(spark, data_dir)
    return charts.city_chart(
        snapshot.listens(), snapshot.songs(), snapshot.state_codes()
    )


def regional_favorite_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists whose audience is most concentrated in each state."""
    return charts.local_favorites(Snapshot(spark, data_dir).listens())


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's weekly pro rata and user-centric share of subscription revenue."""
    return payouts.payout_shares(Snapshot(spark, data_dir).listens())


def listening_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays and listening time by day, level, gender and state, with all subtotals."""
    snapshot = Snapshot(spark, data_dir)
    return listening.listening_cube(
        snapshot.listens(), snapshot.songs(), snapshot.state_codes()
    )


def audio_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tempo, loudness and popularity of played songs by state and subscription level."""
    snapshot = Snapshot(spark, data_dir)
    return listening.audio_profile(
        snapshot.listens(), snapshot.songs(), snapshot.state_codes()
    )


def plays_by_decade_and_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of plays by release decade and musical key."""
    snapshot = Snapshot(spark, data_dir)
    return listening.decades_and_keys(snapshot.listens(), snapshot.songs())


def tempo_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekday-by-hour heat map of plays, with exact tempo percentiles."""
    snapshot = Snapshot(spark, data_dir)
    return listening.tempo_heat_map(snapshot.listens(), snapshot.songs())


def listening_by_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly listening broken down by account age."""
    return listening.by_account_age(Snapshot(spark, data_dir).listens())


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent listens, for capacity planning."""
    return capacity.concurrency_peaks(Snapshot(spark, data_dir).listens())


def traffic_overview_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled hourly counts for all four logs, with rolling 24-hour page views."""
    return traffic.hourly_overview(Snapshot(spark, data_dir).all_events("ts"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly listens, server errors and failed logins with the prior week's baseline."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.detect_hourly_anomalies(
        {
            "listens": snapshot.listens(),
            "server_errors": snapshot.page_views().filter(
                F.col("status").between(500, 599)
            ),
            "failed_logins": snapshot.logins().filter(~F.col("success")),
        }
    )


def events_by_local_day(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return event counts for each log by local day and hour in the given time zone."""
    return traffic.count_by_local_hour(Snapshot(spark, data_dir).all_events("ts"), zone)


def login_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily login attempts and failure rate by state."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.login_failures(snapshot.logins(), snapshot.state_codes())


def page_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts and HTTP error rates per page and method."""
    return traffic.page_errors(Snapshot(spark, data_dir).page_views())


def level_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily upgrades, downgrades and the running net gain in paid accounts by state."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.level_changes(snapshot.level_changes(), snapshot.state_codes())


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic share and user counts by device platform."""
    return traffic.traffic_by_platform(Snapshot(spark, data_dir).page_views())
