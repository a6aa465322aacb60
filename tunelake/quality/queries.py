"""Queries that run the data quality checks over a full snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.quality import events, lines, matching, privacy, servers
from tunelake.replay import Replay
from tunelake.sources.json_lines import parse_all_events
from tunelake.sources.snapshot import Snapshot


def scan_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all four raw logs into one typed table, including identifiers."""
    return parse_all_events(
        Snapshot(spark, data_dir).log_lines().select("line_id", "kind", "line")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log lines and return the quarantined ones with their rejection reasons."""
    replay = Replay(spark, data_dir)
    lines.validate_and_route_lines(replay.lake, replay.data.log_lines(), "all")
    return lines.get_quarantine_table(replay.lake).read().drop("arrival_day")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log's observed fields and JSON types to detect new fields and type changes."""
    return lines.profile_json_fields(Snapshot(spark, data_dir).log_lines())


def server_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's daily lines, invalid lines and longest gap to detect shipping outages."""
    return servers.server_health(Snapshot(spark, data_dir).log_lines())


def field_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values of the common fields, per log and arrival day."""
    logs = Snapshot(spark, data_dir).all_events("received_ts", *events.PROFILED_FIELDS)
    return events.field_completeness(logs)


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per log and event day, to size the lookback window of a refresh."""
    return events.measure_lateness(
        Snapshot(spark, data_dir).all_events("ts", "received_ts")
    )


def missing_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing page views from gaps in each session's item numbers."""
    return events.find_session_gaps(Snapshot(spark, data_dir).page_views())


def reconcile_listens_with_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song requests that do not match between the listen log and the page-view log."""
    snapshot = Snapshot(spark, data_dir)
    return events.find_mismatched_requests(snapshot.listens(), snapshot.page_views())


def reconcile_listen_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily difference between silver and gold listen counts."""
    snapshot = Snapshot(spark, data_dir)
    return matching.reconcile_layer_counts(
        snapshot.listens(), snapshot.songs(), snapshot.state_codes()
    )


def unmatched_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs whose listens are dropped by the gold join, with the count and the cause."""
    snapshot = Snapshot(spark, data_dir)
    return matching.diagnose_unmatched_songs(snapshot.listens(), snapshot.songs())


def suggest_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest catalog entry for each misspelled song."""
    snapshot = Snapshot(spark, data_dir)
    return matching.closest_listings(snapshot.listens(), snapshot.songs())


def catalog_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve reissues and spelling variants in the catalog to a canonical song id."""
    return matching.song_identities(Snapshot(spark, data_dir).songs())


def silver_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who can be re-identified from the attributes left in silver page views."""
    return privacy.reidentification_risk(Snapshot(spark, data_dir).page_views())
