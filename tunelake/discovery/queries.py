"""Sketch, similarity search and graph queries over a full snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tunelake.discovery import audio, colistening, flows, sketches
from tunelake.replay import Replay
from tunelake.sources.snapshot import Snapshot


def approx_listeners_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time unique listeners per state from stored daily sketches."""
    replay = Replay(spark, data_dir)
    listener_sketches = sketches.ListenerSketches(replay.lake)
    listener_sketches.store(replay.data.listens())
    return listener_sketches.listeners()


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session length for each day."""
    return sketches.estimate_session_length_quantiles(
        Snapshot(spark, data_dir).page_views()
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with about 0.5% or more of weekly listens to identify hits and skewed join keys."""
    return sketches.find_heavy_hitter_songs(Snapshot(spark, data_dir).listens())


def approx_artist_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared listeners for each pair of the top 50 artists."""
    return sketches.estimate_audience_overlap(Snapshot(spark, data_dir).listens())


def approx_rollup_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly page-view rollup sizes as dimensions are added, from coarse to near user-level."""
    dimensions = (
        "level auth method status page gender state city userAgent registration".split()
    )
    return sketches.estimate_rollup_sizes(
        Snapshot(spark, data_dir).page_views(), dimensions
    )


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with at least ten songs each and a Jaccard similarity of at least 0.5."""
    return colistening.lookalike_accounts(Snapshot(spark, data_dir).listens())


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten songs that most often co-occur with each song in a session."""
    return colistening.session_companions(Snapshot(spark, data_dir).listens())


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sessions for frequent itemsets of two to four artists to seed playlists."""
    return colistening.artist_sets(Snapshot(spark, data_dir).listens())


def nearest_songs_by_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each catalog song's five nearest neighbors by audio features."""
    return audio.soundalikes(Snapshot(spark, data_dir).songs())


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by PageRank over song-to-song transitions."""
    return flows.flow_ranks(Snapshot(spark, data_dir).listens())


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists by shared sessions as a proxy for genre, which the catalog lacks."""
    return flows.artist_scenes(Snapshot(spark, data_dir).listens())
