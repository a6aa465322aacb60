"""Entry points that train each model on a full snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.time import epoch_ms
from tunelake.models import (
    automation,
    clustering,
    embeddings,
    forecast,
    hotness,
    propensity,
    recommend,
)
from tunelake.sources.snapshot import Snapshot

# Start of the prediction week. Data on or after this date is excluded from training.
CUTOFF = date(2023, 11, 6)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unheard songs per user, based on listens before the cutoff."""
    listens = Snapshot(spark, data_dir).listens()
    return recommend.recommendations(listens.filter(F.col("ts") < epoch_ms(cutoff)))


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return next week's churn probability and actual outcome for each recently active user."""
    return propensity.churn_scores(Snapshot(spark, data_dir).page_views(), cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return next week's upgrade probability and actual outcome per recently active free user."""
    snapshot = Snapshot(spark, data_dir)
    return propensity.predict_upgrades(
        snapshot.page_views(), snapshot.level_changes(), cutoff
    )


def forecast_hourly_listens(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return next week's forecast and actual listens for each state and hour."""
    return forecast.hourly_forecast(Snapshot(spark, data_dir).listens(), cutoff)


def estimate_song_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's estimated popularity, alongside its catalog score where available."""
    snapshot = Snapshot(spark, data_dir)
    return hotness.hotness_estimates(snapshot.songs(), snapshot.listens())


def cluster_songs_by_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog into eight clusters by audio features."""
    return clustering.sound_groups(Snapshot(spark, data_dir).songs())


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listeners to six segments and include the features used for clustering."""
    return clustering.listener_segments(Snapshot(spark, data_dir).listens())


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding per song for autoplay and similar-song search."""
    return embeddings.song_vectors(Snapshot(spark, data_dir).listens())


def detect_automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for bot-like behavior so that charts can exclude automated ones."""
    snapshot = Snapshot(spark, data_dir)
    return automation.compute_automation_scores(
        snapshot.listens(), snapshot.page_views(), snapshot.logins()
    )


def organic_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 songs, excluding listens from automated accounts."""
    scores = detect_automated_accounts(spark, data_dir)
    return automation.top_songs_excluding_automation(
        Snapshot(spark, data_dir).listens(), scores
    )
