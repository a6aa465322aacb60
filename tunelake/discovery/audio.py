"""Song similarity based on audio features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.neighbors import nearest_neighbors
from tunelake.operators.scaling import standardize
from tunelake.workspace import materialize, tidy

AUDIO_FEATURES = ("tempo", "loudness", "key_confidence")


def standardize_audio_features(songs: DataFrame) -> DataFrame:
    """Drop incomplete rows, average the audio features per song_id and standardize them."""
    complete_rows = songs.select("song_id", *AUDIO_FEATURES).dropna()
    means = complete_rows.groupBy("song_id").agg(
        *(F.avg(name).alias(name) for name in AUDIO_FEATURES)
    )
    return standardize(
        materialize(means), {name: F.col(name) for name in AUDIO_FEATURES}
    )


@tidy
def soundalikes(songs: DataFrame, count: int = 5) -> DataFrame:
    """Find each song's nearest neighbors by audio features, including songs with no listens."""
    neighbors = nearest_neighbors(
        standardize_audio_features(songs), "song_id", AUDIO_FEATURES, count
    )
    return neighbors.withColumnRenamed("neighbor", "neighbor_id")
