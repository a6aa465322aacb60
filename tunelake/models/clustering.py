"""K-means clustering of songs by audio features and of listeners by behavior."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.discovery.audio import AUDIO_FEATURES, standardize_audio_features
from tunelake.functions.time import epoch_day
from tunelake.functions.values import all_not_null
from tunelake.operators.scaling import standardize
from tunelake.workspace import run_concurrently, materialize


def with_cluster(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    num_runs: int = 4,
) -> DataFrame:
    """Add a cluster ID column, using the lowest-cost model from `num_runs` k-means runs."""
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(0))
    vectors = df.withColumn("features", array_to_vector(F.array(*feature_cols)))

    def fit(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct points than clusters.
        k_means = KMeans(k=k, seed=seed, maxIter=40, tol=0.01, solver="row")
        return k_means.setPredictionCol(output_col).fit(vectors)

    models = run_concurrently(df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def sound_groups(songs: DataFrame, k: int = 8) -> DataFrame:
    """Cluster songs by tempo, loudness and key confidence, and add the distance to the centroid."""
    clustered = with_cluster(
        standardize_audio_features(songs), AUDIO_FEATURES, k, "cluster_id"
    )
    averages = (F.avg(name).alias(f"mean_{name}") for name in AUDIO_FEATURES)
    centroids = clustered.groupBy("cluster_id").agg(*averages)
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in AUDIO_FEATURES)
    )
    with_centroids = clustered.join(F.broadcast(centroids), "cluster_id")
    return with_centroids.select("song_id", "cluster_id", distance.alias("distance"))


def listener_segments(listens: DataFrame, k: int = 6) -> DataFrame:
    """Segment users by listen volume, active days, artist variety and share of paid listens."""
    user_stats = materialize(
        listens.filter(all_not_null("userId", "ts"))
        .groupBy("userId")
        .agg(
            F.count("*").alias("listens"),
            F.count_distinct(epoch_day()).cast("int").alias("active_days"),
            (F.count_distinct("artist") / F.count("*")).alias("variety"),
            (F.count_if(F.col("level") == "paid") / F.count("*")).alias("paid_share"),
        )
    )
    features = {
        f"_{name}": F.col(name) for name in ("active_days", "variety", "paid_share")
    }
    features["_volume"] = F.log("listens")
    segmented = with_cluster(
        standardize(user_stats, features), list(features), k, "segment"
    )
    return segmented.drop(*features)
