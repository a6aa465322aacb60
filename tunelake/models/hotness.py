"""Impute missing popularity scores in the song catalog."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.values import clamp, all_not_null
from tunelake.models.linear import linear_predictor
from tunelake.operators.joins import lookup_join
from tunelake.operators.layers import SONG_JOIN_KEYS, rename_to_catalog_columns
from tunelake.operators.scaling import standardize
from tunelake.workspace import run_concurrently, materialize, tidy

_ATTRIBUTES = ("loudness", "key_confidence", "track_length")
_ZERO_IF_UNKNOWN = ("year", "tempo")


@tidy
def hotness_estimates(
    songs: DataFrame, listens: DataFrame, folds: int = 5
) -> DataFrame:
    """Estimate popularity for each song_id from its audience, release year and audio features.

    Predictions are out-of-fold: each fold is scored by a model trained on the others. No estimate
    depends on the song's own label, so the known scores can be used for evaluation.
    """
    song_features = materialize(_build_song_features(songs, listens))
    feature_exprs = [
        *(F.log1p(name) for name in ("listens", "listeners")),
        F.log1p("listeners") ** 2,
        F.isnull("year").cast("double"),
        *(F.col(name) for name in (*_ATTRIBUTES, *_ZERO_IF_UNKNOWN)),
    ]
    features = {f"_signal_{index}": expr for index, expr in enumerate(feature_exprs)}
    fold = F.pmod(F.hash("song_id"), F.lit(folds))
    scaled = standardize(song_features, features)
    labeled = scaled.filter(all_not_null("known_hotness"))
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labeled)

    def fit_fold(held_out: int) -> Column:
        train_df = examples.filter(fold != held_out)
        count, min_label, max_label = train_df.agg(
            F.count("*"), F.min("known_hotness"), F.max("known_hotness")
        ).first()
        if min_label == max_label:
            return F.lit(0.5 if min_label is None else min_label)
        ridge = LinearRegression(
            labelCol="known_hotness", solver="normal", regParam=0.5 / count
        )
        return linear_predictor(ridge.fit(train_df), map(F.col, features))

    estimates = F.array(*run_concurrently(songs.sparkSession, fit_fold, range(folds)))
    estimate = clamp(F.get(estimates, fold), 0.0, 1.0).alias("estimate")
    return scaled.select("song_id", "listens", "known_hotness", estimate)


def _build_song_features(songs: DataFrame, listens: DataFrame) -> DataFrame:
    songs = songs.filter(all_not_null("song_id"))
    listen_counts = (
        rename_to_catalog_columns(listens)
        .groupBy(*SONG_JOIN_KEYS)
        .agg(
            F.count("*").alias("listens"), F.count_distinct("userId").alias("listeners")
        )
    )
    audience = (
        lookup_join(
            songs.select("song_id", *SONG_JOIN_KEYS).distinct(),
            listen_counts,
            SONG_JOIN_KEYS,
        )
        .groupBy("song_id")
        .agg(F.sum("listens").alias("listens"), F.sum("listeners").alias("listeners"))
    )
    attributes = songs.groupBy("song_id").agg(
        F.max("song_hotttnesss").alias("known_hotness"),
        *(F.avg(name).alias(name) for name in _ATTRIBUTES),
        *(
            F.avg(F.when(F.col(name) > 0, F.col(name))).alias(name)
            for name in _ZERO_IF_UNKNOWN
        ),
    )
    return attributes.join(audience, "song_id", "left").fillna(
        0, ["listens", "listeners"]
    )
