"""Reports on listening volume, listener segments and audio features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import DAY_MS, event_day, floor_to, hour_of_day, week_start
from tunelake.functions.values import all_not_null, weighted_mean
from tunelake.operators.layers import count_plays, weighted_plays, with_state_name
from tunelake.operators.quantiles import exact_percentiles
from tunelake.workspace import materialize

AUDIO_MEANS = {
    "mean_tempo": "tempo",
    "mean_loudness": "loudness",
    "mean_hotness": "song_hotttnesss",
    "mean_key_confidence": "key_confidence",
}


def listening_cube(
    listens: DataFrame, songs: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Aggregate plays and listening seconds by day, level, gender and state, with all subtotals.

    `total_mask` is the grouping ID: a bit is set for each dimension that a row aggregates over,
    with day as the most significant bit.
    """
    dimensions = ["date_id", "level", "gender", "stateName"]
    measures = [F.sum(name).alias(name) for name in ("plays", "listening_seconds")]
    # Pre-aggregate to the finest grain, because the cube expands each input row sixteen times.
    totals = count_plays(
        with_state_name(listens, state_codes), songs, [event_day(), *dimensions[1:]]
    )
    cube = totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_mask"), *measures
    )
    return cube.select("total_mask", *totals.columns)


def audio_profile(
    listens: DataFrame, songs: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compute mean song attributes per state and level, weighted by play count."""
    group_keys = ["stateName", "level"]
    enriched = with_state_name(listens, state_codes)
    return (
        weighted_plays(enriched, songs, group_keys, list(AUDIO_MEANS.values()))
        .groupBy(*group_keys)
        .agg(
            F.sum("plays").alias("plays"),
            *(
                weighted_mean(source, "plays").alias(name)
                for name, source in AUDIO_MEANS.items()
            ),
        )
    )


def decades_and_keys(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays by release decade and musical key, with shares of the decade and grand totals."""
    decade = F.when(F.col("year") > 0, floor_to("year", 10)).alias("decade")
    play_counts = (
        weighted_plays(listens, songs, attributes=["year", "key", "song_id"])
        .groupBy(decade, F.col("key").alias("song_key"))
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct("song_id").alias("song_count"),
        )
    )
    return play_counts.withColumns(
        {
            "decade_share": F.col("plays")
            / F.sum("plays").over(Window.partitionBy("decade")),
            "total_share": F.col("plays") / F.sum("plays").over(Window.partitionBy()),
        }
    )


def tempo_heat_map(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays per weekday and hour, with exact percentiles of the known tempos."""
    group_keys = ["weekday", "hour_of_day"]
    weekday = (F.weekday(event_day()) + 1).alias("weekday")
    histogram = materialize(
        count_plays(listens, songs, [weekday, hour_of_day()], ["tempo"])
    )
    percents = {"p10_tempo": 10, "p50_tempo": 50, "p90_tempo": 90}
    bins = F.rint(F.col("tempo") * 10)
    percentiles = exact_percentiles(
        histogram.filter("tempo > 0"), group_keys, "tempo", bins, percents, "plays"
    )
    return (
        histogram.groupBy(*group_keys)
        .agg(F.sum("plays").alias("plays"))
        .join(percentiles, group_keys, "left")
    )


def by_account_age(listens: DataFrame) -> DataFrame:
    """Aggregate weekly listening activity by account age at the time of each listen."""
    age_ms = F.col("ts") - F.col("registration")
    age_band = (
        F.when(age_ms.isNull() | (age_ms < 0), "unknown")
        .when(age_ms < 7 * DAY_MS, "week")
        .when(age_ms < 30 * DAY_MS, "month")
        .when(age_ms < 365 * DAY_MS, "year")
        .otherwise("older")
    )
    weekly_total = F.sum("listens").over(Window.partitionBy("week_start"))
    return (
        listens.filter(all_not_null("ts"))
        .groupBy(week_start(event_day()), age_band.alias("age_band"))
        .agg(
            F.count("*").alias("listens"),
            F.count_if(F.col("level") == "paid").alias("paid_listens"),
            F.sum("duration").alias("listening_seconds"),
        )
        .withColumn("week_share", F.col("listens") / weekly_total)
    )
