"""Top song, artist and city charts. A play is a listen joined to a catalog row, as in gold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import event_day, week_start
from tunelake.functions.values import all_not_null
from tunelake.operators.layers import SONG_JOIN_KEYS, count_plays, with_state_name
from tunelake.operators.ranking import rank_all, top_per_group


def state_song_chart(
    listens: DataFrame, songs: DataFrame, state_codes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most played songs per day and state."""
    enriched = with_state_name(listens, state_codes)
    plays = count_plays(enriched, songs, [event_day(), "stateName"], SONG_JOIN_KEYS)
    chart = top_per_group(
        plays, ["date_id", "stateName"], [F.desc("plays"), *SONG_JOIN_KEYS], top_n
    )
    return chart.select("date_id", "stateName", "position", *SONG_JOIN_KEYS, "plays")


def artist_chart(listens: DataFrame, songs: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's most played artists and their prior-week rank, even if outside `top_n`."""
    weekly_plays = (
        count_plays(listens, songs, [week_start(event_day())], SONG_JOIN_KEYS)
        .groupBy("week_start", "artist_name")
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("titles"))
    )
    ranked = rank_all(weekly_plays, ["week_start"], [F.desc("plays"), "artist_name"])
    artist_window = Window.partitionBy("artist_name").orderBy(F.unix_date("week_start"))
    position = F.col("position").cast("int")
    is_on_chart = F.col("position") <= top_n
    return ranked.select(
        "week_start",
        position,
        "artist_name",
        "plays",
        "titles",
        F.min(position)
        .over(artist_window.rangeBetween(-7, -7))
        .alias("previous_position"),
        F.count_if(is_on_chart).over(artist_window).cast("int").alias("weeks_on_chart"),
    ).filter(is_on_chart)


def rising_songs(
    listens: DataFrame, songs: DataFrame, top_n: int = 20, lookback_days: int = 7
) -> DataFrame:
    """Return each day's songs whose plays most exceed their mean over the prior `lookback_days`."""
    lookback_window = (
        Window.partitionBy(*SONG_JOIN_KEYS)
        .orderBy(F.unix_date("date_id"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_plays = count_plays(listens, songs, [event_day()], SONG_JOIN_KEYS).withColumn(
        "prior_plays", F.coalesce(F.sum("plays").over(lookback_window), F.lit(0))
    )
    gain = lookback_days * F.col("plays") - F.col("prior_plays")
    chart = top_per_group(
        daily_plays.filter(gain > 0), ["date_id"], [gain.desc(), *SONG_JOIN_KEYS], top_n
    )
    return chart.select("date_id", "position", *SONG_JOIN_KEYS, "plays", "prior_plays")


def city_chart(
    listens: DataFrame, songs: DataFrame, state_codes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each state's top cities by play count, with their share of the state total."""
    enriched = with_state_name(listens, state_codes).filter(all_not_null("stateName"))
    city_plays = count_plays(enriched, songs, ["stateName", "city"])
    state_plays = city_plays.groupBy("stateName").agg(
        F.sum("plays").alias("state_plays")
    )
    # Rank null cities last and filter them out afterwards, so both branches share one scan.
    order_by = [F.isnull("city"), F.desc("plays"), "city"]
    chart = top_per_group(city_plays, ["stateName"], order_by, top_n).filter(
        all_not_null("city")
    )
    return chart.join(state_plays, "stateName").select(
        "stateName",
        "position",
        "city",
        "plays",
        "state_plays",
        (F.col("plays") / F.col("state_plays")).alias("share"),
    )


def local_favorites(
    listens: DataFrame, top_n: int = 5, min_listeners: int = 3
) -> DataFrame:
    """Return, for each state, the artists with the largest share of their listeners in that state.

    `lift` is that share divided by the state's share of all listeners.
    """
    valid_listens = listens.select("state", "artist", "userId").dropna()

    def count_listeners(output_col: str, *group_keys: str) -> DataFrame:
        return valid_listens.groupBy(*group_keys).agg(
            F.count_distinct("userId").alias(output_col)
        )

    local_counts = count_listeners("listeners", "state", "artist").filter(
        F.col("listeners") >= min_listeners
    )
    with_totals = local_counts.join(
        count_listeners("artist_listeners", "artist"), "artist"
    )
    local_share = F.col("listeners") / F.col("artist_listeners")
    chart = top_per_group(
        with_totals,
        ["state"],
        [local_share.desc(), F.desc("listeners"), "artist"],
        top_n,
    )
    state_share = F.col("state_listeners") / count_listeners("all_listeners").scalar()
    return chart.join(count_listeners("state_listeners", "state"), "state").select(
        "state",
        "position",
        "artist",
        "listeners",
        "artist_listeners",
        (local_share / state_share).alias("lift"),
    )
