"""Score accounts for automated (bot-like) behavior."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import HOUR_MS, epoch_day, event_day, floor_to, week_start
from tunelake.functions.values import clamp, all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import top_per_group
from tunelake.workspace import materialize


class Signal(NamedTuple):
    """Scaling and weight for one signal.

    `least_unit` is the minimum scale, so small deviations aren't inflated when variance is low.
    """

    least_unit: float
    weight: float


# Looping a playlist or concurrent locations can each flag an account on their own. High volume
# can't, and failed logins say more about an attacker than about the account.
SIGNALS = {
    "listens_per_new_song": Signal(least_unit=2.0, weight=1.5),
    "extra_places_per_hour": Signal(least_unit=0.25, weight=1.5),
    "listens_per_day": Signal(least_unit=20.0, weight=0.8),
    "hours_per_day": Signal(least_unit=3.0, weight=0.8),
    "songs_per_click": Signal(least_unit=4.0, weight=0.8),
    "failed_logins_per_day": Signal(least_unit=5.0, weight=0.3),
}

# Scaled deviations contribute nothing up to the lower bound and are capped at the upper bound.
_USUAL, _DAMNING = 1.5, 5.0
# Total signal contribution at which the score reaches 0.5.
_SCORE_MIDPOINT = 3.0
# Pseudocount that smooths ratios for low-activity accounts.
_PRIOR_COUNT = 3


def compute_automation_scores(
    listens: DataFrame, page_views: DataFrame, logins: DataFrame
) -> DataFrame:
    """Return each account's signals, a `score` from 0 to 1 and the top contributor, `main_signal`.

    Signals are centered on the median and scaled by the p50-to-p90 range, so outlier accounts
    don't distort the scale. `is_automated` is true for scores of 0.5 or higher.
    """
    has_user_and_ts = all_not_null("userId", "ts")
    signal_dfs = (
        _listening_signals(listens.filter(has_user_and_ts)),
        _browsing_signals(page_views.filter(has_user_and_ts)),
        _login_signals(logins.filter(has_user_and_ts)),
    )
    joined = reduce(lambda left, right: left.join(right, "userId", "full"), signal_dfs)
    accounts = materialize(joined.select("userId", *SIGNALS).fillna(0.0))
    quantiles = accounts.approxQuantile(list(SIGNALS), [0.5, 0.9], 0.001)

    def score_signal(name: str, median: float = 0.0, p90: float = 0.0) -> Column:
        deviation = (F.col(name) - median) / max(p90 - median, SIGNALS[name].least_unit)
        weighted = SIGNALS[name].weight * (clamp(deviation, _USUAL, _DAMNING) - _USUAL)
        return F.struct(weighted.alias("weight"), F.lit(name).alias("signal"))

    contributions = [
        score_signal(name, *stats) for name, stats in zip(SIGNALS, quantiles)
    ]
    total = sum(contribution["weight"] for contribution in contributions)
    return accounts.withColumns(
        {
            "score": total / (total + _SCORE_MIDPOINT),
            "main_signal": F.when(total > 0, F.greatest(*contributions)["signal"]),
            "is_automated": total >= _SCORE_MIDPOINT,
        }
    )


def top_songs_excluding_automation(
    listens: DataFrame, scores: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each week's top songs by organic listens, counting automated listens separately."""
    automated = scores.filter("is_automated").select("userId", "is_automated")
    valid = listens.filter(all_not_null("ts", "artist", "song"))
    weekly = (
        lookup_join(
            valid.select("userId", "ts", "artist", "song"),
            automated,
            ["userId"],
            "left",
        )
        .groupBy(week_start(event_day()), "artist", "song")
        .agg(
            F.count_if(F.isnull("is_automated")).alias("listens"),
            F.count("is_automated").alias("automated_listens"),
        )
        .filter("listens > 0")
    )
    chart = top_per_group(
        weekly, ["week_start"], [F.desc("listens"), "artist", "song"], top_n
    )
    return chart.select(
        "week_start", "position", "artist", "song", "listens", "automated_listens"
    )


def _listening_signals(listens: DataFrame) -> DataFrame:
    """Compute repetition and volume signals per user.

    The share of listens to songs played only once estimates the probability that the next song is
    new (the Good-Turing estimate).
    """
    plays = listens.select(
        "userId", "ts", F.xxhash64("artist", "song").alias("song")
    ).distinct()
    song_counts = plays.groupBy("userId", "song").count()
    totals = song_counts.groupBy("userId").agg(
        F.sum("count").alias("listens"), F.count_if(F.col("count") == 1).alias("once")
    )
    active_days = listens.groupBy("userId").agg(
        F.count_distinct(epoch_day()).alias("days")
    )
    return totals.join(active_days, "userId").select(
        "userId",
        ((F.col("listens") + _PRIOR_COUNT) / (F.col("once") + _PRIOR_COUNT)).alias(
            "listens_per_new_song"
        ),
        (F.col("listens") / F.col("days")).alias("listens_per_day"),
    )


def _browsing_signals(page_views: DataFrame) -> DataFrame:
    hourly = page_views.groupBy("userId", floor_to("ts", HOUR_MS).alias("ts")).agg(
        F.count_if(F.col("page") == "NextSong").alias("songs"),
        F.count_if(~F.col("page").isin("NextSong", "Advert")).alias("clicks"),
        F.greatest(F.count_distinct("zip") - 1, F.lit(0)).alias("extra_places"),
    )
    return hourly.groupBy("userId").agg(
        (F.sum("songs") / (F.sum("clicks") + _PRIOR_COUNT)).alias("songs_per_click"),
        (F.count("*") / F.count_distinct(epoch_day())).alias("hours_per_day"),
        (F.sum("extra_places") / (F.count("*") + _PRIOR_COUNT)).alias(
            "extra_places_per_hour"
        ),
    )


def _login_signals(logins: DataFrame) -> DataFrame:
    attempts = logins.select("userId", "ts", "success").distinct()
    daily_failures = F.count_if(~F.col("success")) / F.count_distinct(epoch_day())
    return attempts.groupBy("userId").agg(daily_failures.alias("failed_logins_per_day"))
