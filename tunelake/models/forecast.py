"""Forecast next week's listens per state and hour.

Per-state hourly counts are too sparse to estimate weekly seasonality. The forecast is therefore the
site-wide weekly profile, excluding spikes and outages, times the state's share for that hour of day.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import HOUR_MS, epoch_ms, event_hour
from tunelake.functions.values import all_not_null, safe_divide
from tunelake.operators.joins import lookup_join
from tunelake.workspace import materialize, tidy

WEEK_HOURS = 7 * 24

# An hour above or below the baseline by this factor is treated as an incident, not seasonality.
_INCIDENT_FACTOR = 4
_INCIDENT_MARGIN = 20
# Listens are correlated within sessions, so a count needs this many to weigh as much as the prior.
_PRIOR_LISTENS = 2_000
# Hours on each side of an hour of day in the smoothing window.
_SMOOTHING_HOURS = 3
# Days on each side used to compute the baseline for an hour of day.
_BASELINE_DAYS = 14
# Listen-weighted percentile of daily totals that defines a low-traffic day. Set above the share of
# listens that clock skew could account for.
_LOW_TRAFFIC_RATIO = 0.1


@tidy
def hourly_forecast(
    listens: DataFrame, cutoff: date, memory_weeks: float = 8
) -> DataFrame:
    """Return hourly `forecast` and `actual` listens per known state for the week from `cutoff`.

    Trains on all earlier listens. Weights decay with age, measured from the latest day with
    traffic: 1/4 at `memory_weeks`, 1/9 at twice that, and never zero.
    """
    start_ms = epoch_ms(cutoff)
    hour = F.floor((F.col("ts") - start_ms) / HOUR_MS).alias("hour")
    valid = listens.filter(
        all_not_null("state") & (F.col("ts") < start_ms + WEEK_HOURS * HOUR_MS)
    )
    counts = materialize(valid.groupBy("state", hour).count())
    history = counts.filter("hour < 0")
    site_hours = materialize(_aggregate_site_hours(history, memory_weeks))

    observed, exposure = np.zeros((2, WEEK_HOURS))
    sums = F.sum(F.col("weight") * F.col("site")), F.sum(
        F.when(F.col("in_use"), F.col("weight"))
    )
    for hour_of_week, *totals in (
        site_hours.groupBy(F.pmod("hour", F.lit(WEEK_HOURS))).agg(*sums).collect()
    ):
        observed[hour_of_week], exposure[hour_of_week] = (
            total or 0 for total in totals
        )
    shares = _estimate_state_shares(
        lookup_join(history, site_hours, ["hour"]), observed
    )

    profile = F.posexplode(
        F.lit(_estimate_weekly_profile(observed, exposure).tolist())
    ).alias("hour", "site")
    grid = counts.filter("hour < 0").select("state").distinct().select("state", profile)
    return (
        grid.withColumn("hour_of_day", F.col("hour") % 24)
        .join(shares, ["state", "hour_of_day"], "left")
        .join(counts.filter("hour >= 0"), ["state", "hour"], "left")
        .select(
            "state",
            event_hour(start_ms + F.col("hour").cast("long") * HOUR_MS),
            F.coalesce("count", F.lit(0)).alias("actual"),
            F.coalesce(F.col("site") * F.col("share"), F.lit(0.0)).alias("forecast"),
        )
    )


def _aggregate_site_hours(history: DataFrame, memory_weeks: float) -> DataFrame:
    """Return `site` listens and a decay `weight` per `hour`, excluding one-off spikes and outages.

    `in_use` is false for days with only the few listens that clock skew would produce. Those
    listens still count, but empty hours on such days are not treated as observed zeros.
    """
    hour = F.col("hour")
    day = F.floor(F.col("hour") / 24).alias("day")
    daily_totals = materialize(history.groupBy(day).agg(F.sum("count").alias("total")))
    (low_traffic,) = daily_totals.agg(
        F.percentile("total", _LOW_TRAFFIC_RATIO, F.col("total"))
    ).first()
    daily_totals = daily_totals.filter(
        F.col("total") * _INCIDENT_FACTOR >= F.lit(low_traffic)
    )
    (latest_day,) = daily_totals.agg(F.max("day")).first()
    active_hours = daily_totals.select(
        F.explode(F.sequence(F.col("day") * 24, F.col("day") * 24 + 23)).alias("hour"),
        F.lit(True).alias("in_use"),
    )
    site_hours = history.groupBy("hour").agg(F.sum("count").alias("site"))
    site_hours = site_hours.join(active_hours, "hour", "full").fillna(
        {"site": 0, "in_use": False}
    )

    def is_near(reference: Column) -> Column:
        ratio = (F.col("site") + _INCIDENT_MARGIN) / (reference + _INCIDENT_MARGIN)
        return (ratio < _INCIDENT_FACTOR) & (ratio > 1 / _INCIDENT_FACTOR)

    daily, weekly = (
        Window.partitionBy("in_use", F.pmod(hour, F.lit(period))).orderBy(hour)
        for period in (24, WEEK_HOURS)
    )
    samples = F.sort_array(
        F.collect_list("site").over(daily.rowsBetween(-_BASELINE_DAYS, _BASELINE_DAYS))
    )
    median = samples[(F.size(samples) / 2).cast("int")]
    adjacent_max = F.greatest(
        F.lag("site", 1, 0).over(weekly), F.lead("site", 1, 0).over(weekly)
    )
    is_weekly_peak = (
        (F.col("site") > median) & is_near(adjacent_max) & (adjacent_max > 2 * median)
    )
    age = F.greatest(F.lit(latest_day) - day, F.lit(0)) / (7 * memory_weeks)
    # Round up to a multiple of 2**-20 so sums are order-independent and reruns are deterministic.
    weight = F.ceil(2**20 / (1 + age) ** 2) / 2**20
    is_inlier = ~F.col("in_use") | is_near(median) | is_weekly_peak
    return site_hours.withColumns({"weight": weight, "ordinary": is_inlier}).filter(
        "ordinary"
    )


def _estimate_weekly_profile(observed: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Scale the mean daily profile by smoothed, then hourly, observed-to-expected ratios."""
    listens, hours = (week.reshape(7, 24).sum(axis=0) for week in (observed, exposure))
    baseline = np.tile(listens / np.where(hours > 0, hours, 1), 7)
    expected = baseline * exposure

    def smooth(values: np.ndarray) -> np.ndarray:
        radius = 3 * _SMOOTHING_HOURS
        shifted = (
            np.roll(values, lag) * (1 - abs(lag) / radius)
            for lag in range(-radius, radius + 1)
        )
        return sum(shifted) + _INCIDENT_MARGIN

    scale = smooth(observed) / smooth(expected)
    return (
        baseline
        * scale
        * (observed + _PRIOR_LISTENS)
        / (expected * scale + _PRIOR_LISTENS)
    )


def _estimate_state_shares(history: DataFrame, observed: np.ndarray) -> DataFrame:
    """Estimate each state's traffic share per hour of day, shrunk towards its overall share."""
    site_by_hour = F.lit(observed.reshape(7, 24).sum(axis=0).tolist())
    state_counts = (
        history.groupBy("state", F.pmod("hour", F.lit(24)).alias("seen_at"))
        .agg(F.sum(F.col("weight") * F.col("count")).alias("count"))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    hour_distance = F.abs(
        F.pmod(F.col("seen_at") - F.col("hour_of_day") + 12, F.lit(24)) - 12
    )
    state_window_sum = F.sum(
        F.when(hour_distance <= _SMOOTHING_HOURS, F.col("count")).otherwise(0)
    )
    site_window_sum = sum(
        F.get(site_by_hour, F.pmod(F.col("hour_of_day") + offset, F.lit(24)))
        for offset in range(-_SMOOTHING_HOURS, _SMOOTHING_HOURS + 1)
    )
    overall_share = safe_divide(F.sum("count"), F.lit(float(observed.sum())))
    scale = (state_window_sum + _PRIOR_LISTENS) / (
        overall_share * site_window_sum + _PRIOR_LISTENS
    )
    return state_counts.groupBy("state", "hour_of_day").agg(
        (overall_share * scale).alias("share")
    )
