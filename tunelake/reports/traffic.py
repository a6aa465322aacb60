"""Site traffic over time: volume, errors, logins, subscriptions and devices.

All window functions run over hourly or daily aggregates, so window size depends on the date
range rather than on event volume.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.text import platform
from tunelake.functions.time import (
    DAY_MS,
    HOUR_MS,
    event_day,
    event_hour,
    floor_to,
    hour_of_day,
    to_local_time_ms,
)
from tunelake.functions.values import all_not_null, safe_divide
from tunelake.operators.joins import lookup_join
from tunelake.operators.layers import with_state_name
from tunelake.workspace import materialize

OVERVIEW_COLUMNS = {
    "auth": "logins",
    "listen": "listens",
    "page_view": "page_views",
    "status_change": "level_changes",
}


def _count_hourly_zero_filled(
    events: DataFrame, group_cols: Sequence[str], count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Count events per `hour` (epoch milliseconds), zero-filling gaps on days that have events."""
    hourly = (
        events.filter(all_not_null("ts"))
        .groupBy(*group_cols, floor_to("ts", HOUR_MS).alias("hour"))
        .agg(
            F.struct(*(expr.alias(name) for name, expr in count_exprs.items())).alias(
                "counts"
            )
        )
    )
    daily = hourly.groupBy(*group_cols, floor_to("hour", DAY_MS).alias("midnight")).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "counts"))).alias("hours")
    )
    all_hours = F.sequence(
        "midnight", F.col("midnight") + (DAY_MS - HOUR_MS), F.lit(HOUR_MS)
    )
    hour_counts = F.try_element_at("hours", "hour")
    return daily.withColumn("hour", F.explode(all_hours)).select(
        *group_cols,
        "hour",
        *(F.coalesce(hour_counts[name], F.lit(0)).alias(name) for name in count_exprs)
    )


def hourly_overview(events: DataFrame) -> DataFrame:
    """Count events of each `kind` per hour, with a rolling 24-hour total of page views."""
    count_exprs = {
        name: F.count_if(F.col("kind") == kind)
        for kind, name in OVERVIEW_COLUMNS.items()
    }
    rolling_24h_window = Window.orderBy("hour").rangeBetween(HOUR_MS - DAY_MS, 0)
    return _count_hourly_zero_filled(events, [], count_exprs).select(
        event_hour("hour"),
        *count_exprs,
        F.sum("page_views").over(rolling_24h_window).alias("page_views_24h")
    )


def detect_hourly_anomalies(
    series: Mapping[str, DataFrame], factor: int = 3, margin: int = 10
) -> DataFrame:
    """Flag spikes and drops in the hourly counts of each named event series.

    The baseline is the median count for the same hour of day over the previous seven days.
    A spike is `count > factor * baseline + margin`; a drop is `baseline > factor * count + margin`.
    """
    tagged_dfs = (
        df.select(F.lit(name).alias("series"), "ts") for name, df in series.items()
    )
    hourly = _count_hourly_zero_filled(
        reduce(DataFrame.union, tagged_dfs), ["series"], {"events": F.count("*")}
    )
    same_hour_window = Window.partitionBy("series", hour_of_day("hour")).orderBy("hour")
    median = F.percentile("events", 0.5).over(
        same_hour_window.rangeBetween(-7 * DAY_MS, -DAY_MS)
    )
    event_count = F.col("events")
    baseline = F.col("baseline")
    anomaly_label = (
        F.when(event_count > factor * baseline + margin, "spike")
        .when(baseline > factor * event_count + margin, "drop")
        .otherwise("normal")
    )
    with_baseline = hourly.select(
        "series", event_hour("hour"), "events", median.alias("baseline")
    )
    return with_baseline.withColumn("verdict", anomaly_label)


def count_by_local_hour(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count events by `kind`, local day and hour, and how many have a different UTC date."""
    localized = events.filter(all_not_null("ts")).select(
        "kind", "ts", to_local_time_ms("ts", zone).alias("wall")
    )
    local_day = event_day("wall").alias("local_day")
    return localized.groupBy(
        "kind", local_day, hour_of_day("wall").alias("local_hour")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(event_day("wall") != event_day()).alias("other_utc_day"),
    )


def login_failures(logins: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute login attempts and failure rate per day and state, plus the overall daily rate."""
    day_window = Window.partitionBy("date_id")
    attempts_with_outcome = F.col("successes") + F.col("failures")
    day_failure_rate = safe_divide(
        F.sum("failures").over(day_window),
        F.sum(attempts_with_outcome).over(day_window),
    )
    return (
        with_state_name(logins.filter(all_not_null("ts")), state_codes)
        .groupBy(event_day(), "stateName")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("success").alias("successes"),
            F.count_if(~F.col("success")).alias("failures"),
        )
        .withColumn("failure_rate", safe_divide("failures", attempts_with_outcome))
        .withColumn("day_failure_rate", day_failure_rate)
    )


def page_errors(page_views: DataFrame) -> DataFrame:
    """Compute requests, HTTP errors and the most common error status per hour, page and method."""
    status, views = F.col("status"), F.col("count")

    def sum_views_if(condition: Column) -> Column:
        return F.sum(F.when(condition, views).otherwise(0))

    is_error = status.between(400, 599)
    error_rank = F.when(is_error, views * 1000 - status)
    return (
        page_views.filter(all_not_null("ts"))
        .groupBy(event_hour(), "page", "method", "status")
        .count()
        .groupBy("event_hour", "page", "method")
        .agg(
            F.sum(views).alias("views"),
            sum_views_if(status.between(400, 499)).alias("client_errors"),
            sum_views_if(status.between(500, 599)).alias("server_errors"),
            safe_divide(sum_views_if(is_error), sum_views_if(status.isNotNull())).alias(
                "error_rate"
            ),
            F.max_by(status, error_rank).alias("top_error_status"),
        )
    )


def level_changes(changes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Count upgrades and downgrades per day and state, with each state's running net gain."""
    upgrades = F.count_if(F.col("level") == "paid")
    downgrades = F.count_if(F.col("level") == "free")
    cumulative_window = Window.partitionBy("stateName").orderBy("date_id")
    return (
        with_state_name(changes.filter(all_not_null("ts")), state_codes)
        .groupBy(event_day(), "stateName")
        .agg(
            upgrades.alias("upgrades"),
            downgrades.alias("downgrades"),
            (F.count("*") - upgrades - downgrades).alias("other_changes"),
            (upgrades - downgrades).alias("net"),
        )
        .withColumn("running_net", F.sum("net").over(cumulative_window))
    )


def traffic_by_platform(page_views: DataFrame) -> DataFrame:
    """Compute daily views, distinct users and traffic share per device platform."""
    # Pre-aggregate so each user agent is parsed once per user and day, not once per request.
    user_agent_counts = (
        page_views.filter(all_not_null("ts"))
        .groupBy(event_day(), "userAgent", "userId")
        .count()
    )
    platform_counts = materialize(
        user_agent_counts.groupBy("date_id", platform("userAgent")).agg(
            F.sum("count").alias("views"), F.count_distinct("userId").alias("users")
        )
    )
    daily_totals = platform_counts.groupBy("date_id").agg(F.sum("views").alias("total"))
    with_totals = lookup_join(platform_counts, daily_totals, ["date_id"])
    return with_totals.select(
        *platform_counts.columns, (F.col("views") / F.col("total")).alias("share")
    )
