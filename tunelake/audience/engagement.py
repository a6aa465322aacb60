"""User engagement metrics: active users, cohort retention and listening recaps.

Events are pre-aggregated per user by day or week before applying window functions, so highly
active accounts do not skew the window partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import epoch_day, event_day, week_start
from tunelake.functions.values import all_not_null
from tunelake.operators.ranking import top_per_group
from tunelake.workspace import materialize

ACTIVE_USER_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling DAU, WAU and MAU, plus new users, for each day with activity.

    Each active day starts an interval that lasts for the window length or until the user's next
    active day. A user's intervals never overlap, so a running sum of +1 at each start and -1 at
    each end counts each user once.
    """
    user_window = Window.partitionBy("userId").orderBy("day")
    max_window_days = max(ACTIVE_USER_WINDOW_DAYS.values())
    gap_days = F.least(
        F.lead("day").over(user_window) - F.col("day"), F.lit(max_window_days)
    )
    user_days = events.filter(all_not_null("userId", "ts")).select(
        "userId", epoch_day().alias("day")
    )
    intervals = (
        user_days.distinct()
        .withColumns(
            {"pause": gap_days, "first": F.lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "pause")
        .agg(F.count("*").alias("users"), F.count_if("first").alias("new_users"))
    )

    offset, users = F.col("after"), F.col("users")
    daily_deltas = (
        intervals.withColumn("after", F.explode(F.sequence(F.lit(0), "pause")))
        .groupBy(F.date_from_unix_date(F.col("day") + offset).alias("date_id"))
        .agg(
            F.sum(F.when(offset == 0, F.col("new_users"))).alias("new_users"),
            *(
                F.sum(
                    F.when(offset == 0, users).when(
                        offset == F.least("pause", F.lit(window_days)), -users
                    )
                ).alias(name)
                for name, window_days in ACTIVE_USER_WINDOW_DAYS.items()
            ),
        )
    )
    totals = (
        F.sum(name).over(Window.orderBy("date_id")).alias(name)
        for name in ACTIVE_USER_WINDOW_DAYS
    )
    return daily_deltas.select("date_id", *totals, "new_users").filter(
        "daily_users > 0"
    )


def retention(listens: DataFrame) -> DataFrame:
    """Compute weekly listening retention for each registration-week cohort."""
    user_window = Window.partitionBy("userId")
    user_weeks = (
        listens.filter(all_not_null("userId", "ts"))
        .groupBy("userId", week_start(event_day()))
        .agg(F.min("registration").alias("registration"))
        .withColumns(
            {
                "registration": F.min("registration").over(user_window),
                "first": F.col("week_start") == F.min("week_start").over(user_window),
            }
        )
        .filter(all_not_null("registration"))
        .withColumn("cohort_week", week_start(event_day("registration")))
    )
    week_number = (
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("week_number")
    )
    cohort_users = F.sum("newcomers").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_number)
        .agg(F.count("*").alias("active_users"), F.count_if("first").alias("newcomers"))
        .select(
            "cohort_week",
            "week_number",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .filter("week_number >= 0")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def build_listening_recaps(listens: DataFrame, num_top_artists: int = 3) -> DataFrame:
    """Summarize each user's listening totals, artist count, top artists and longest daily streak."""
    valid_listens = listens.filter(all_not_null("userId", "ts"))
    unique_listens = valid_listens.select(
        "userId", "ts", "artist", "song", "duration"
    ).distinct()
    total_seconds = F.sum(F.greatest("duration", F.lit(0.0))).alias("seconds")
    artist_totals = materialize(
        unique_listens.groupBy("userId", "artist").agg(
            F.count("*").alias("listens"), total_seconds
        )
    )
    user_totals = artist_totals.groupBy("userId").agg(
        F.sum("listens").alias("listens"),
        F.sum("seconds").alias("listening_seconds"),
        F.count("artist").alias("artist_count"),
    )
    order_by = [F.isnull("artist"), F.desc("listens"), "artist"]
    ranked_artists = F.sort_array(F.collect_list(F.struct("position", "artist")))
    top_artists = (
        top_per_group(artist_totals, ["userId"], order_by, num_top_artists)
        .groupBy("userId")
        .agg(F.array_compact(ranked_artists["artist"]).alias("top_artists"))
    )
    return user_totals.join(top_artists, "userId").join(
        _compute_streaks(valid_listens), "userId"
    )


def _compute_streaks(events: DataFrame) -> DataFrame:
    user_days = events.select("userId", epoch_day().alias("day")).distinct()
    streak_id = F.col("day") - F.row_number().over(
        Window.partitionBy("userId").orderBy("day")
    )
    streaks = (
        user_days.withColumn("streak", streak_id).groupBy("userId", "streak").count()
    )
    return streaks.groupBy("userId").agg(
        F.sum("count").cast("int").alias("active_days"),
        F.max("count").cast("int").alias("longest_streak"),
    )
