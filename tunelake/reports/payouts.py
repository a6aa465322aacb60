"""Weekly allocation of subscription revenue to artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import event_day, week_start
from tunelake.functions.values import all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.workspace import materialize, tidy


@tidy
def payout_shares(listens: DataFrame) -> DataFrame:
    """Compute each artist's weekly pro rata and user-centric share of paid listens.

    The pro rata model weights every listen equally, so one very active account can skew payouts.
    The user-centric model weights every subscriber equally and splits their fee among only the
    artists they played. Duplicate listen events are counted once.
    """
    paid_listens = listens.filter(
        all_not_null("userId", "ts", "artist") & (F.col("level") == "paid")
    )
    user_artist_counts = materialize(
        paid_listens.select("userId", "ts", "artist", "song")
        .distinct()
        .groupBy(week_start(event_day()), "userId", "artist")
        .count()
    )
    user_totals = user_artist_counts.groupBy("week_start", "userId").agg(
        F.sum("count").alias("own_total")
    )
    artist_totals = materialize(
        lookup_join(user_artist_counts, user_totals, ["week_start", "userId"])
        .groupBy("week_start", "artist")
        .agg(
            F.sum("count").alias("listens"),
            F.count("*").alias("subscribers"),
            F.sum(F.col("count") / F.col("own_total")).alias("fees"),
        )
    )
    weekly_totals = artist_totals.groupBy("week_start").agg(
        F.sum("listens").alias("all_listens"), F.sum("fees").alias("all_fees")
    )
    return lookup_join(artist_totals, weekly_totals, ["week_start"]).select(
        "week_start",
        "artist",
        "listens",
        "subscribers",
        (F.col("listens") / F.col("all_listens")).alias("pro_rata_share"),
        (F.col("fees") / F.col("all_fees")).alias("user_centric_share"),
    )
