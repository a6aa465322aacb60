"""Impossible travel detection for user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.geo import great_circle_km
from tunelake.functions.time import HOUR_MS, event_day
from tunelake.operators.sequences import with_next_row


def detect_impossible_travel(
    events: DataFrame, min_km: float = 500, max_kmh: float = 900
) -> DataFrame:
    """Summarize impossible travel per user and day.

    Consecutive requests are flagged when they are more than `min_km` apart and imply a speed
    above `max_kmh`.
    """
    location_cols = ["ts", "lon", "lat"]
    locations = events.select("userId", *location_cols).dropna()
    segments = with_next_row(locations, ["userId"], location_cols).select(
        "userId",
        F.col("next.ts").alias("arrived"),
        great_circle_km("lon", "lat", "next.lon", "next.lat").alias("km"),
        ((F.col("next.ts") - F.col("ts")) / HOUR_MS).alias("hours"),
    )
    anomalies = segments.filter(
        (F.col("km") > min_km) & (F.col("km") > F.col("hours") * max_kmh)
    )
    return anomalies.groupBy("userId", event_day("arrived")).agg(
        F.count("*").alias("jumps"),
        F.max("km").alias("max_km"),
        F.min("arrived").alias("first_jump_ts"),
    )
