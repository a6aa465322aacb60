"""Health checks for log shipping from each server to the collector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import DAY_MS, MINUTE_MS, event_day, floor_to
from tunelake.kinds import KIND_NAMES
from tunelake.operators.joins import lookup_join
from tunelake.quality.lines import with_rejection_reason
from tunelake.workspace import materialize


def server_health(lines: DataFrame) -> DataFrame:
    """Return total and invalid event line counts and the longest gap, per server and arrival day.

    From its first line onward, a server has a row for every day on which any server has lines. A
    gap is a run of whole minutes without a line of any kind, and each day reports its cumulative
    length so far. If a server never resumes, its gap extends to the latest line from any server.

    Lines are pre-aggregated by minute, so even the busiest server has at most one row per minute
    to sort.
    """
    is_event = F.col("kind").isin(*KIND_NAMES)
    minute_counts = materialize(
        with_rejection_reason(lines)
        .groupBy("log_dir", floor_to("received_ts", MINUTE_MS).alias("minute"))
        .agg(
            F.count_if(is_event).alias("event_lines"),
            F.count(F.when(is_event, F.col("reason"))).alias("bad_lines"),
        )
    )
    (latest_minute,) = minute_counts.agg(F.max("minute")).first()
    next_active_minute = F.lead("minute", default=latest_minute).over(
        Window.partitionBy("log_dir").orderBy("minute")
    )
    day_start = floor_to("minute", DAY_MS)
    daily_intervals = minute_counts.withColumn("until", next_active_minute).withColumn(
        "day", F.explode(F.sequence(day_start, "until", F.lit(DAY_MS)))
    )
    gap_minutes = (
        F.least("until", F.col("day") + DAY_MS) - F.col("minute")
    ) / MINUTE_MS - 1
    max_gap = (
        F.greatest(F.max(gap_minutes), F.lit(0))
        .cast("long")
        .alias("longest_silence_minutes")
    )
    counts = (
        F.sum(F.when(F.col("day") == day_start, F.col(name)).otherwise(0)).alias(name)
        for name in ("event_lines", "bad_lines")
    )
    return (
        lookup_join(
            daily_intervals,
            minute_counts.select(day_start.alias("day")).distinct(),
            ["day"],
            "semi",
        )
        .groupBy("log_dir", event_day("day").alias("arrival_day"))
        .agg(*counts, max_gap)
    )
