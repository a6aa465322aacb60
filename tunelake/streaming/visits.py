"""Streaming sessionization of each user's page views into visits, split by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.time import MINUTE_MS, event_day, floor_to
from tunelake.functions.values import all_not_null
from tunelake.schemas import DATE, LONG, schema_of
from tunelake.sources.folded import MergeOnReadTable
from tunelake.sources.lake import Lake
from tunelake.streaming.batches import for_each_batch

INACTIVITY_GAP_MS = 30 * MINUTE_MS


def live_visits(lake: Lake, pause_ms: int = INACTIVITY_GAP_MS) -> MergeOnReadTable:
    """Return the table of visits by start date. Date-range reads may truncate boundary visits."""

    def merge_partial_visits(visits_df: DataFrame) -> DataFrame:
        return merge_visits(visits_df, pause_ms).withColumn(
            "date_id", event_day("start_ts")
        )

    measures = dict.fromkeys(("start_ts", "end_ts", "views", "song_views"), LONG)
    return lake.folded_table(
        "live/visits",
        schema_of("userId", **measures, date_id=DATE),
        merge_partial_visits,
    )


def _aggregate_visits(visits_df: DataFrame, group_key: Column) -> DataFrame:
    return visits_df.groupBy("userId", group_key.alias("_group")).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("views").alias("views"),
        F.sum("song_views").alias("song_views"),
    )


def merge_visits(visits_df: DataFrame, pause_ms: int = INACTIVITY_GAP_MS) -> DataFrame:
    """Merge each user's page views and visits that are at most `pause_ms` apart.

    Rows that start in the same `pause_ms` time bucket always belong to the same visit, so they
    are pre-aggregated. This leaves a few dozen rows per day to sort, even for the most active user.
    """
    bucketed_df = _aggregate_visits(visits_df, floor_to("start_ts", pause_ms))
    user_window = Window.partitionBy("userId").orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bucketed_df.withColumn(
        "_opens", F.col("start_ts") - prev_max_end_ts > pause_ms
    )
    sessionized_df = flagged_df.withColumn(
        "_visit", F.count_if("_opens").over(user_window)
    )
    return _aggregate_visits(sessionized_df, F.col("_visit")).drop("_group")


def track_visits(
    lake: Lake,
    page_views: DataFrame,
    pause_ms: int = INACTIVITY_GAP_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts visits. A late page view may merge two existing visits.

    Each micro-batch writes its visits without reading existing data. The table merges them on read.
    """
    table = live_visits(lake, pause_ms)
    single_view_visits_df = page_views.filter(all_not_null("userId", "ts")).select(
        "userId",
        F.col("ts").alias("start_ts"),
        F.col("ts").alias("end_ts"),
        F.lit(1).alias("views"),
        F.col("page").eqNullSafe("NextSong").cast("int").alias("song_views"),
    )
    checkpoint = lake.checkpoint("visits")
    return for_each_batch(
        single_view_visits_df, checkpoint, table.upsert, interval, table.fold
    )
