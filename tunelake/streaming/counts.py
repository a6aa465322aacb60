"""Streaming aggregations: the hourly page-view rollup and the daily song chart."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.time import event_day, event_hour
from tunelake.functions.values import all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.layers import with_state_name
from tunelake.operators.ranking import top_per_group
from tunelake.schemas import INT, LONG, TEXT, schema_of
from tunelake.sources.lake import Lake
from tunelake.sources.table import Table
from tunelake.streaming.batches import for_each_batch

PAGE_DIMENSIONS = ("stateName", "level", "page", "status")


def _make_sum_combiner(measure: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*df.drop(measure).columns).agg(
        F.sum(measure).alias(measure)
    )


def live_page_views(lake: Lake) -> Table:
    """Return the hourly counts table maintained by `count_page_views`, with one row per key."""
    schema = schema_of("event_hour", *PAGE_DIMENSIONS, "count", "date_id")
    return lake.table("live/page_views_hourly", schema)


def count_page_views(
    lake: Lake,
    page_views: DataFrame,
    state_codes: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch into the hourly counts, updating past hours when late events arrive."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        increments = with_state_name(
            batch_df, state_codes or lake.state_codes()
        ).select(event_hour(), *PAGE_DIMENSIONS, F.lit(1).alias("count"), event_day())
        live_page_views(lake).merge(
            increments, _make_sum_combiner("count"), batch, purge=True
        )

    valid_df = page_views.filter(all_not_null("ts")).select(
        "ts", "state", "level", "page", "status"
    )
    return for_each_batch(
        valid_df, lake.checkpoint("page_views_hourly"), process_batch, interval
    )


def live_song_chart(lake: Lake) -> Table:
    """Return the daily song chart table maintained by `chart_songs`."""
    schema = schema_of("date_id", position=INT, artist=TEXT, song=TEXT, listens=LONG)
    return lake.table("live/song_chart", schema)


def chart_songs(
    lake: Lake, listens: DataFrame, top: int = 10, interval: str | None = None
) -> StreamingQuery:
    """Update the top songs chart for every date in each batch.

    Counts are maintained for all songs, so a song enters the chart with its full total. Counts
    never decrease, so only the current chart and the batch's songs need to be ranked.
    """
    keys = ["date_id", "artist", "song"]
    sum_listens = _make_sum_combiner("listens")
    counts_table = lake.folded_table(
        "live/song_counts", schema_of(*keys, listens=LONG), sum_listens
    )

    def rank_songs(song_counts: DataFrame) -> DataFrame:
        latest_counts = song_counts.groupBy(*keys).agg(
            F.max("listens").alias("listens")
        )
        return top_per_group(
            latest_counts, ["date_id"], [F.desc("listens"), "artist", "song"], top
        )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        counts_table.upsert(batch_df, batch)
        days = counts_table.partitions_of(batch_df)
        partial_counts = lookup_join(
            counts_table.versions(days), batch_df.select(*keys).distinct(), keys, "semi"
        )

        def update_chart(chart: DataFrame) -> DataFrame:
            return rank_songs(
                chart.drop("position").unionByName(sum_listens(partial_counts))
            )

        live_song_chart(lake).rewrite(days, update_chart, batch, purge=True)

    valid_df = listens.filter(all_not_null("ts", "artist", "song"))
    increments = valid_df.select(
        event_day(), "artist", "song", F.lit(1).alias("listens")
    )
    return for_each_batch(
        increments,
        lake.checkpoint("song_chart"),
        process_batch,
        interval,
        counts_table.fold,
    )
