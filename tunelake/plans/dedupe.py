"""Deduplicate redelivered events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import event_day
from tunelake.sources.lake import Lake
from tunelake.sources.table import Table


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all columns but `received_ts`, adding the first arrival and delivery count."""
    return events.groupBy(*events.drop("received_ts").columns).agg(
        F.min("received_ts").alias("first_received_ts"), F.count("*").alias("copies")
    )


def store_deduplicated(lake: Lake, name: str, events: DataFrame) -> Table:
    """Deduplicate `events` and overwrite their event-day partitions.

    `events` must contain all events for those days. Duplicates share an event day regardless of
    arrival time, so each day can be reprocessed independently.
    """
    deduplicated = deduplicate_events(events).withColumn("date_id", event_day())
    table = lake.table(f"deduplicated/{name}", deduplicated.schema)
    table.replace(deduplicated)
    return table
