"""Completeness, lateness and consistency checks for the typed event logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import DAY_MS, MINUTE_MS, arrival_day, event_day, floor_to
from tunelake.functions.values import all_not_null
from tunelake.operators.quantiles import exact_percentiles
from tunelake.operators.sequences import with_next_row

PROFILED_FIELDS = tuple(
    "ts sessionId userId level city state userAgent gender registration".split()
)

# How long after midnight a day's files are closed.
CLOSE_DELAY_MS = 10 * MINUTE_MS


def field_completeness(
    events: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Count rows, nulls, blanks and distinct values for each field, per `kind` and arrival day."""
    as_strings = events.select(
        "kind", arrival_day(), *(events[f].cast("string") for f in fields)
    )
    unpivoted = as_strings.unpivot(
        ["kind", "arrival_day"], list(fields), "field", "value"
    )
    row_count, value = F.col("count"), F.col("value")
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("kind", "arrival_day", "field")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", row_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
        )
    )


def measure_lateness(events: DataFrame) -> DataFrame:
    """Summarize arrival delays and count events past the daily cutoff, per `kind` and event day."""
    group_keys = ["kind", "date_id"]
    delays = events.filter(all_not_null("ts")).withColumns(
        {"date_id": event_day(), "delay": F.col("received_ts") - F.col("ts")}
    )
    cutoff_ts = floor_to("ts", DAY_MS) + DAY_MS + CLOSE_DELAY_MS
    totals = delays.groupBy(*group_keys).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") < 0).alias("ahead"),
        F.count_if(F.col("received_ts") > cutoff_ts).alias("missed_close"),
        F.count_distinct(arrival_day()).alias("arrival_days"),
        F.max("delay").alias("max_delay_ms"),
    )
    percents = {"p50_delay_ms": 50, "p99_delay_ms": 99}
    percentiles = exact_percentiles(
        delays, group_keys, "delay", floor_to("delay", MINUTE_MS), percents
    )
    return totals.join(percentiles, group_keys).select(
        *totals.columns[:-1], *percents, "max_delay_ms"
    )


def find_session_gaps(page_views: DataFrame) -> DataFrame:
    """Return the ranges of item numbers missing between a session's first and last request."""
    items = page_views.select(
        "sessionId", F.col("itemInSession").cast("long").alias("item")
    )
    gap_size = F.col("next.item") - F.col("item") - 1
    gaps = with_next_row(items.dropna(), ["sessionId"], ["item"]).filter(gap_size > 0)
    return gaps.select(
        "sessionId",
        (F.col("item") + 1).cast("int").alias("first_missing"),
        (F.col("next.item") - 1).cast("int").alias("last_missing"),
        gap_size.alias("missing_items"),
    )


def find_mismatched_requests(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return song requests that are missing from either log or differ between the two."""
    request_keys = ["sessionId", "itemInSession"]

    def tag_requests(events: DataFrame, is_listen: bool) -> DataFrame:
        payload = F.struct("ts", "artist", "song")
        listen_flag = F.lit(is_listen)
        valid_events = events.filter(all_not_null(*request_keys))
        return valid_events.select(
            *request_keys, payload.alias("told"), listen_flag.alias("heard")
        )

    requests = tag_requests(listens, True).union(
        tag_requests(page_views.filter(F.col("page") == "NextSong"), False)
    )
    compared = requests.groupBy(*request_keys).agg(
        F.count_if("heard").alias("listen_rows"),
        F.count_if(~F.col("heard")).alias("view_rows"),
        (F.min("told") != F.max("told")).alias("differs"),
    )
    mismatch_type = (
        F.when(F.col("view_rows") == 0, "no_page_view")
        .when(F.col("listen_rows") == 0, "no_listen")
        .when(F.col("differs"), "differs")
    )
    classified = compared.select(
        *request_keys, mismatch_type.alias("problem"), "listen_rows", "view_rows"
    )
    return classified.filter(all_not_null("problem"))
