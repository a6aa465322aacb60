"""Date and time arithmetic on epoch milliseconds, in UTC unless a time zone is specified."""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.values import any_of, to_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return to_column(value) - F.pmod(to_column(value), F.lit(step))


def to_local_time_ms(ts: Column | str, zone: str) -> Column:
    """Shift epoch milliseconds by the UTC offset of `zone` to represent local wall-clock time."""
    if zone == "UTC":
        return to_column(ts)
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ts), zone))


def epoch_day(ts: Column | str = "ts") -> Column:
    """Return the number of whole days since 1970-01-01."""
    return (floor_to(ts, DAY_MS) / DAY_MS).cast("int")


def event_day(ts: Column | str = "ts", zone: str = "UTC") -> Column:
    """Return the timestamp's date in `zone`, aliased as `date_id`."""
    return F.date_from_unix_date(epoch_day(to_local_time_ms(ts, zone))).alias("date_id")


def arrival_day() -> Column:
    """Return the date on which the collector received a row."""
    return event_day("received_ts").alias("arrival_day")


def event_hour(ts: Column | str = "ts") -> Column:
    """Truncate a timestamp to the hour, aliased as `event_hour`."""
    return F.timestamp_millis(floor_to(ts, HOUR_MS)).alias("event_hour")


def hour_of_day(ts: Column | str = "ts") -> Column:
    """Extract the hour (0-23), aliased as `hour_of_day`."""
    return (
        (F.pmod(to_column(ts), F.lit(DAY_MS)) / HOUR_MS)
        .cast("int")
        .alias("hour_of_day")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week").alias("week_start")


def midnight_ms(day: Column | str) -> Column:
    """Convert a date column to epoch milliseconds at midnight UTC."""
    return F.unix_date(day).cast("long") * DAY_MS


def epoch_ms(day: date) -> int:
    """Convert a Python date to epoch milliseconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def is_valid_time(ts: Column | str = "ts") -> Column:
    """Check whether a timestamp falls within years 0001-9999 in every time zone."""
    return to_column(ts).between(epoch_ms(date.min) + DAY_MS, epoch_ms(date.max))


def is_in_days(day: Column | str, days: Iterable[date]) -> Column:
    """Check whether `day` is in `days`, using one predicate per contiguous date range."""
    date_ranges = groupby(
        enumerate(sorted(set(days))), key=lambda pair: pair[1].toordinal() - pair[0]
    )
    date_ranges = ([d for _, d in group] for _, group in date_ranges)
    return any_of(
        [
            to_column(day).between(group[0].isoformat(), group[-1].isoformat())
            for group in date_ranges
        ]
    )


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(f"the range {start_date} to {end_date} ends before it starts")
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
