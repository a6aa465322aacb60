"""Partition pruning and range filters for reading only the stored rows relevant to a batch."""

from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tunelake.functions.time import DAY_MS, HOUR_MS, floor_to
from tunelake.functions.values import any_of
from tunelake.sources.table import Partition

# Above this limit, evaluating the ranges costs more than it saves, so adjacent ones are merged.
_MAX_RANGES = 64


class BatchBounds:
    """The event dates, timestamp ranges and sessionId ranges that bound a batch.

    On a table sorted by time, filtering on these ranges lets Parquet skip whole files and pages.
    The sessionId ranges provide data skipping for rows whose timestamp is null or comes from a
    reset clock.
    """

    def __init__(self, rows: DataFrame, before_ms: int = 0, after_ms: int = 0):
        bounds_df = rows.groupBy(floor_to("ts", HOUR_MS)).agg(
            (F.min("ts") - before_ms).alias("first"),
            (F.max("ts") + after_ms).alias("last"),
            F.min("sessionId").alias("low"),
            F.max("sessionId").alias("high"),
        )
        hourly_bounds = bounds_df.collect()
        self._timed = sorted(row for row in hourly_bounds if row.first is not None)
        self._untimed = [row for row in hourly_bounds if row.first is None]

    def days(self) -> set[Partition]:
        """Return the event date partitions that overlap the ranges."""
        day_ranges = (
            range(row.first // DAY_MS, row.last // DAY_MS + 1) for row in self._timed
        )
        days = {
            date(1970, 1, 1) + timedelta(epoch_day)
            for day_range in day_ranges
            for epoch_day in day_range
        }
        return days | {None} if self._untimed else days

    def covers(self, ts_col: str = "ts") -> Column:
        """Build a predicate for rows near a batch row in the same session; it may match others too."""
        chunk_size = max(ceil(len(self._timed) / _MAX_RANGES), 1)
        chunks = (
            self._timed[i : i + chunk_size]
            for i in range(0, len(self._timed), chunk_size)
        )
        predicates = [
            f"{ts_col} BETWEEN {chunk[0].first} AND {chunk[-1].last} AND {_build_session_predicate(chunk)}"
            for chunk in chunks
        ]
        if self._untimed:
            predicates.append(
                f"{ts_col} IS NULL AND {_build_session_predicate(self._untimed)}"
            )
        return any_of([F.expr(predicate) for predicate in predicates])


def _build_session_predicate(hourly_bounds: list[Row]) -> str:
    bounds = [
        bound
        for row in hourly_bounds
        for bound in (row.low, row.high)
        if bound is not None
    ] or [0]
    return f"(sessionId IS NULL OR sessionId >= {min(bounds)} AND sessionId <= {max(bounds)})"
