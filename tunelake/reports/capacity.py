"""Playback concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.time import MINUTE_MS, SECOND_MS, event_day, floor_to
from tunelake.functions.values import all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.sequences import with_running_aggregate
from tunelake.workspace import materialize, tidy

# Duration cap that extends past every valid date but keeps the end timestamp from overflowing.
_FOREVER_SECONDS = 10**12


@tidy
def concurrency_peaks(listens: DataFrame) -> DataFrame:
    """Return each day's playback starts, peak concurrency and the time the peak was first reached.

    Per-minute totals give bounds on the concurrency within each minute. Only the few minutes that
    could contain the daily peak are then evaluated at millisecond resolution.
    """
    valid_listens = listens.filter(all_not_null("ts") & (F.col("duration") > 0))
    seconds = F.ceil(F.least("duration", F.lit(_FOREVER_SECONDS)))
    deduplicated = valid_listens.select("sessionId", "ts", "duration").distinct()
    intervals = materialize(deduplicated.select("ts", seconds.alias("seconds")))
    bounds = F.array("ts", F.col("ts") + F.col("seconds") * SECOND_MS)
    endpoints = intervals.select(F.posexplode(bounds).alias("is_end", "ts"))
    endpoints = endpoints.withColumn("minute", floor_to("ts", MINUTE_MS))

    candidates = materialize(
        _find_peak_candidate_minutes(_aggregate_deltas(endpoints, "minute"))
    )
    deltas = _aggregate_deltas(
        lookup_join(endpoints, candidates, ["minute"]), *candidates.columns, "ts"
    )
    concurrency = F.col("opening") + F.sum("change").over(
        Window.partitionBy("minute").orderBy("ts")
    )
    peak = F.max(F.struct("level", (-F.col("ts")).alias("earliness")))
    return (
        deltas.withColumn("level", concurrency)
        .filter("starts > 0")
        .groupBy(event_day(), F.col("day_starts").alias("starts"))
        .agg(peak["level"].alias("peak"), (-peak["earliness"]).alias("peak_ts"))
    )


def _aggregate_deltas(endpoints: DataFrame, *group_keys: str) -> DataFrame:
    is_end = F.col("is_end")
    return endpoints.groupBy(*group_keys).agg(
        F.sum(1 - is_end).alias("starts"), F.sum(1 - 2 * is_end).alias("change")
    )


def _find_peak_candidate_minutes(minute_deltas: DataFrame) -> DataFrame:
    """Return the minutes that could contain the daily peak.

    A minute's peak is at least its closing concurrency, and at most its opening concurrency plus
    its playback starts.
    """
    day_window = Window.partitionBy(event_day("minute"))
    return (
        with_running_aggregate(
            minute_deltas,
            [],
            ["minute"],
            event_day("minute"),
            F.sum,
            "change",
            "closing",
        )
        .filter("starts > 0")
        .withColumns(
            {
                "opening": F.col("closing") - F.col("change"),
                "day_starts": F.sum("starts").over(day_window),
                "reached": F.max("closing").over(day_window),
            }
        )
        .filter("opening + starts >= reached")
        .select("minute", "opening", "day_starts")
    )
