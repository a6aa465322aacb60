"""Live account views: subscription level, failed login alerts and time to first listen."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.time import MINUTE_MS, event_day, floor_to, is_in_days
from tunelake.functions.values import all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.sequences import as_of_join
from tunelake.schemas import BOOLEAN, DATE, LONG, TIMESTAMP, schema_of
from tunelake.sources.folded import MergeOnReadTable
from tunelake.sources.lake import Lake
from tunelake.sources.table import Table
from tunelake.streaming.batches import for_each_batch
from tunelake.streaming.nearby import BatchBounds

# Slide interval of the alert windows. A window spans two intervals, so each failure is in two windows.
ALERT_STEP_MS = 5 * MINUTE_MS
MAX_WAIT_MS = 30 * MINUTE_MS


def live_levels(lake: Lake) -> MergeOnReadTable:
    """Return the table of each user's current subscription level, maintained by `track_levels`."""

    def merge_levels(rows: DataFrame) -> DataFrame:
        aggregated_df = rows.groupBy("userId", "bucket").agg(
            F.max(F.struct("changed_ts", "level")).alias("newest"),
            F.min("first_paid_ts").alias("first_paid_ts"),
        )
        return aggregated_df.select("*", "newest.*")

    schema = schema_of("userId", "level", "bucket", changed_ts=LONG, first_paid_ts=LONG)
    return lake.folded_table("live/levels", schema, merge_levels, partition="bucket")


def track_levels(
    lake: Lake, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each user's latest level and first paid timestamp, handling out-of-order changes."""
    table = live_levels(lake)
    levels = changes.filter(all_not_null("userId", "ts", "level")).select(
        "userId",
        "level",
        table.bucket_of("userId", lake.buckets),
        F.col("ts").alias("changed_ts"),
        F.when(F.col("level") == "paid", F.col("ts")).alias("first_paid_ts"),
    )
    return for_each_batch(
        levels, lake.checkpoint("levels"), table.upsert, interval, table.fold
    )


def _get_lookback_days(table: Table, rows: DataFrame, lookback_ms: int) -> set[date]:
    """Return the event dates covered by `rows` and the `lookback_ms` before each row."""
    days = F.sequence(event_day(F.col("ts") - lookback_ms), event_day())
    return table.partitions_of(rows.select(F.explode(days).alias("date_id")))


def _include_next_days(days: set[date]) -> set[date]:
    return days | {day + timedelta(1) for day in days}


def live_login_alerts(lake: Lake) -> Table:
    """Return the alerts table of `watch_failed_logins`, partitioned by window start date."""
    schema = schema_of(
        "userId",
        window_start=TIMESTAMP,
        failures=LONG,
        first_ts=LONG,
        last_ts=LONG,
        date_id=DATE,
    )
    return lake.table("live/login_alerts", schema)


def detect_failure_bursts(failures: DataFrame, threshold: int) -> DataFrame:
    """Find sliding windows in which a user has at least `threshold` distinct failure timestamps."""
    latest_start = floor_to("ts", ALERT_STEP_MS)
    return (
        failures.select("userId", "ts")
        .distinct()
        .withColumn(
            "start", F.explode(F.array(latest_start - ALERT_STEP_MS, latest_start))
        )
        .groupBy(
            "userId",
            F.timestamp_millis("start").alias("window_start"),
            event_day("start"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(F.col("failures") >= threshold)
    )


def watch_failed_logins(
    lake: Lake, logins: DataFrame, threshold: int = 5, interval: str | None = None
) -> StreamingQuery:
    """Record failed logins and recompute the alerts for the dates affected by each batch."""
    failures_table = lake.table(
        "live/failed_logins", schema_of("userId", "ts", "date_id")
    )

    def process_batch(failures: DataFrame, batch: str) -> None:
        failures_table.append_once(failures, batch)
        days = _get_lookback_days(failures_table, failures, ALERT_STEP_MS)
        alerts = detect_failure_bursts(
            failures_table.read(_include_next_days(days)), threshold
        )
        live_login_alerts(lake).replace(alerts.filter(is_in_days("date_id", days)))

    failed_logins = logins.filter(all_not_null("userId", "ts") & ~F.col("success"))
    failed_logins = failed_logins.select("userId", "ts", event_day())
    return for_each_batch(
        failed_logins, lake.checkpoint("login_alerts"), process_batch, interval
    )


def live_login_waits(lake: Lake) -> MergeOnReadTable:
    """Return the output table of `match_logins_to_listens`, partitioned by login date."""

    def get_shortest_waits(waits: DataFrame) -> DataFrame:
        min_exprs = (F.min(name).alias(name) for name in ("first_listen_ts", "wait_ms"))
        return waits.groupBy("sessionId", "login_ts", "date_id").agg(*min_exprs)

    schema = schema_of(
        "sessionId", login_ts=LONG, first_listen_ts=LONG, wait_ms=LONG, date_id=DATE
    )
    return lake.folded_table(
        "live/login_waits", schema, get_shortest_waits, sort_by=("login_ts",)
    )


def join_first_listen(
    logins: DataFrame, listens: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Join each login to its session's first listen within the next `MAX_WAIT_MS`.

    Both `logins` and `listens` must have `sessionId` and `ts` columns.
    """
    next_listen_ts = F.col("as_of.ts")
    first_listen_ts = F.when(
        next_listen_ts - F.col("ts") <= MAX_WAIT_MS, next_listen_ts
    )
    return as_of_join(
        logins, listens, ["sessionId"], forward=True, keys_from=keys_from
    ).select(
        "sessionId",
        F.col("ts").alias("login_ts"),
        first_listen_ts.alias("first_listen_ts"),
        (first_listen_ts - F.col("ts")).alias("wait_ms"),
        event_day(),
    )


def match_logins_to_listens(
    lake: Lake, logins: DataFrame, listens: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Emit each login immediately and update its wait time whenever an earlier listen arrives.

    Either stream can be arbitrarily late. A batch reads only the stored events within 30 minutes
    after its logins or before its listens.
    """
    schema = schema_of("sessionId", "ts", "date_id", is_login=BOOLEAN)
    events_table = lake.table(
        "live/session_moments", schema, sort_by=["is_login", "ts"]
    )
    waits_table = live_login_waits(lake)

    def read_candidates(events: DataFrame, is_login: bool, **margins: int) -> DataFrame:
        bounds = BatchBounds(events, **margins)
        predicate = bounds.covers() & (F.col("is_login") == is_login)
        candidates = events_table.read(bounds.days()).filter(predicate)
        return lookup_join(
            candidates, events.select("sessionId").distinct(), ["sessionId"], "semi"
        )

    def process_batch(events: DataFrame, batch: str) -> None:
        events_table.recover()
        new_logins = events.filter("is_login")
        new_listens = events.filter("NOT is_login")
        candidate_logins = new_logins.unionByName(
            read_candidates(new_listens, True, before_ms=MAX_WAIT_MS)
        )
        candidate_listens = new_listens.unionByName(
            read_candidates(new_logins, False, after_ms=MAX_WAIT_MS)
        )
        waits_table.upsert(
            join_first_listen(candidate_logins.distinct(), candidate_listens, events),
            batch,
        )
        events_table.append_once(events, batch)

    def to_session_events(events: DataFrame, is_login: bool) -> DataFrame:
        valid_df = events.filter(all_not_null("sessionId", "ts"))
        return valid_df.select(
            "sessionId", "ts", event_day(), F.lit(is_login).alias("is_login")
        )

    session_events = to_session_events(logins.filter("success"), True).unionByName(
        to_session_events(listens, False)
    )
    return for_each_batch(
        session_events,
        lake.checkpoint("login_waits"),
        process_batch,
        interval,
        waits_table.fold,
    )
