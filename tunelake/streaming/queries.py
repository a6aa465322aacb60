"""Replay a snapshot through each streaming job in arrival order, restarting it for every batch."""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.text import is_blank
from tunelake.kinds import KIND_NAMES, LISTEN, event_kind
from tunelake.replay import Replay, split_by_arrival_day
from tunelake.sources.lake import Lake
from tunelake.sources.snapshot import Snapshot
from tunelake.streaming import accounts, counts, ingest, visits
from tunelake.streaming.batches import await_all

BATCHES = 3


def _run_streaming_job(
    spark: SparkSession, data_dir: str, num_batches: int, job: Callable, **logs: str
) -> Lake:
    """Replay events through `job`. `logs` maps each event kind to its space-separated columns."""
    replay = Replay(spark, data_dir)
    events_by_kind = {
        kind: replay.data.events(event_kind(kind)).select(
            *columns.split(), "received_ts"
        )
        for kind, columns in logs.items()
    }
    streams = [
        replay.stream_of(events, kind) for kind, events in events_by_kind.items()
    ]
    for _ in zip(
        *(
            replay.deliver(events, num_batches, kind)
            for kind, events in events_by_kind.items()
        )
    ):
        job(replay.lake, *streams).awaitTermination()
    return replay.lake


def collect_logs_to_bronze(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Ingest the logs into bronze and return every line with its event kind and arrival date."""
    replay = Replay(spark, data_dir)
    logs = replay.data.log_lines().select(
        F.xxhash64("log_dir").alias("server"),
        F.url_encode("kind").alias("kind"),
        "received_ts",
        F.concat_ws("\t", "received_ts", "line").alias("line"),
    )
    pattern = f"{replay.inbox}/logs/*/server=*/kind={{kind}}"
    for _ in replay.deliver(logs, num_batches, "logs", "text", ["server", "kind"]):
        await_all(ingest.collect_logs(replay.lake, pattern, stamped=True))
    return replay.lake.bronze_lines()


def drain_log_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logs as a backlog, at most a quarter per batch, and return the landing report."""
    replay = Replay(spark, data_dir)
    lines = replay.data.log_lines().filter(
        F.col("kind").isin(*KIND_NAMES) & ~is_blank("line")
    )
    total_bytes = lines.agg(F.sum(F.octet_length("line") + 1)).first()[0] or 1
    batch_bytes = min(ceil(total_bytes / 4), ingest.BATCH_BYTES)
    return ingest.drain_backlog(
        replay.lake, replay.store_backlog(lines, batch_bytes), True, batch_bytes
    )


def stream_listens_to_gold(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Stream listens from bronze to gold and return the gold rows."""
    replay = Replay(spark, data_dir)
    replay.store_state_codes()
    for _, lines in split_by_arrival_day(replay.log_lines(LISTEN), num_batches):
        replay.lake.bronze(LISTEN).append(lines)
        ingest.start_listen_pipeline(replay.lake, replay.catalog).awaitTermination()
    return replay.lake.gold().read()


def stream_dedupe_listens(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Deduplicate the listen stream and return the unique listens."""
    columns = " ".join(ingest.LISTEN_DEDUP_KEYS)
    lake = _run_streaming_job(
        spark, data_dir, num_batches, ingest.keep_unique_listens, listen=columns
    )
    return ingest.unique_listens(lake).read()


def stream_page_view_rollup(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Return the final page-view counts by hour, state, level, page and status."""
    job = partial(
        counts.count_page_views, state_codes=Snapshot(spark, data_dir).state_codes()
    )
    lake = _run_streaming_job(
        spark, data_dir, num_batches, job, page_view="ts state level page status"
    )
    return counts.live_page_views(lake).read().drop("date_id")


def stream_daily_song_chart(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Return each day's final top ten songs by listen count."""
    lake = _run_streaming_job(
        spark, data_dir, num_batches, counts.chart_songs, listen="ts artist song"
    )
    return counts.live_song_chart(lake).read()


def stream_user_visits(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Sessionize each user's page views into visits, using a 30-minute inactivity timeout."""
    lake = _run_streaming_job(
        spark, data_dir, num_batches, visits.track_visits, page_view="userId ts page"
    )
    return visits.live_visits(lake).read().drop("date_id")


def stream_current_level(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Return each user's current subscription level and first paid timestamp."""
    job = accounts.track_levels
    lake = _run_streaming_job(
        spark, data_dir, num_batches, job, status_change="userId ts level"
    )
    return accounts.live_levels(lake).read().drop("bucket")


def stream_failed_login_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Return the ten-minute windows in which an account had five or more failed logins."""
    job = accounts.watch_failed_logins
    lake = _run_streaming_job(
        spark, data_dir, num_batches, job, auth="userId ts success"
    )
    return accounts.live_login_alerts(lake).read().drop("date_id")


def stream_login_to_first_listen(
    spark: SparkSession, data_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Return each successful login with its session's first listen in the next 30 minutes."""
    logs = {"auth": "sessionId ts success", "listen": "sessionId ts"}
    lake = _run_streaming_job(
        spark, data_dir, num_batches, accounts.match_logins_to_listens, **logs
    )
    return accounts.live_login_waits(lake).read().drop("date_id")
