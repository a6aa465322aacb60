"""Test that streaming queries recover from mid-batch failures without data loss or duplicates.

All events and malformed lines in these tests are synthetic.
"""

import os
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    create_df,
    write_bronze_file,
    simulate_uncommitted_write,
    run_sql,
    stopped_at,
    collect_tuples,
)
from tunelake.cli import main
from tunelake.plans.erasure import erase_cancelled
from tunelake.sources.snapshot import TABLES
from tunelake.sources.table import Table
from tunelake.streaming import accounts, counts, ingest, visits
from tunelake.streaming.batches import await_all
from tunelake.streaming.nearby import BatchBounds
from tunelake.streaming.queries import drain_log_backlog

MIDNIGHT, MINUTE = at("2023-10-17"), 60_000


class FakeEventStream:
    """A streaming source backed by a Parquet directory of synthetic events."""

    def __init__(self, lake, table: str):
        self._spark = lake.spark
        self._table = table
        self._folder = Path(lake.root, "feed", table)
        self._folder.mkdir(parents=True)
        self.stream = lake.spark.readStream.schema(TABLES[table]).parquet(
            str(self._folder)
        )

    def send(self, *events: dict) -> None:
        df = create_df(self._spark, self._table, events)
        df.coalesce(1).write.parquet(str(self._folder), "append")


def run_and_replay_last_batch(lake, start_query) -> None:
    """Run the query to completion, then delete its last commit and restart to replay that batch."""
    start_query().awaitTermination()
    (commits_dir,) = Path(lake.root, "checkpoints").glob("*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    start_query().awaitTermination()


def test_collect_logs_ingests_each_file_exactly_once(lake, tmp_path):
    def write_log_file(path: str, text: str, day: str) -> None:
        file = tmp_path / "logs" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
        os.utime(file, (at(day) / 1000,) * 2)

    def run_collector() -> None:
        await_all(ingest.collect_logs(lake, f"{tmp_path}/logs/*/{{kind}}_events.*"))

    write_log_file(
        "web-1/listen_events.1", '{"ts":0}\n \t\n{"ts":0}\nbroken\rline\n', "2023-10-16"
    )
    write_log_file("web-1/heartbeat_events.1", "alive\n", "2023-10-16")
    with stopped_at(Table, "_close"):
        run_collector()
    run_collector()
    write_log_file("web-2/listen_events.1", "shipped a month late\n", "2023-09-01")
    run_collector()
    assert collect_multiset(lake.bronze_lines()) == {
        ("listen", date(2023, 10, 16), '{"ts":0}'): 2,
        ("listen", date(2023, 10, 16), "broken\rline"): 1,
        ("listen", date(2023, 9, 1), "shipped a month late"): 1,
    }


def test_missing_arrival_timestamp_falls_back_to_file_mtime(lake, tmp_path):
    log_file = tmp_path / "auth.1"
    log_file.write_text("0\tstamped\tline\nbare line\n")
    os.utime(log_file, (MIDNIGHT / 1000,) * 2)
    await_all(ingest.collect_logs(lake, f"{tmp_path}/{{kind}}.*", stamped=True))
    assert sorted(collect_tuples(lake.bronze_lines())) == [
        ("auth", date(1970, 1, 1), "stamped\tline"),
        ("auth", date(2023, 10, 17), "bare line"),
    ]


def test_failure_between_silver_and_gold_creates_no_duplicates(lake, catalog):
    write_bronze_file(
        lake,
        "listen",
        "2023-10-17",
        {"ts": MIDNIGHT, "artist": "A", "song": "One"},
        {"ts": 1},
    )
    with stopped_at(ingest, "to_gold"):
        ingest.start_listen_pipeline(lake, catalog).awaitTermination()
    ingest.start_listen_pipeline(lake, catalog).awaitTermination()
    assert collect_multiset(lake.silver("listen").read().select("arrival_day")) == {
        (date(2023, 10, 17),): 2
    }
    assert lake.gold().read().count() == 1


def test_lines_retained_after_erasure_are_not_reprocessed(lake, catalog):
    listens = [
        {"ts": MIDNIGHT, "artist": "A", "song": "One", "userId": user_id}
        for user_id in (1, 2)
    ]
    write_bronze_file(lake, "listen", "2023-10-17", *listens)
    write_bronze_file(
        lake, "page_view", "2023-10-17", {"userId": 1, "page": "Cancel Account"}
    )
    ingest.start_listen_pipeline(lake, catalog).awaitTermination()
    erase_cancelled(lake)
    ingest.start_listen_pipeline(lake, catalog).awaitTermination()
    assert (lake.bronze_lines().count(), lake.gold().read().count()) == (1, 2)


def test_listen_pipeline_starts_with_empty_bronze_table(spark, lake, catalog):
    query = ingest.start_listen_pipeline(lake, catalog, interval="100 milliseconds")
    try:
        line = '{"ts": 1, "artist": "A", "song": "One"}'
        bronze = lake.bronze("listen")
        bronze.append_once(
            create_df(spark, bronze.schema, [(line, date(2023, 10, 17))]), "first"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.gold().read().count() == 1


def test_live_view_updates_from_bronze(lake):
    for day, level in (("2023-10-17", "paid"), ("2023-10-18", "free")):
        write_bronze_file(
            lake,
            "status_change",
            day,
            {"userId": 1, "ts": at(day), "level": level},
            "{cut of",
        )
        main(["live", "levels", "--root", lake.root])
        assert collect_tuples(accounts.live_levels(lake).read().select("level")) == [
            (level,)
        ]
    assert collect_multiset(lake.bronze_events("status").select("userId")) == {
        (1,): 2,
        (None,): 2,
    }


def test_deduplicates_listens_across_restarts(lake):
    source = FakeEventStream(lake, "listen_events")
    for batch in (
        [{"ts": 1}, {"ts": 1}, {}],
        [{"ts": 1, "city": "Oak"}, {}, {"ts": 2}],
    ):
        source.send(*batch)
        run_and_replay_last_batch(
            lake, lambda: ingest.keep_unique_listens(lake, source.stream)
        )
    assert collect_multiset(ingest.unique_listens(lake).read().select("ts")) == {
        (1,): 1,
        (2,): 1,
        (None,): 1,
    }


def test_replayed_batch_is_counted_once(lake):
    source = FakeEventStream(lake, "page_view_events")
    for _ in range(2):
        source.send({"ts": MIDNIGHT, "state": "DC"})
        run_and_replay_last_batch(
            lake, lambda: counts.count_page_views(lake, source.stream)
        )
    result_df = counts.live_page_views(lake).read()
    assert collect_tuples(result_df.select("stateName", "count")) == [
        ("Washington DC", 2)
    ]


def test_song_chart_includes_listens_from_earlier_batches(lake):
    source = FakeEventStream(lake, "listen_events")
    for songs, top_song in (("AAB", ("A", 2)), ("BB", ("B", 3))):
        source.send(*({"ts": MIDNIGHT, "artist": "X", "song": song} for song in songs))
        run_and_replay_last_batch(
            lake, lambda: counts.chart_songs(lake, source.stream, top=1)
        )
        assert collect_tuples(
            counts.live_song_chart(lake).read().select("song", "listens")
        ) == [top_song]


def test_late_page_view_merges_two_visits_across_days(lake):
    source = FakeEventStream(lake, "page_view_events")
    two_day_offsets = range(-30 - 48 * 60, -29, 30)
    for minutes in ([*two_day_offsets, 30, 61], [0]):
        source.send(
            *({"userId": 1, "ts": MIDNIGHT + minute * MINUTE} for minute in minutes)
        )
        run_and_replay_last_batch(
            lake, lambda: visits.track_visits(lake, source.stream)
        )
    assert sorted(
        collect_tuples(visits.live_visits(lake).read().select("end_ts", "views"))
    ) == [
        (MIDNIGHT + 30 * MINUTE, len(two_day_offsets) + 2),
        (MIDNIGHT + 61 * MINUTE, 1),
    ]


def test_out_of_order_change_updates_only_first_paid_timestamp(lake):
    source = FakeEventStream(lake, "status_change_events")
    for ts, level in ((20, "free"), (10, "paid")):
        source.send({"userId": 1, "ts": ts, "level": level})
        run_and_replay_last_batch(
            lake, lambda: accounts.track_levels(lake, source.stream)
        )
    assert collect_tuples(accounts.live_levels(lake).read().drop("bucket")) == [
        (1, "free", 20, 10)
    ]


def test_late_failed_login_triggers_alert_for_previous_day(lake):
    source = FakeEventStream(lake, "auth_events")
    for minutes in ([-4, -3, -2, -1, -1], [4]):
        source.send(
            *(
                {"userId": 1, "ts": MIDNIGHT + m * MINUTE, "success": False}
                for m in minutes
            )
        )
        run_and_replay_last_batch(
            lake, lambda: accounts.watch_failed_logins(lake, source.stream)
        )
    alerts = (
        accounts.live_login_alerts(lake).read().select("date_id", "failures", "last_ts")
    )
    assert collect_tuples(alerts) == [(date(2023, 10, 16), 5, MIDNIGHT + 4 * MINUTE)]


def test_login_matches_listen_regardless_of_arrival_order(lake):
    logins = FakeEventStream(lake, "auth_events")
    listens = FakeEventStream(lake, "listen_events")
    streams = (logins.stream, listens.stream)
    max_wait_ms = 30 * MINUTE
    for login_session, listen_session, waits in (
        (1, 2, {1: None}),
        (2, 1, {1: max_wait_ms, 2: max_wait_ms}),
    ):
        logins.send(
            {"sessionId": login_session, "ts": MIDNIGHT - 10 * MINUTE, "success": True}
        )
        listens.send({"sessionId": listen_session, "ts": MIDNIGHT + 20 * MINUTE})
        run_and_replay_last_batch(
            lake, lambda: accounts.match_logins_to_listens(lake, *streams)
        )
        result_df = (
            accounts.live_login_waits(lake).read().select("sessionId", "wait_ms")
        )
        assert sorted(collect_tuples(result_df)) == sorted(waits.items())


def test_uncommitted_files_are_never_published(spark, lake):
    source = FakeEventStream(lake, "listen_events")
    table = ingest.unique_listens(lake)
    source.send({"ts": 1})
    simulate_uncommitted_write(
        table, create_df(spark, table.schema, [{"ts": 1, "date_id": date(1970, 1, 1)}])
    )
    ingest.keep_unique_listens(lake, source.stream).awaitTermination()
    assert table.read().count() == 1


def test_byte_order_mark_is_preserved_on_every_line(lake, tmp_path):
    (tmp_path / "auth.1").write_text('0\t\ufeff{"ts":1}\n' * 2, "utf-8")
    await_all(ingest.collect_logs(lake, f"{tmp_path}/{{kind}}.*", stamped=True))
    assert collect_multiset(lake.bronze_lines().select("line")) == {
        ('\ufeff{"ts":1}',): 2
    }
    assert collect_multiset(lake.bronze_events("auth").select("ts")) == {(None,): 2}


@pytest.mark.parametrize(
    ("job", "log", "table"),
    [
        (accounts.track_levels, "status_change_events", "levels"),
        (visits.track_visits, "page_view_events", "visits"),
        (ingest.keep_unique_listens, "listen_events", "unique_listens"),
        (counts.chart_songs, "listen_events", "song_counts"),
    ],
)
def test_single_row_batch_adds_one_file_and_preserves_existing_files(
    lake, job, log, table
):
    def make_event(index: int) -> dict:
        fields = {"artist": "A", "song": str(index % 50), "level": "paid"}
        return {"userId": index % 40, "ts": MIDNIGHT + index * 20 * MINUTE, **fields}

    source, files = FakeEventStream(lake, log), []
    for batch in (range(1, 400), [0]):
        source.send(*map(make_event, batch))
        job(lake, source.stream).awaitTermination()
        files.append(list_data_files(f"{lake.root}/live/{table}"))
    assert files[0] < files[1] and len(files[1] - files[0]) == 1


def test_batch_bounds_filter_by_time_range_and_session(spark):
    schema = "sessionId long, ts long"
    bounds = BatchBounds(
        create_df(spark, schema, [(5, MIDNIGHT), (9, None)]), before_ms=MINUTE
    )
    assert bounds.days() == {date(2023, 10, 16), date(2023, 10, 17), None}
    inside = [(5, MIDNIGHT - MINUTE), (5, MIDNIGHT), (9, None)]
    outside = [(5, MIDNIGHT + 1), (5, MIDNIGHT - MINUTE - 1), (6, MIDNIGHT), (5, None)]
    assert set(
        collect_tuples(
            create_df(spark, schema, inside + outside).filter(bounds.covers())
        )
    ) == set(inside)


@pytest.mark.parametrize("snapshot", ["ordinary", "odd"])
def test_backlog_is_fully_ingested_within_batch_size_limit(spark, snapshots, snapshot):
    backlog_sql = """
        SELECT kind, epoch_ms(received_ts)::DATE, count(*), sum(strlen(line) + 1)::BIGINT
        FROM log_lines
        WHERE kind IN ('auth', 'listen', 'page_view', 'status_change')
          AND trim(line, ' ' || chr(9)) <> ''
        GROUP BY ALL"""
    expected = collect_tuples(run_sql(snapshots[snapshot], backlog_sql))
    report = collect_tuples(drain_log_backlog(spark, snapshots[snapshot]))
    assert sorted(row[:4] for row in report) == sorted(expected)
    byte_limit = -(-sum(size for *_, size in expected) // 4)
    assert all(
        num_batches >= 1 and 0 < max_bytes <= byte_limit
        for *_, num_batches, max_bytes in report
    )


def test_long_running_stream_compacts_row_versions(lake, monkeypatch):
    monkeypatch.setattr("tunelake.streaming.batches._BATCHES_PER_UPKEEP", 9)
    for index in range(9):
        view = {"userId": 1, "ts": MIDNIGHT + index * MINUTE}
        write_bronze_file(lake, "page_view", "2023-10-17", view, name=f"part-{index}")
    views = ingest.stream_bronze_events(lake, "page_view", batch_bytes=1)
    visits.track_visits(lake, views).awaitTermination()
    assert collect_tuples(visits.live_visits(lake).versions().select("views")) == [(9,)]
