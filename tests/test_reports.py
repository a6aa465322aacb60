"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from tests.support import at, create_df, collect_tuples
from tunelake.audience.experiments import compare_experiment_arms
from tunelake.audience.sessions import compute_skip_rates
from tunelake.audience.subscriptions import estimate_paid_survival
from tunelake.functions.time import DAY_MS
from tunelake.models.queries import detect_automated_accounts, organic_song_chart
from tunelake.quality.servers import server_health
from tunelake.reports.payouts import payout_shares
from tunelake.sources.snapshot import Snapshot

MONDAY = at("2023-10-16")


def test_server_health_keeps_reporting_offline_servers(spark):
    events = [
        ("dead", "2023-10-16T22:00", "auth"),
        ("alive", "2023-10-16T23:50", "heartbeat"),
    ]
    events += [
        ("alive", "2023-10-17T00:10", "heartbeat"),
        ("new", "2023-10-19T01:00", "heartbeat"),
    ]
    rows = [
        (n, kind, server, at(time), "not json")
        for n, (server, time, kind) in enumerate(events)
    ]
    report = collect_tuples(server_health(create_df(spark, "log_lines", rows)))
    assert {(server, day.day): tuple(metrics) for server, day, *metrics in report} == {
        ("dead", 16): (1, 1, 119),
        ("dead", 17): (0, 0, 119 + 1440),
        ("dead", 19): (0, 0, 119 + 2880 + 60),
        ("alive", 16): (0, 0, 9),
        ("alive", 17): (0, 0, 1429),
        ("alive", 19): (0, 0, 1429 + 1440 + 60),
        ("new", 19): (0, 0, 0),
    }


def test_heavy_listener_skews_only_pro_rata_payout(spark):
    listens = [
        (1, 0, "A"),
        (1, 1, "A"),
        (1, 2, "A"),
        (1, 2, "A"),
        (2, 0, "A"),
        (2, 1, "B"),
    ]
    rows = [
        {"userId": u, "ts": MONDAY + t, "artist": a, "level": "paid"}
        for u, t, a in listens
    ]
    rows.append({"userId": 3, "ts": MONDAY, "artist": "B", "level": "free"})
    assert sorted(
        collect_tuples(payout_shares(create_df(spark, "listen_events", rows)))
    ) == [
        (date(2023, 10, 16), "A", 4, 2, 0.8, 0.75),
        (date(2023, 10, 16), "B", 1, 1, 0.2, 0.25),
    ]


def test_experiment_arms_are_compared_at_user_level(spark):
    views = [(1, "control", "Home"), (2, "control", "Home"), (3, "trial", "Home")]
    views += [(4, "trial", "Submit Upgrade")] * 5 + [
        (5, "trial", "Home"),
        (5, "control", "Home"),
    ]
    rows = [
        {"userId": user, "ts": MONDAY, "tag": tag, "page": page}
        for user, tag, page in views
    ]
    upgrades_df = compare_experiment_arms(
        create_df(spark, "page_view_events", rows)
    ).where("metric = 'upgraded'")
    assert sorted(collect_tuples(upgrades_df.drop("metric"))) == [
        ("control", 2, 0, None),
        ("trial", 2, 0.5, 1),
    ]


def test_active_subscriptions_are_right_censored(spark):
    level_changes = [
        (1, 0, "paid"),
        (1, 1, "paid"),
        (1, 2, "free"),
        (1, 8, "paid"),
        (2, 0, "paid"),
    ]
    level_changes += [(3, 0, "free"), (3, 0, "paid"), (3, 10, "free")]
    status_events = [
        {"userId": u, "ts": MONDAY + day * DAY_MS, "level": level}
        for u, day, level in level_changes
    ]
    cancellations = [{"userId": 2, "ts": MONDAY + 5 * DAY_MS, "page": "Cancel Account"}]
    status_events = create_df(spark, "status_change_events", status_events)
    views_df = create_df(spark, "page_view_events", cancellations)
    assert sorted(
        collect_tuples(
            estimate_paid_survival(status_events, views_df, date(2023, 10, 26))
        )
    ) == [
        (2, 4, 1, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (10, 1, 0, 1, 0.375),
    ]


def test_listens_with_tied_timestamps_share_next_start_time(spark):
    tied_df = spark.range(5_000).selectExpr(
        "1L sessionId", "0L ts", "'A' artist", "string(id) song"
    )
    listens_df = tied_df.union(
        create_df(spark, tied_df.schema, [(1, 1_000, "A", "Next")])
    )
    skip_rates_df = compute_skip_rates(listens_df.selectExpr("*", "60D AS duration"))
    assert collect_tuples(skip_rates_df.groupBy("judged", "skips").count()) == [
        (1, 1, 5_000)
    ]


def test_organic_chart_excludes_automated_accounts(spark, snapshots):
    data_dir = snapshots["ordinary"]
    accounts = detect_automated_accounts(spark, data_dir).toPandas()
    listens = (
        Snapshot(spark, data_dir)
        .listens()
        .toPandas()
        .dropna(subset=["ts", "artist", "song"])
    )
    organic_listens = listens[
        ~listens.userId.isin(accounts[accounts.is_automated].userId)
    ]
    week_listens = organic_listens[
        organic_listens.ts.between(MONDAY, MONDAY + 7 * DAY_MS - 1)
    ]
    expected_counts = week_listens.groupby(["artist", "song"]).size()
    chart = (
        organic_song_chart(spark, data_dir)
        .where("week_start = '2023-10-16'")
        .toPandas()
    )
    assert len(organic_listens) < len(listens)
    assert (
        chart.sort_values("position").listens.tolist()
        == expected_counts.nlargest(100).tolist()
    )
    assert all(
        expected_counts[row.artist, row.song] == row.listens
        for row in chart.itertuples()
    )
