"""Check that models beat simple baselines on held-out data and are free of data leakage."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import roc_auc, root_mean_square, standardize
from tests.support import at, create_df, run_sql, shuffles, collect_tuples
from tunelake.functions.time import HOUR_MS, MINUTE_MS, epoch_ms
from tunelake.models import queries
from tunelake.models.automation import (
    compute_automation_scores,
    top_songs_excluding_automation,
)
from tunelake.models.clustering import sound_groups
from tunelake.models.embeddings import song_vectors
from tunelake.models.forecast import hourly_forecast
from tunelake.models.hotness import hotness_estimates
from tunelake.models.propensity import churn_scores, predict_upgrades
from tunelake.models.recommend import recommendations
from tunelake.sources.snapshot import Snapshot

CUTOFF_MS = epoch_ms(queries.CUTOFF)
SONG_KEY = ["artist", "song"]


@pytest.fixture(scope="module")
def data(spark, data_root) -> Snapshot:
    return Snapshot(spark, data_root / "sf0.1")


@pytest.fixture(scope="module")
def listens(data) -> pd.DataFrame:
    return pd.read_parquet(data.path("listen_events"))


def before_cutoff(events):
    return events.where(F.col("ts") < CUTOFF_MS)


def test_recommendations_beat_popularity_baseline(spark, data, listens):
    valid_listens = listens.dropna(subset=["userId", "ts", *SONG_KEY])
    train, holdout = (
        set(
            valid_listens.loc[mask, ["userId", *SONG_KEY]].itertuples(
                index=False, name=None
            )
        )
        for mask in (valid_listens.ts < CUTOFF_MS, valid_listens.ts >= CUTOFF_MS)
    )
    top_songs = (
        pd.Series([row[1:] for row in sorted(train)]).value_counts().index[:1500]
    )
    users = {row[0] for row in train}
    baseline_recs = {
        rec
        for user in users
        for rec in [(user, *song) for song in top_songs if (user, *song) not in train][
            :10
        ]
    }

    result = (
        queries.recommend_songs(spark, data.folder).toPandas().sort_values("position")
    )
    recs = set(result[["userId", *SONG_KEY]].itertuples(index=False, name=None))
    assert len(recs) == len(result) == 10 * len(users)
    assert not recs & train
    assert result.groupby("userId").score.is_monotonic_decreasing.all()
    assert len(recs & holdout) > 1.5 * len(baseline_recs & holdout)


def test_recommends_all_unheard_songs_when_fewer_than_ten_remain(spark):
    songs_by_user = {1: range(15), 2: range(12), 3: [14]}
    rows = [
        {"userId": user, "ts": song, "artist": "A", "song": str(song)}
        for user, songs in songs_by_user.items()
        for song in songs
    ]
    recs = recommendations(create_df(spark, "listen_events", rows))
    assert dict(
        collect_tuples(recs.groupBy("userId").agg(F.count_distinct("song")))
    ) == {2: 3, 3: 10}


def test_churn_scores_beat_view_count_baseline_without_temporal_leakage(spark, data):
    users = (
        queries.predict_churn(spark, data.folder)
        .toPandas()
        .set_index("userId")
        .sort_index()
    )
    views = pd.read_parquet(data.path("page_view_events"))
    day_offsets = (views.ts - CUTOFF_MS) // (24 * HOUR_MS)
    recent = views[day_offsets.between(-14, -1)]
    assert users.recent_views.to_dict() == recent.userId.value_counts().to_dict()
    assert (
        users.churned != users.index.isin(views[day_offsets.between(0, 6)].userId)
    ).all()
    assert users.score.between(0, 1).all()
    baseline_auc = roc_auc(users.churned, -users.recent_views)
    assert roc_auc(users.churned, users.score) > baseline_auc + 0.03

    pre_cutoff_scores = churn_scores(before_cutoff(data.page_views()), queries.CUTOFF)
    assert dict(
        collect_tuples(pre_cutoff_scores.select("userId", "score"))
    ) == pytest.approx(users.score.to_dict())


def test_upgrade_scores_beat_view_count_baseline_without_temporal_leakage(spark, data):
    users = queries.predict_upgrade(spark, data.folder).toPandas().set_index("userId")
    views = pd.read_parquet(data.path("page_view_events")).dropna(subset="userId")
    recent = views[views.ts.between(CUTOFF_MS - 14 * 24 * HOUR_MS, CUTOFF_MS - 1)]
    latest = recent[recent.ts == recent.groupby("userId").ts.transform("max")]
    assert set(users.index) == set(latest[latest.level == "free"].userId)
    changes = pd.read_parquet(data.path("status_change_events")).query(
        "level == 'paid'"
    )
    upgrades = changes[changes.ts.between(CUTOFF_MS, CUTOFF_MS + 7 * 24 * HOUR_MS - 1)]
    assert (users.upgraded == users.index.isin(upgrades.userId)).all()
    baseline_auc = roc_auc(users.upgraded, users.recent_views)
    assert roc_auc(users.upgraded, users.score) > baseline_auc

    pre_cutoff_inputs = before_cutoff(data.page_views()), before_cutoff(
        data.level_changes()
    )
    pre_cutoff_scores = predict_upgrades(*pre_cutoff_inputs, queries.CUTOFF)
    assert dict(
        collect_tuples(pre_cutoff_scores.select("userId", "score"))
    ) == pytest.approx(users.score.to_dict())


def test_forecast_beats_three_week_mean_without_temporal_leakage(spark, data, listens):
    counts = listens.groupby(["state", listens.ts // HOUR_MS]).size().to_dict()
    forecasts = sorted(
        collect_tuples(queries.forecast_hourly_listens(spark, data.folder))
    )
    assert len(forecasts) == 168 * listens[listens.ts < CUTOFF_MS].state.nunique()
    errors, baseline_errors = [], []
    for state, timestamp, actual, forecast in forecasts:
        hour = at(str(timestamp)) // HOUR_MS
        current_count, *lagged_counts = (
            counts.get((state, hour - 168 * n), 0) for n in range(4)
        )
        assert actual == current_count and forecast >= 0
        errors.append(forecast - actual)
        baseline_errors.append(np.mean(lagged_counts) - actual)
    assert root_mean_square(errors) < 0.95 * root_mean_square(baseline_errors)

    pre_cutoff_forecasts = sorted(
        collect_tuples(hourly_forecast(before_cutoff(data.listens()), queries.CUTOFF))
    )
    assert [row[3] for row in pre_cutoff_forecasts] == [row[3] for row in forecasts]


def test_forecast_captures_weekly_seasonality_and_ignores_one_off_spike(spark):
    def get_listen_count(hour: int) -> int:
        return 1_000 if hour % 168 == 20 or hour == -110 else 10

    hours = range(-3 * 168, 0)
    rows = [
        ("CA", CUTOFF_MS + hour * HOUR_MS)
        for hour in hours
        for _ in range(get_listen_count(hour))
    ]
    history = create_df(spark, "state string, ts long", rows)
    forecasts = sorted(collect_tuples(hourly_forecast(history, queries.CUTOFF)))
    assert forecasts[20][3] > 500
    assert forecasts[168 - 110][3] == pytest.approx(10, abs=3)


def test_hotness_estimates_beat_linear_baseline_without_target_leakage(spark, data):
    songs = (
        queries.estimate_song_hotness(spark, data.folder)
        .toPandas()
        .set_index("song_id")
    )
    listen_counts_sql = """
        SELECT song_id, count(received_ts)
        FROM (SELECT DISTINCT song_id, artist_name, title FROM songs WHERE song_id IS NOT NULL)
        LEFT JOIN listen_events ON artist = artist_name AND song = title GROUP BY song_id"""
    assert songs.listens.to_dict() == dict(
        collect_tuples(run_sql(data.folder, listen_counts_sql))
    )
    labeled = songs.dropna()
    log_listens = np.log1p(labeled.listens)
    baseline = np.polyval(
        np.polyfit(log_listens, labeled.known_hotness, 1), log_listens
    )
    assert songs.estimate.between(0, 1).all()
    rmse = root_mean_square(labeled.estimate - labeled.known_hotness)
    assert rmse < 0.8 * root_mean_square(baseline - labeled.known_hotness)

    song_id = labeled.index.min()
    inflated_hotness = F.when(F.col("song_id") == song_id, 1000.0).otherwise(
        F.col("song_hotttnesss")
    )
    refit_estimates = hotness_estimates(
        data.songs().withColumn("song_hotttnesss", inflated_hotness), data.listens()
    )
    estimate = refit_estimates.where(F.col("song_id") == song_id).first().estimate
    assert estimate == pytest.approx(labeled.estimate[song_id])


def assert_tight_clusters(
    points: pd.DataFrame, labels: pd.Series, num_clusters: int
) -> np.ndarray:
    centroids = points.groupby(labels).mean()
    assert list(centroids.index) == list(range(num_clusters))
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels[points.index]]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.square(assigned_distances).sum() <= 0.4 * np.square(points.values).sum()
    return assigned_distances


def test_audio_clusters_are_tight(spark, data):
    songs = pd.read_parquet(data.path("songs"))[
        ["song_id", "tempo", "loudness", "key_confidence"]
    ]
    points = standardize(songs.dropna().groupby("song_id").mean())
    result = (
        queries.cluster_songs_by_audio(spark, data.folder)
        .toPandas()
        .set_index("song_id")
    )
    distances = assert_tight_clusters(points, result.cluster_id, 8)
    assert result.distance.sort_index().values == pytest.approx(distances)


@pytest.mark.parametrize("sounds", [1, 3])
def test_one_cluster_per_distinct_point_when_fewer_points_than_clusters(spark, sounds):
    rows = [
        {
            "song_id": str(n),
            "tempo": n % sounds,
            "loudness": -0.1,
            "key_confidence": 0.1,
        }
        for n in range(9)
    ]
    result = sound_groups(create_df(spark, "songs", rows)).toPandas()
    assert (result.cluster_id.nunique(), result.distance.max()) == (
        sounds,
        pytest.approx(0),
    )


def test_listener_segments_are_tight(spark, data, listens):
    users = queries.segment_listeners(spark, data.folder).toPandas()
    users = users.set_index("userId").sort_index()
    valid_listens = listens.dropna(subset=["userId", "ts"])
    activity = valid_listens.assign(
        day=valid_listens.ts // (24 * HOUR_MS), paid=valid_listens.level == "paid"
    )
    activity = activity.groupby("userId")
    artist_diversity = activity.artist.nunique() / activity.size()
    expected = [
        activity.size(),
        activity.day.nunique(),
        artist_diversity,
        activity.paid.mean(),
    ]
    features = users.drop(columns="segment")
    assert features.values == pytest.approx(np.transpose(expected))
    points = standardize(features.assign(listens=np.log(users.listens)))
    assert_tight_clusters(points, users.segment, 6)


def test_song_embeddings_rank_held_out_next_songs_above_random_songs(data, listens):
    songs = song_vectors(before_cutoff(data.listens())).toPandas()
    norms = np.linalg.norm(np.stack(songs.vector), axis=1)
    assert norms == pytest.approx((songs.contexts > 0).astype(float).values, abs=1e-5)

    holdout = (
        listens[listens.ts >= CUTOFF_MS]
        .merge(songs, on=SONG_KEY)
        .sort_values(["sessionId", "ts"])
    )
    is_transition = (
        (holdout.sessionId.diff() == 0) & (holdout.song != holdout.song.shift())
    ).values[1:]
    vectors = np.stack(holdout.vector)
    anchors = vectors[:-1][is_transition]
    positives = vectors[1:][is_transition]
    negatives = np.random.default_rng(0).permutation(positives)
    assert (
        np.mean((anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1))
        > 0.65
    )


def test_flags_looping_account_but_not_brute_force_victim(spark, data):
    # Synthetic accounts: one loops five songs for days, the other has only failed logins.
    loop_events = [
        {
            "userId": -1,
            "ts": CUTOFF_MS + 4 * MINUTE_MS * n,
            "page": "NextSong",
            "song": str(n % 5),
        }
        for n in range(900)
    ]
    failed_logins = [
        {"userId": -2, "ts": CUTOFF_MS + n, "success": False} for n in range(200)
    ]
    accounts = compute_automation_scores(
        data.listens().union(create_df(spark, "listen_events", loop_events)),
        data.page_views().union(create_df(spark, "page_view_events", loop_events)),
        data.logins().union(create_df(spark, "auth_events", failed_logins)),
    )
    accounts = accounts.toPandas().set_index("userId")
    assert accounts.is_automated[-1] and not accounts.is_automated[-2]
    assert accounts.main_signal[-2] == "failed_logins_per_day"
    assert accounts.score.between(0, 1).all()
    assert accounts.is_automated.mean() < 0.03


def test_top_songs_exclude_listens_from_automated_accounts(spark):
    user_songs = [(1, "Farmed")] * 5 + [
        (1, "Loved"),
        (2, "Loved"),
        (None, "Loved"),
        (2, "Liked"),
    ]
    rows = [
        {"userId": user, "ts": 0, "artist": "A", "song": song}
        for user, song in user_songs
    ]
    scores = create_df(
        spark, "userId long, is_automated boolean", [(1, True), (2, False)]
    )
    top_songs = top_songs_excluding_automation(
        create_df(spark, "listen_events", rows), scores
    )
    entries = collect_tuples(top_songs.drop("week_start", "artist"))
    assert set(entries) == {(1, "Loved", 2, 1), (2, "Liked", 1, 0)}


@pytest.mark.parametrize(
    "query, result",
    [
        (queries.recommend_songs, "score"),
        (queries.predict_churn, "score"),
        (queries.predict_upgrade, "score"),
        (queries.forecast_hourly_listens, "forecast"),
        (queries.estimate_song_hotness, "estimate"),
        (queries.cluster_songs_by_audio, "distance"),
        (queries.segment_listeners, "segment"),
        (queries.song_embeddings, "vector"),
        (queries.detect_automated_accounts, "score"),
    ],
)
def test_edge_case_rows_produce_finite_results(cluster, snapshots, query, result):
    values = np.array(
        collect_tuples(query(cluster, snapshots["odd"]).select(result)), float
    )
    assert values.size and np.isfinite(values).all()


def test_forecast_uses_full_history(spark):
    hours = range(-12 * 168, -8 * 168)
    rows = [("CA", CUTOFF_MS + hour * HOUR_MS) for hour in hours for _ in range(3)] + [
        ("NY", 0)
    ]
    forecasts = collect_tuples(
        hourly_forecast(create_df(spark, "state string, ts long", rows), queries.CUTOFF)
    )
    assert [row[3] for row in forecasts if row[0] == "CA"] == pytest.approx(
        [3] * 168, rel=0.01
    )
    assert all(0 < row[3] < 0.01 for row in forecasts if row[0] == "NY")


def test_churn_features_use_full_page_view_history(spark):
    def make_view(user: int, days_back: int, page: str = "Home") -> dict:
        return {
            "userId": user,
            "ts": CUTOFF_MS - days_back * 24 * HOUR_MS,
            "page": page,
        }

    # Users who hit an error twelve weeks ago churn; users 80 and 81 differ only in that error.
    rows = [make_view(user, 84, "Error" if user % 2 else "Home") for user in range(82)]
    rows += [make_view(user, 16) for user in range(80)] + [
        make_view(user, 9) for user in range(0, 80, 2)
    ]
    rows += [make_view(user, 2) for user in (*range(0, 80, 2), 80, 81)]
    predictions = churn_scores(
        create_df(spark, "page_view_events", rows), queries.CUTOFF
    )
    scores = dict(collect_tuples(predictions.select("userId", "score")))
    assert scores[81] > scores[80] + 0.1


def test_recommends_neighbors_of_hub_with_many_equal_weight_edges(spark):
    def make_session(session_id: int, user: int, *songs: str) -> list[dict]:
        common_fields = {"sessionId": session_id, "userId": user, "artist": "A"}
        return [
            {"ts": ts, "song": song, **common_fields} for ts, song in enumerate(songs)
        ]

    sessions = [make_session(n, n, "Hub", f"Neighbor {n}") for n in range(500)] + [
        make_session(-1, -1, "Hub")
    ]
    sessions += [make_session(1000 + n, 1000 + n, f"Hit {n % 20}") for n in range(100)]
    recs = recommendations(create_df(spark, "listen_events", sum(sessions, [])))
    user_recs = collect_tuples(recs.where("userId = -1").select("song", "score"))
    assert [(song.split()[0], score) for song, score in user_recs] == [
        ("Neighbor", 1 / 500)
    ] * 10


def assert_recommendations_match_brute_force(
    spark, sessions: list[tuple], **options
) -> None:
    songs_by_user = defaultdict(set)
    transitions = defaultdict(Counter)
    for user, songs in sessions:
        songs_by_user[user].update(songs)
        for previous_song, next_song in pairwise(songs):
            if previous_song != next_song:
                transitions[previous_song][next_song] += 1
                transitions[next_song][previous_song] += 1
    listener_counts = Counter(
        song for songs in songs_by_user.values() for song in songs
    )
    expected = {}
    for user, songs in songs_by_user.items():
        scores = Counter()
        for song in songs:
            total = transitions[song].total() * len(songs)
            scores.update(
                {target: Fraction(n, total) for target, n in transitions[song].items()}
            )
        ranked = sorted(
            listener_counts.keys() - songs,
            key=lambda s: (-scores[s], -listener_counts[s], s),
        )
        expected |= {
            (user, i, song): float(scores[song])
            for i, song in enumerate(ranked[:10], 1)
        }

    rows = [
        {"sessionId": session_id, "userId": user, "ts": ts, "artist": "A", "song": song}
        for session_id, (user, songs) in enumerate(sessions)
        for ts, song in enumerate(songs)
    ]
    recs = recommendations(create_df(spark, "listen_events", rows), **options)
    actual = collect_tuples(recs.select("userId", "position", "song", "score"))
    assert len(actual) == len(expected)
    assert not {row[:3] for row in actual} ^ expected.keys()
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, abs=1e-9)


def test_recommends_top_neighbors_of_hub_with_low_confidence_rules(spark):
    weights = [*range(9, 1, -1), *[2] * 150, *[1] * 842]
    sessions = [
        (0, ["Hub", f"Song {999 - n}"]) for n, w in enumerate(weights) for _ in range(w)
    ]
    sessions += [(user, ["Hub"]) for user in range(1, 21)]
    assert_recommendations_match_brute_force(spark, sessions)


def test_lowest_confidence_rules_can_sum_to_top_score(spark):
    hubs = ["Hub 1", "Hub 2", "Hub 3"]
    sessions = [(0, [hub, f"After {hub} {n}"]) for hub in hubs for n in range(450)] * 2
    sessions += [(0, [hub, "Shared"]) for hub in hubs] + [(1, [hub]) for hub in hubs]
    assert_recommendations_match_brute_force(spark, sessions)


def test_recommendations_do_not_depend_on_breadth(cluster):
    rng = Random(4)
    songs = [f"Song {n}" for n in range(150)]
    weights = [1 / (n + 1) for n in range(150)]
    sessions = [
        (rng.randrange(1 + n // 3), rng.choices(songs, weights, k=rng.randint(1, 6)))
        for n in range(600)
    ]
    assert_recommendations_match_brute_force(cluster, sessions, breadth=1)


def test_hub_rules_are_not_shuffled_once_per_listener(spark):
    weights = [*range(20, 10, -1), *[1] * 140]
    num_users = 3_000
    sessions = [
        (0, ["Hub", f"Song {n}"]) for n, w in enumerate(weights) for _ in range(w)
    ]
    sessions += [(user, ["Hub"]) for user in range(1, num_users)]
    with shuffles(spark) as shuffle_metrics:
        assert_recommendations_match_brute_force(spark, sessions)
    assert 0 < shuffle_metrics["rows"] < 100 * num_users


def test_recommendations_do_not_depend_on_user_partitioning(spark, monkeypatch):
    monkeypatch.setattr("tunelake.models.recommend._BLOCK_READS", 4_000)
    monkeypatch.setattr("tunelake.models.recommend._USER_READS", 300)
    rng = Random(5)
    songs = [f"Song {n}" for n in range(70)]
    weights = [1 / (n + 1) for n in range(70)]
    sessions = [
        (rng.randrange(1 + n // 3), rng.choices(songs, weights, k=rng.randint(1, 6)))
        for n in range(400)
    ]
    assert_recommendations_match_brute_force(
        spark, [*sessions, (-1, ["Alone"])], breadth=20
    )
