"""Check the error bounds of approximate and iterative queries against exact results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import edit_distance, exact_pagerank, standardize
from tests.support import create_df, run_sql, collect_tuples
from tunelake.audience.queries import upgrade_chance_by_page
from tunelake.discovery import queries, sketches
from tunelake.discovery.flows import artist_scenes
from tunelake.quality.queries import suggest_catalog_matches
from tunelake.registry import load_sql_definitions


@pytest.fixture(params=["ordinary", "odd"])
def data_dir(request, snapshots) -> str:
    return snapshots[request.param]


@pytest.fixture
def exact(data_dir):
    return lambda sql: collect_tuples(run_sql(data_dir, sql))


def keyed(result, num_key_columns: int) -> dict[tuple, tuple]:
    rows = collect_tuples(result)
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_listener_estimates(spark, data_dir, exact):
    expected = exact("""
        SELECT grain, start, state, count(*), count(DISTINCT userId)
        FROM (SELECT *, epoch_ms(ts)::DATE AS day, unnest(['day', 'week', 'all']) AS grain,
                     unnest([day, date_trunc('week', day)::DATE, NULL]) AS start
              FROM listen_events WHERE userId IS NOT NULL AND ts IS NOT NULL)
        GROUP BY ALL""")
    actual = collect_tuples(queries.approx_listeners_by_state(spark, data_dir))
    assert len(actual) == len(expected)
    estimates, exact_counts = (
        {row[:4]: row[4] for row in rows} for rows in (actual, expected)
    )
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_session_length_quantiles(spark, data_dir, exact):
    daily_lengths = exact("""
        SELECT day, list(length)
        FROM (SELECT epoch_ms(min(ts))::DATE AS day, max(ts) - min(ts) AS length
              FROM page_view_events WHERE sessionId IS NOT NULL AND ts IS NOT NULL
              GROUP BY sessionId)
        GROUP BY day""")
    actual = keyed(queries.approx_session_length_quantiles(spark, data_dir), 2)
    assert len(actual) == 3 * len(daily_lengths)
    for day, lengths in daily_lengths:
        for percentile in (50, 90, 99):
            session_count, length = actual[day, percentile]
            assert session_count == len(lengths)
            assert 100 * np.mean(np.less(lengths, length)) <= percentile + 1
            assert 100 * np.mean(np.less_equal(lengths, length)) >= percentile - 1


def test_heavy_hitter_songs(spark, data_dir, exact):
    counts = exact("""
        SELECT date_trunc('week', epoch_ms(ts))::DATE AS week, artist, song, count(*),
               sum(count(*)) OVER (PARTITION BY week)::BIGINT
        FROM listen_events WHERE ts IS NOT NULL AND artist || song IS NOT NULL
        GROUP BY week, artist, song""")
    actual = keyed(queries.approx_heavy_songs(spark, data_dir), 3)
    for *key, listen_count, total in counts:
        if estimate := actual.pop(tuple(key), None):
            assert listen_count >= 0.004 * total
            assert estimate == (pytest.approx(listen_count, abs=0.001 * total), total)
        else:
            assert listen_count < 0.005 * total
    assert not actual


def test_audience_overlap(spark, data_dir, exact):
    audiences = exact("""
        SELECT artist, list(userId) FROM listen_events
        WHERE userId IS NOT NULL AND artist IS NOT NULL
        GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 50""")
    actual = keyed(queries.approx_artist_audience_overlap(spark, data_dir), 2)
    for (a, a_users), (b, b_users) in combinations(sorted(audiences), 2):
        union_size = len({*a_users, *b_users})
        intersection_size = len(set(a_users) & set(b_users))
        assert actual.pop((a, b)) == pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.05 * union_size)
        )
    assert not actual


def test_sketch_error_bounds_hold_beyond_capacity(spark, lake):
    """User and song cardinalities far exceed sketch capacity; two songs straddle the threshold."""
    listens = spark.range(0, 400_000, 1, 6).selectExpr(
        "id % 2 * 86400000 AS ts",
        "'CA' AS state",
        "if(id < 200000, 'A', 'B') AS artist",
        "if(id < 200000, id, id - 50000) AS userId",
        "CASE WHEN id < 200000 AND id % 100 = 0 THEN 'Heavy' "
        "WHEN id >= 200000 AND id % 126 = 0 THEN 'Light' ELSE string(id) END AS song",
    )
    (heavy_hitter,) = collect_tuples(sketches.find_heavy_hitter_songs(listens))
    assert heavy_hitter[1:] == ("A", "Heavy", pytest.approx(2_000, abs=400), 400_000)

    (overlap,) = collect_tuples(sketches.estimate_audience_overlap(listens))
    assert overlap[2:] == pytest.approx((350_000, 50_000), abs=0.03 * 350_000)

    listener_sketches = sketches.ListenerSketches(lake)
    listener_sketches.store(listens)
    all_time = listener_sketches.listeners().where("grain = 'all'").first()
    assert all_time.listeners == pytest.approx(350_000, rel=0.03)


def test_rollup_sizes(spark, data_dir, exact):
    actual = sorted(collect_tuples(queries.approx_rollup_sizes(spark, data_dir)))
    assert len(actual) == 10
    for position, _, estimated_rows, _ in actual:
        key = ", ".join(
            ["date_trunc('hour', epoch_ms(ts))", *(row[1] for row in actual[:position])]
        )
        distinct_keys = exact(
            f"SELECT DISTINCT {key} FROM page_view_events WHERE ts IS NOT NULL"
        )
        assert estimated_rows == pytest.approx(len(distinct_keys), rel=0.03)


def test_similar_listeners(spark, data_dir, exact):
    users = exact("""
        SELECT userId, list(DISTINCT [artist, song]::JSON) AS songs FROM listen_events
        WHERE userId IS NOT NULL AND artist || song IS NOT NULL
        GROUP BY userId HAVING len(songs) >= 10""")
    song_sets = sorted((user, set(songs)) for user, songs in users)
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(song_sets, 2)
        if 2 * len(x & y) >= len(x | y)
    }
    actual = collect_tuples(queries.similar_listeners(spark, data_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.9 * len(expected) > 0


def test_nearest_songs(spark, data_dir):
    songs = pd.read_parquet(f"{data_dir}/songs.parquet")
    audio_features = songs[["song_id", "tempo", "loudness", "key_confidence"]].dropna()
    points = standardize(audio_features.groupby("song_id").mean())
    distance_matrix = np.linalg.norm(points.values[:, None] - points.values, axis=2)
    distances = pd.DataFrame(distance_matrix, points.index, points.index)
    fifth_nearest_distance = pd.Series(np.sort(distance_matrix)[:, 5], points.index)

    actual = collect_tuples(queries.nearest_songs_by_audio(spark, data_dir))
    neighbor_counts = Counter(
        song for song, neighbor, _ in set(actual) if song != neighbor
    )
    assert neighbor_counts == dict.fromkeys(points.index, 5)
    assert all(
        distance == pytest.approx(distances.at[a, b]) for a, b, distance in actual
    )
    assert (
        np.mean(
            [
                distance <= fifth_nearest_distance[song] + 1e-9
                for song, _, distance in actual
            ]
        )
        >= 0.95
    )


def test_song_flow_rank_matches_exact_pagerank(spark, data_dir, exact):
    transitions = exact(
        """
        SELECT [artist, song],
               lead([artist, song]) OVER (PARTITION BY sessionId ORDER BY ts, artist, song)
        FROM (SELECT DISTINCT sessionId, ts, artist, song FROM listen_events)
        WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND artist || song IS NOT NULL"""
    )
    edges = Counter((tuple(a), tuple(b)) for a, b in transitions if b and a != b)
    weighted_in_degree = Counter(target for _, target in edges.elements())
    expected_scores = exact_pagerank({tuple(song) for song, _ in transitions}, edges)

    actual = collect_tuples(queries.song_flow_rank(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected_scores, rel=0.01
    )
    assert sum(row[2] for row in actual) == pytest.approx(1)
    assert all(row[3] == weighted_in_degree[row[:2]] for row in actual)


def test_upgrade_probabilities(spark, data_dir, exact):
    transitions = exact(load_sql_definitions()["page_transitions"])
    upgrade_probs, totals = Counter(), Counter()
    for page, _, count, *_ in transitions:
        totals[page] += count
    for _ in range(2_000):
        previous_probs, upgrade_probs = upgrade_probs, Counter()
        for page, next_page, _, transition_prob, _ in transitions:
            upgrade_probs[page] += transition_prob * previous_probs[next_page]
        upgrade_probs["Submit Upgrade"] = 1.0
    assert sorted(collect_tuples(upgrade_chance_by_page(spark, data_dir))) == [
        (page, totals[page], pytest.approx(upgrade_probs[page], abs=1e-12))
        for page in sorted(totals)
    ]


def test_catalog_suggestions(spark, data_dir, exact):
    candidates = exact(
        """
        WITH lost AS (SELECT artist, song, count(*) AS listens FROM listen_events
                      ANTI JOIN songs ON artist = artist_name AND song = title GROUP BY ALL)
        SELECT artist, song, artist_name, title, listens
        FROM lost JOIN songs ON artist = artist_name OR song = title
        WHERE artist || song || artist_name || title IS NOT NULL ORDER BY artist_name, title"""
    )
    best_matches = {}
    for artist, song, artist_name, title, listen_count in candidates:
        distance = (
            edit_distance(song, title)
            if artist == artist_name
            else edit_distance(artist, artist_name)
        )
        if distance <= 2 and (
            (artist, song) not in best_matches
            or distance < best_matches[artist, song][4]
        ):
            best_matches[artist, song] = (
                artist,
                song,
                artist_name,
                title,
                distance,
                listen_count,
            )
    assert best_matches
    assert sorted(collect_tuples(suggest_catalog_matches(spark, data_dir))) == sorted(
        best_matches.values()
    )


def test_intra_community_cooccurrence_exceeds_random_baseline(spark, snapshots):
    communities = (
        queries.artist_communities(spark, snapshots["ordinary"])
        .toPandas()
        .set_index("artist")
    )
    listens = pd.read_parquet(f"{snapshots['ordinary']}/listen_events.parquet")
    listens = listens.dropna(subset=["sessionId", "artist"])
    listens = listens[["sessionId", "artist"]].drop_duplicates()
    assert sorted(communities.index) == sorted(listens.artist.unique())
    assert (
        communities.scene_size == communities.groupby("scene").scene.transform("size")
    ).all()

    pairs = listens.merge(listens, on="sessionId").query("artist_x != artist_y")
    left_labels = pairs.artist_x.map(communities.scene)
    right_labels = pairs.artist_y.map(communities.scene)
    assert (left_labels == right_labels).mean() > 2 * (
        left_labels.value_counts(normalize=True) ** 2
    ).sum()


def test_artist_communities_do_not_require_timestamps_or_consecutive_listens(spark):
    sessions = [[first, "Hub", last] for first, last in ("AB", "CD", "EF")] * 8 + [
        ["Lone"]
    ]
    rows = [
        {"sessionId": n, "artist": name}
        for n, names in enumerate(sessions)
        for name in names
    ]
    communities = dict(
        collect_tuples(
            artist_scenes(create_df(spark, "listen_events", rows)).select(
                "artist", "scene"
            )
        )
    )
    assert [communities[name] for name in "ACE"] == [
        communities[name] for name in "BDF"
    ]
    assert len({communities[name] for name in ("A", "C", "E", "Lone")}) == 4
