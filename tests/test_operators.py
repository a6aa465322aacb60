"""Test skew-safe operators against plain Python references, using synthetic data with a hot key."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance, exact_pagerank
from tests.support import (
    collect_multiset,
    create_df,
    explain_plan,
    shuffles,
    collect_tuples,
)
from tunelake.functions.time import MINUTE_MS, floor_to
from tunelake.operators import cooccurrence, neighbors, walks
from tunelake.operators.communities import modularity_communities
from tunelake.operators.components import connected_components
from tunelake.operators.cooccurrence import top_partners
from tunelake.operators.joins import lookup_join
from tunelake.operators.quantiles import exact_percentiles
from tunelake.operators.ranking import rank_all
from tunelake.operators.sequences import (
    as_of_join,
    with_running_aggregate,
    with_next_row,
)
from tunelake.operators.similarity import find_similar_sets
from tunelake.operators.spelling import find_fuzzy_matches


@pytest.fixture
def random() -> Random:
    return Random(3)


@pytest.fixture
def series(random) -> dict[int | None, list[int]]:
    sizes = {1: 300, 2: 40, 3: 2, 4: 1, None: 10}
    return {
        key: sorted(random.sample(range(-500, 500), size))
        for key, size in sizes.items()
    }


def create_series_df(spark, series):
    return create_df(
        spark,
        "key int, n long",
        [(key, n) for key, values in series.items() for n in values],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cluster, how):
    skewed_df = cluster.range(30_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS key",
        "id % 50 AS n",
    )
    lookup_df = create_df(
        cluster, "key int, name string", [(1, "a"), (1, "b"), (7, "c"), (None, "d")]
    )
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "_salt" in explain_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.fixture
def hot_series(series, random):
    """Return rows heavily skewed toward key 1, with some duplicates of other keys too."""
    rows = [(key, n) for key, values in series.items() for n in values]
    return (
        rows
        + [(1, n) for n in random.choices(series[1], k=3_000)]
        + random.choices(rows, k=50)
    )


def test_with_next_row_crosses_hot_key_slice_boundaries(spark, series, hot_series):
    df = create_df(spark, "key int, n long", hot_series)
    result_df = with_next_row(df, ["key"], ["n"])
    assert "_slice" in explain_plan(result_df)
    expected = (
        (key, *pair)
        for key, values in series.items()
        for pair in pairwise([*values, None])
    )
    assert collect_multiset(
        result_df.selectExpr("key", "n", "next.n AS following")
    ) == Counter(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_handles_hot_key(cluster, hot_series, random, forward):
    events = [
        (key, n * MINUTE_MS) for key, n in [*hot_series, *[(1, 0)] * 3_000] if key
    ]
    right_rows = [
        (*event, random.randrange(3))
        for event in random.choices(sorted(set(events)), k=60)
    ]

    def find_expected_match(key: int, ts: int) -> tuple:
        candidates = [row[1:] for row in right_rows if row[0] == key]
        if forward:
            return min(
                (row for row in candidates if row[0] >= ts), default=(None, None)
            )
        return max((row for row in candidates if row[0] <= ts), default=(None, None))

    left_df = create_df(cluster, "key int, ts long", events)
    right_df = create_df(cluster, "key int, ts long, n int", right_rows)
    joined_df = as_of_join(left_df, right_df, ["key"], ["n"], forward)
    assert "_slice" in explain_plan(joined_df)
    result_df = joined_df.selectExpr("key", "ts", "as_of.ts AS marked", "as_of.n")
    assert collect_multiset(result_df) == Counter(
        (*event, *find_expected_match(*event)) for event in events
    )


def test_running_totals_carry_across_slices(spark, series):
    df = create_series_df(spark, series)
    totals_df = with_running_aggregate(
        df, ["key"], ["n"], floor_to("n", 16), F.sum, "n", "sum"
    )
    expected = (
        (key, *pair)
        for key, values in series.items()
        for pair in zip(values, accumulate(values))
    )
    assert collect_multiset(totals_df) == Counter(expected)


def test_rank_all_ranks_across_range_partitions(spark, series):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = rank_all(create_series_df(session, series), ["key"], [F.desc("n")])
    expected = (
        (key, n, rank)
        for key, values in series.items()
        for rank, n in enumerate(values[::-1], 1)
    )
    assert collect_multiset(ranked_df) == Counter(expected)


def test_weighted_percentiles_are_exact(cluster, series):
    del series[None]
    percentiles = {f"p{percentile}": percentile for percentile in (1, 10, 50, 99, 100)}
    weighted_df = create_series_df(cluster, series).withColumn(
        "weight", F.pmod("n", F.lit(3)) + 1
    )
    result_df = exact_percentiles(
        weighted_df, ["key"], "n", floor_to("n", 32), percentiles, "weight"
    )
    expected = set()
    for key, numbers in series.items():
        values = [n for n in numbers for _ in range(n % 3 + 1)]
        expected.add(
            (
                key,
                *(
                    values[(len(values) * p + 99) // 100 - 1]
                    for p in percentiles.values()
                ),
            )
        )
    assert set(collect_tuples(result_df)) == expected


def test_connected_components_handles_long_chains_and_hubs(cluster, random):
    chain = random.sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((999, spoke) for spoke in range(500, 600)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    roots = dict(
        collect_tuples(connected_components(create_df(cluster, "a int, b int", edges)))
    )
    hub_roots = dict.fromkeys([*range(500, 600), 999], 500)
    assert roots == dict.fromkeys(chain, 100) | hub_roots | {1: 1, 2: 1}


def test_fuzzy_matching_finds_all_matches_in_large_group(cluster, random):
    alphabet = "ab é\N{MUSICAL SYMBOL G CLEF}"

    def add_typos(text: str) -> str:
        for _ in range(random.randint(1, 3)):
            pos = random.randint(0, len(text))
            text = (
                text[:pos]
                + random.choice(["", *alphabet])
                + text[pos + random.randint(0, 1) :]
            )
        return text

    words = sorted(
        {"".join(random.choices(alphabet, k=random.randint(0, 20))) for _ in range(160)}
    )
    candidates = [("crowded", word) for word in words] + [
        ("small", word) for word in words[:10]
    ]
    queries = sorted({(group, add_typos(word)) for group, word in candidates * 3})
    expected = {
        (group, text, word, distance)
        for group, text in queries
        for candidate_group, word in candidates
        if group == candidate_group and abs(len(text) - len(word)) <= 2
        if (distance := edit_distance(text, word)) <= 2
    }
    dfs = (
        create_df(cluster, "artist string, song string", rows)
        for rows in (queries, candidates)
    )
    assert collect_multiset(find_fuzzy_matches(*dfs, "artist", "song")) == Counter(
        expected
    )


@pytest.mark.parametrize("large_sizes", [[], [60], [60, 60, 45, 20, 12, 9, 9]])
def test_top_partners_are_exact_with_any_number_of_large_groups(
    spark, random, large_sizes
):
    sizes = [*large_sizes, *(random.randint(1, 8) for _ in range(60))]
    groups = [random.sample(range(60), size) for size in sizes]
    partners = defaultdict(list)
    for (item, partner), count in Counter(
        p for g in groups for p in permutations(g, 2)
    ).items():
        if count >= 2:
            partners[item].append((-count, partner))
    expected = Counter(
        (item, partner, -neg_count, rank)
        for item, candidates in partners.items()
        for rank, (neg_count, partner) in enumerate(sorted(candidates)[:3], 1)
    )
    members_df = create_df(
        spark, "group int, item int", [(n, i) for n, g in enumerate(groups) for i in g]
    )
    assert collect_multiset(top_partners(members_df, top=3, large_group=8)) == expected


def test_similar_sets_have_exact_scores_and_include_all_identical_pairs(
    cluster, random
):
    sets = [set(random.sample(range(22), random.randint(8, 16))) for _ in range(60)]
    sets += [sets[0], sets[0], sets[1], set(range(3_000)), set(range(1_000, 3_500))]
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 10 and 2 * len(x & y) >= len(x | y)
    }
    rows = [(user, item) for user, items in enumerate(sets) for item in items]
    members_df = create_df(cluster, "user int, song int", rows + rows[:50])
    actual = collect_tuples(
        find_similar_sets(members_df, "user", ["song"], least_size=10)
    )
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_page_rank_is_within_tolerance_with_hubs_cycles_and_dangling_nodes(
    spark, random, monkeypatch
):
    monkeypatch.setattr(walks, "_EDGES_PER_SHARD", 10)
    edges = Counter((random.randrange(60), random.randrange(80)) for _ in range(150))
    edges.update([*((0, spoke) for spoke in range(1, 70)), (5, 90), (90, 91), (91, 90)])
    rows = [(*edge, weight) for edge, weight in edges.items()]
    ranks_df = walks.page_rank(
        spark.range(95).toDF("node"),
        create_df(spark, "source long, target long, weight long", rows),
    )
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        exact_pagerank(range(95), edges), rel=0.009
    )


@pytest.mark.parametrize("block", [1, 256])
def test_computes_hitting_probabilities(spark, monkeypatch, block):
    monkeypatch.setattr(walks, "_STATES_PER_BLOCK", block)
    transitions = [
        ("a", "a", 0.1),
        ("a", "goal", 0.45),
        ("b", "a", 0.5),
        ("b", "c", 0.5),
    ]
    transitions = create_df(
        spark, "a string, b string, p double", [*transitions, ("goal", "c", 1.0)]
    )
    probabilities = dict(
        collect_tuples(walks.compute_hitting_probabilities(transitions, "goal"))
    )
    assert probabilities == pytest.approx({"a": 0.5, "b": 0.25, "goal": 1.0}, abs=1e-9)


@pytest.mark.parametrize("size", [1, 4, 1500])
def test_nearest_neighbors_handles_duplicates_and_outliers(spark, monkeypatch, size):
    monkeypatch.setattr(neighbors, "_POINTS_PER_BLOCK", 499)
    points = np.random.default_rng(1).normal(size=(size, 3))
    points[: size // 3], points[-1] = 0.5, 80.0
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    points_df = create_df(spark, "id int, x double, y double, z double", rows)
    actual = collect_tuples(neighbors.nearest_neighbors(points_df, "id", "xyz", 5))

    k = min(5, size - 1)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    kth_distances = np.sort(distances)[:, k]
    assert len({(a, b) for a, b, _ in actual if a != b}) == len(actual) == k * size
    assert all(distance == pytest.approx(distances[a, b]) for a, b, distance in actual)
    assert sum(
        distance <= kth_distances[a] + 1e-9 for a, _, distance in actual
    ) >= 0.97 * len(actual)


def test_communities_are_recovered_despite_fully_connected_hub(spark, random):
    pairs = [
        (a, b)
        for a, b in combinations(range(80), 2)
        if random.random() < (0.5 if a // 20 == b // 20 else 0.02)
    ]
    pairs += [(node, 80) for node in range(80)]
    edges_df = create_df(
        spark,
        "a int, b int, weight int",
        [(*p[::d], 1) for p in pairs for d in (1, -1)],
    )
    community_by_node = dict(collect_tuples(modularity_communities(edges_df)))
    label_pairs = {(node // 20, community_by_node[node]) for node in range(80)}
    assert len(label_pairs) == len({community for _, community in label_pairs}) == 4


def test_hitting_probabilities_converge_in_few_passes_on_long_cycle(spark, monkeypatch):
    calls, original_fn = [], walks._leaving_blocks
    monkeypatch.setattr(
        walks, "_leaving_blocks", lambda *args: calls.append(args) or original_fn(*args)
    )
    transitions = [(state, state + 1, 1.0) for state in range(599)] + [
        (599, 0, 0.9996),
        (599, -1, 0.0001),
    ]
    result_df = walks.compute_hitting_probabilities(
        create_df(spark, "a int, b int, p double", transitions), -1
    )
    assert dict(collect_tuples(result_df)) == pytest.approx(
        dict.fromkeys(range(600), 0.25) | {-1: 1}
    )
    assert len(calls) < 15


def test_materialized_rows_scale_linearly_for_large_overlapping_groups(
    spark, random, monkeypatch
):
    row_counts = Counter()
    original_materialize = cooccurrence.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        row_counts[num_items] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(cooccurrence, "materialize", materialize_and_count)
    for num_items in (600, 1200):
        sizes = [num_items * 9 // 10] * 3 + [30] * (num_items // 30)
        rows = [
            (group, item)
            for group, size in enumerate(sizes)
            for item in random.sample(range(num_items), size)
        ]
        top_partners(
            create_df(spark, "group int, item int", rows), top=3, large_group=20
        )
    assert row_counts[1200] < 2.3 * row_counts[600]


def test_large_group_does_not_reshuffle_small_group_pairs(spark, random):
    small_group_rows = [
        (group, item) for group in range(300) for item in random.sample(range(3000), 20)
    ]
    shuffled_row_counts = []
    for rows in (
        small_group_rows,
        small_group_rows + [(-1, item) for item in range(30)],
    ):
        with shuffles(spark) as metrics:
            top_partners(
                create_df(spark, "group int, item int", rows), top=3, large_group=20
            ).collect()
        shuffled_row_counts.append(metrics["rows"])
    assert 0 < shuffled_row_counts[1] < 1.2 * shuffled_row_counts[0]


@pytest.mark.parametrize("large_group", [2, 10])
def test_top_partners_ignores_null_groups_and_items(cluster, large_group):
    groups = {
        None: [1, 4],
        1: [1, 2, 3, None],
        2: [1, 2],
        3: [1, 4],
        4: [3, None],
        5: [5],
    }
    rows = [(group, item) for group, items in groups.items() for item in items]
    partners_df = top_partners(
        create_df(cluster, "group int, item int", rows), 3, large_group
    )
    assert sorted(collect_tuples(partners_df)) == [(1, 2, 2, 1), (2, 1, 2, 1)]
