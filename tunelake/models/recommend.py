"""Song recommendations based on song-to-song transitions within sessions."""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.discovery.flows import ListeningGraph
from tunelake.functions.values import all_not_null
from tunelake.kinds import SONG_KEY
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import rank_all, top_per_group
from tunelake.operators.skew import repartition_for_fanout
from tunelake.workspace import materialize, tidy

_RANKS_PER_CHUNK = 10_000
_DEPTH_GROWTH_FACTOR = 4
# Approximate limits on the rules read per block of users and per user within a block.
_BLOCK_READS = 10_000_000
_USER_READS = 1_000_000
_SCORE_DECIMALS = 9


@tidy
def recommendations(
    listens: DataFrame, count: int = 10, breadth: int = 100
) -> DataFrame:
    """Recommend `count` unheard songs per user, or all unheard songs if there are fewer.

    The model is a set of transition rules, each giving the probability that one song is played
    next to another. A song's `score` is the exact probability of reaching it in one step from a
    random song in the user's history. Ties go to the song with more listeners.

    The result is the exact top `count`. The search starts with the `breadth` most probable rules
    for each heard song; `breadth` affects only performance, never the result.
    """
    if breadth < 1:
        raise ValueError(f"breadth must be at least 1, not {breadth}")
    listens = listens.filter(all_not_null("userId", "ts", *SONG_KEY))
    user_songs = materialize(listens.select("userId", *SONG_KEY).distinct())
    users = materialize(user_songs.groupBy("userId").agg(F.count("*").alias("songs")))
    listener_counts = user_songs.groupBy(*SONG_KEY).count()
    chart = rank_all(listener_counts, [], [F.desc("count"), *SONG_KEY])
    chart = materialize(chart.select(*SONG_KEY, F.col("position").alias("node")))
    history = materialize(
        lookup_join(user_songs, chart, SONG_KEY).select("userId", "node")
    )
    rules = materialize(_build_transition_rules(ListeningGraph.over(listens, chart)))

    candidates = _get_top_recommendations(history, rules, count, breadth).union(
        _get_chart_candidates(users, chart, count)
    )
    top_targets = _select_top_targets(
        candidates.union(_build_exclusions(history)), count
    )

    top_songs = lookup_join(
        top_targets, chart.withColumnRenamed("node", "target"), ["target"]
    )
    score = _round_score(F.col("chance")) / F.col("songs")
    return top_songs.join(users, "userId").select(
        "userId", "position", *SONG_KEY, score.alias("score")
    )


def _build_transition_rules(graph: ListeningGraph) -> DataFrame:
    """Return each `node`-to-`target` probability (`chance`) and its rank per node (`position`)."""
    edges = materialize(graph.undirected().withColumnRenamed("source", "node"))
    totals = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    prob = (F.col("weight") / F.col("total")).alias("chance")
    rules = lookup_join(edges, totals, ["node"]).select("node", "target", prob)
    return rank_all(rules, ["node"], [F.desc("chance"), "target"])


def _get_top_recommendations(
    history: DataFrame, rules: DataFrame, count: int, breadth: int
) -> DataFrame:
    """Return each user's top `count` unheard songs reachable by a rule, with their summed `chance`.

    Rules are read in descending probability order, to a greater depth on each pass. A user is
    resolved once no unscored song can displace their last result, or all their rules are read.
    """
    results, depth = [], max(breadth, count)
    while True:
        top_targets, bounds = _search_to_depth(history, rules, count, depth)
        ranking_key = _build_ranking_key(F.col("chance"), F.col("target")).alias("last")
        thresholds = top_targets.filter(F.col("position") == count).select(
            "userId", ranking_key
        )
        is_unresolved = F.isnull("last") | (F.col("rival") > F.col("last"))
        unresolved = materialize(
            bounds.join(thresholds, "userId", "left")
            .filter(is_unresolved)
            .select("userId")
        )
        results.append(
            top_targets.join(unresolved, "userId", "anti").select(
                "userId", "target", "chance"
            )
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, results)
        history = materialize(lookup_join(history, unresolved, ["userId"], "semi"))
        remaining_nodes = materialize(history.select("node").distinct())
        rules = materialize(lookup_join(rules, remaining_nodes, ["node"], "semi"))
        depth *= _DEPTH_GROWTH_FACTOR


def _search_to_depth(
    history: DataFrame, rules: DataFrame, count: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top songs using `depth` rules per heard song, and an upper bound for the rest.

    A song's `floor` is the highest probability among its unread rules. The excess over the floors
    is known for every target, and the rest of its score is at most the sum of the user's floors.
    The top `depth` targets by excess are scored exactly, unless they trail by more than that sum.
    `rival` bounds the ranking key of all other targets. Users with no unread rules have no bound.
    """
    prob = F.col("chance")
    floor = F.col("floor")
    position = F.col("position")
    floors = rules.filter(position == depth + 1).select(
        "node", prob.alias("floor"), F.col("target").alias("next")
    )
    floors = materialize(floors)
    top_rules = lookup_join(rules.filter(position <= depth), floors, ["node"], "left")
    excess_rules = top_rules.fillna({"floor": 0.0}).withColumn("chance", prob - floor)
    candidates = _get_top_candidates(
        history, excess_rules.select("node", "floor", "target", "chance"), count, depth
    )

    user_floors = materialize(lookup_join(history, floors, ["node"]))
    candidate_pairs = lookup_join(
        user_floors, candidates.select("userId", "target"), ["userId"]
    )
    remainders = lookup_join(candidate_pairs, rules, ["node", "target"]).select(
        "userId", "target", F.least(prob, floor)
    )
    top_targets = _select_top_targets(
        candidates.select("userId", "target", "chance").union(remainders), count
    )

    # Tied rules sort by target, so an unseen song matching every floor can't precede any `next`.
    unread_bounds = user_floors.groupBy("userId").agg(
        F.sum(floor).alias("floor"), F.max("next").alias("next")
    )
    upper_bound = F.greatest(
        _build_ranking_key(floor, F.col("next")),
        _build_ranking_key(floor + prob, F.col("target")),
    )
    bounds = unread_bounds.join(candidates.filter(position == depth), "userId", "left")
    return top_targets, bounds.select("userId", upper_bound.alias("rival"))


def _get_top_candidates(
    history: DataFrame, excess_rules: DataFrame, count: int, depth: int
) -> DataFrame:
    """Return each user's top `depth` unheard targets, or the subset that can reach the top `count`.

    Users are scored in blocks. Histories too large for a block are aggregated across many tasks.
    """
    sizes = history.groupBy("userId").count()
    heavy_users = materialize(
        sizes.filter(F.col("count") * depth > _USER_READS).select("userId")
    )
    if heavy_users.isEmpty():
        return _get_top_candidates_by_block(history, excess_rules, count, depth)
    light_history, heavy_history = (
        lookup_join(history, heavy_users, ["userId"], how) for how in ("anti", "semi")
    )
    heavy_scores = lookup_join(heavy_history, excess_rules, ["node"]).select(
        "userId", "target", "chance"
    )
    heavy_candidates = _select_top_targets(
        heavy_scores.union(_build_exclusions(heavy_history)), depth
    )
    return _get_top_candidates_by_block(
        light_history, excess_rules, count, depth
    ).unionByName(heavy_candidates)


def _get_top_candidates_by_block(
    history: DataFrame, excess_rules: DataFrame, count: int, depth: int
) -> DataFrame:
    """Score users in blocks, shuffling a song's rules once per block instead of once per user."""
    num_blocks = max(ceil(history.count() * depth / _BLOCK_READS), 1)
    block = F.pmod(F.xxhash64("userId"), F.lit(num_blocks)).cast("int").alias("block")
    listeners = history.groupBy(block, "node").agg(
        F.collect_list("userId").alias("users")
    )
    sorted_rules = F.sort_array(F.collect_list(F.struct("chance", "target"))).alias(
        "rules"
    )
    rules_by_node = (
        repartition_for_fanout(excess_rules, "node")
        .groupBy("node", "floor")
        .agg(sorted_rules)
    )
    # A self-transition scored -inf excludes each song for users who have already heard it.
    songs = listeners.join(rules_by_node.hint("merge"), "node", "left").select(
        "block",
        "users",
        F.nvl(F.col("floor"), F.lit(0.0)).alias("floor"),
        F.array_prepend(F.coalesce("rules.target", F.array()), F.col("node")).alias(
            "targets"
        ),
        F.array_prepend(F.coalesce("rules.chance", F.array()), float("-inf")).alias(
            "chances"
        ),
    )

    def score_group(songs: pa.Table) -> pa.Table:
        return _score_block(songs, count, depth)

    user_type = history.schema["userId"].dataType.simpleString()
    schema = f"userId {user_type}, target long, chance double, position int"
    grouped = songs.repartitionById(num_blocks, "block").groupBy("block")
    return materialize(grouped.applyInArrow(score_group, schema))


def _score_block(songs: pa.Table, count: int, depth: int) -> pa.Table:
    """Return the top candidates per user in a block, from each song's `targets` and `chances`."""
    users, targets, probs = (
        songs[name].combine_chunks() for name in ("users", "targets", "chances")
    )
    lengths = targets.value_lengths().to_numpy()
    offsets = np.cumsum(lengths)[:-1]
    targets, probs = (
        np.split(lists.flatten().to_numpy(), offsets) for lists in (targets, probs)
    )
    floors = songs["floor"].to_numpy()
    user_ids = users.flatten().dictionary_encode()
    user_codes = user_ids.indices.to_numpy()
    rows_by_user = users.value_parent_indices().to_numpy()[
        np.argsort(user_codes, kind="stable")
    ]

    results = []
    for user_code, rows in enumerate(
        np.split(rows_by_user, np.cumsum(np.bincount(user_codes))[:-1])
    ):
        candidates, inverse = np.unique(
            np.concatenate([targets[i] for i in rows]), return_inverse=True
        )
        scores = np.bincount(inverse, np.concatenate([probs[i] for i in rows]))
        top_idx = np.argsort(
            -np.floor(scores * 10**_SCORE_DECIMALS + 0.5), kind="stable"
        )[:depth]
        top_idx = top_idx[scores[top_idx] >= 0]
        if len(top_idx) > count:
            # The lower bound adds the floors of a target's read rules; the upper adds all floors.
            lower = (
                scores + np.bincount(inverse, np.repeat(floors[rows], lengths[rows]))
            )[top_idx]
            upper = scores[top_idx] + floors[rows].sum() + 2 * 10**-_SCORE_DECIMALS
            top_idx = top_idx[upper >= np.sort(lower)[-count]]
        position = np.arange(1, len(top_idx) + 1, dtype=np.int32)
        results.append(
            (
                np.full(len(top_idx), user_code),
                candidates[top_idx],
                scores[top_idx],
                position,
            )
        )
    user_code, *columns = map(np.concatenate, zip(*results))
    names = ["userId", "target", "chance", "position"]
    return pa.table([user_ids.dictionary.take(user_code), *columns], names)


def _select_top_targets(scores: DataFrame, top_n: int) -> DataFrame:
    """Return each user's `top_n` targets by summed `chance`, dropping excluded targets."""
    totals = scores.groupBy("userId", "target").agg(F.sum("chance").alias("chance"))
    order = [_round_score(F.col("chance")).desc(), "target"]
    return materialize(
        top_per_group(totals.filter("chance >= 0"), ["userId"], order, top_n)
    )


def _build_exclusions(history: DataFrame) -> DataFrame:
    return history.select("userId", "node", F.lit(float("-inf")))


def _round_score(score: Column) -> Column:
    """Round a sum of probabilities so that equal scores tie regardless of summation order."""
    return F.round(score, _SCORE_DECIMALS)


def _build_ranking_key(score: Column, target: Column) -> Column:
    """Build a sort key that is greater for higher-ranked songs: score first, then popularity."""
    return F.struct(_round_score(score).alias("chance"), (-target).alias("popularity"))


def _get_chart_candidates(users: DataFrame, chart: DataFrame, count: int) -> DataFrame:
    """Return just enough of the most popular songs per user to include `count` unheard ones."""
    depth = F.least(F.col("songs") + count, F.lit(chart.count()))
    chunk_starts = F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_CHUNK)))
    chunks = repartition_for_fanout(
        users.withColumn("first", chunk_starts), "userId", "first"
    )
    ranks = F.sequence("first", F.least(F.col("first") + (_RANKS_PER_CHUNK - 1), depth))
    return chunks.select(
        "userId", F.explode(ranks).alias("target"), F.lit(0.0).alias("chance")
    )
