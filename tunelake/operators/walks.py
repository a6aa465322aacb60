"""Random walk algorithms on weighted graphs: PageRank and hitting probabilities."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.workspace import Scratch, materialize, scratch

_EDGES_PER_SHARD = 20_000
_STEPS_PER_CHECKPOINT = 8

# Approximate number of Markov chain states per block, eliminated locally by a single task.
_STATES_PER_BLOCK = 256


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from (`source`, `target`, `weight`) edges.

    Scores sum to 1. Every iterate is the exact solution for some restart distribution. Iteration
    stops when that distribution is uniform within `tolerance`, which bounds each score's relative
    error.
    """
    with scratch(nodes.sparkSession) as work:
        links, counts = work.measure(
            _links(nodes, edges),
            nodes=F.count_if("own"),
            linked=F.count_if(F.col("own") & (F.col("shards") > 0)),
        )
        scores = links.where("own").select("node", "shards", F.lit(1.0).alias("score"))
        total, linked_total, converged = (
            counts["nodes"],
            counts["linked"],
            counts["nodes"] == 0,
        )
        while not converged:
            restart = (total - damping * linked_total) / counts["nodes"]
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = _propagate_scores(scores, links, damping, restart)
            implied_restart = restart + F.col("previous") - F.col("score")
            scores, metrics = work.measure(
                scores,
                total=F.sum("score"),
                linked=F.sum(F.when(F.col("shards") > 0, F.col("score")).otherwise(0)),
                least=F.min(implied_restart),
                most=F.max(implied_restart),
            )
            total, linked_total = metrics["total"], metrics["linked"]
            converged = metrics["most"] <= metrics["least"] * (1 + tolerance)
        return materialize(
            scores.select("node", (F.col("score") / (total or 1)).alias("score"))
        )


def _links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Normalize edge weights to probabilities (`chance`) and shard the edges of high-degree nodes.

    Each node also gets a zero-weight self-loop (`own`) that carries its state between iterations,
    so each iteration reads the scores only once.
    """
    edges = edges.withColumnRenamed("source", "node")
    node_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / _EDGES_PER_SHARD).alias("shards"),
    )
    transitions = lookup_join(edges, node_stats, ["node"]).select(
        "node",
        "target",
        F.pmod(F.hash("target"), "shards").alias("shard"),
        (F.col("weight") / F.col("total")).alias("chance"),
    )
    self_loops = nodes.join(node_stats, "node", "left").select(
        "node",
        F.col("node").alias("target"),
        F.lit(0).alias("shard"),
        F.lit(0.0).alias("chance"),
        F.lit(True).alias("own"),
        F.coalesce("shards", F.lit(0)).alias("shards"),
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def _propagate_scores(
    scores: DataFrame, links: DataFrame, damping: float, restart: float
) -> DataFrame:
    shard = F.explode(F.sequence(F.lit(0), F.greatest(F.col("shards") - 1, F.lit(0))))
    messages = links.join(
        scores.select("node", "score", shard.alias("shard")), ["node", "shard"]
    )
    return messages.groupBy(F.col("target").alias("node")).agg(
        (restart + damping * F.sum(F.col("score") * F.col("chance"))).alias("score"),
        F.max(F.when(F.col("own"), F.col("score"))).alias("previous"),
        F.max("shards").alias("shards"),
    )


def compute_hitting_probabilities(
    steps: DataFrame, goal: object, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each `node`'s probability (`chance`) of eventually reaching `goal`.

    `steps` has source, target and probability columns. If a source's probabilities sum to less
    than 1, the remainder is its termination probability. Every walk must eventually terminate.
    Nodes that cannot reach `goal` may be omitted from the result.

    States are eliminated until all transitions above `tolerance` lead directly to the goal. Each
    iteration solves the walks within each block of states exactly, including cycles, then composes
    consecutive transitions to halve the path lengths between blocks.
    """
    steps = steps.toDF("source", "target", "chance").where(F.col("source") != goal)
    max_residual = F.max(F.when(F.col("target") != goal, F.col("chance")))
    with scratch(steps.sparkSession) as work:
        steps = work.keep(steps)
        num_blocks = steps.select("source").distinct().count() // _STATES_PER_BLOCK + 1
        for seed in count():
            exit_steps = _leaving_blocks(steps, goal, num_blocks, seed, work)
            steps, metrics = work.measure(exit_steps, undecided=max_residual)
            if (metrics["undecided"] or 0) <= tolerance:
                break
            steps = work.keep(_shortcut_transitions(steps, goal, work))
        goal_df = steps.sparkSession.range(1).select(F.lit(goal), F.lit(1.0))
        probabilities = steps.where(F.col("target") == goal).select("source", "chance")
        return materialize(probabilities.union(goal_df).toDF("node", "chance"))


def _leaving_blocks(
    steps: DataFrame, goal: object, blocks: int, seed: int, work: Scratch
) -> DataFrame:
    """Compute transitions from each state to the first state reached outside its block."""

    def block_id(state_col: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), state_col), F.lit(blocks))

    def compute_visits(pdf: pd.DataFrame) -> pd.DataFrame:
        """Compute expected visit counts within a block; exactly 0 for unreachable states."""
        codes, states = pd.factorize(pd.concat([pdf.source, pdf.target]))
        visits = np.zeros((len(states), len(states)))
        np.add.at(visits, tuple(codes.reshape(2, -1)), pdf.chance.to_numpy())
        for state in range(len(states)):
            visits += np.outer(visits[:, state], visits[state]) / (
                1 - visits[state, state]
            )
        sources, targets = visits.nonzero()
        endpoints = {"source": states[sources], "target": states[targets]}
        return pd.DataFrame(endpoints | {"chance": visits[sources, targets]})

    is_intra_block = (block_id("source") == block_id("target")) & (
        F.col("target") != goal
    )
    block_steps = steps.where(is_intra_block).withColumn("block", block_id("source"))
    visits_df = work.keep(
        block_steps.groupBy("block").applyInPandas(compute_visits, steps.schema)
    )
    exit_steps = steps.where(~is_intra_block)
    return _sum_transitions(
        exit_steps.union(_compose_transitions(visits_df, exit_steps))
    )


def _shortcut_transitions(steps: DataFrame, goal: object, work: Scratch) -> DataFrame:
    """Replace each transition with the two-hop transitions through its target.

    To limit fan-out, a transition is left as is if its target has over twice its source's degree.
    """
    degrees = work.keep(steps.groupBy("source").agg(F.count("*").alias("degree")))
    with_degrees = lookup_join(steps, degrees, ["source"])
    with_degrees = work.keep(
        lookup_join(
            with_degrees, degrees.toDF("target", "onward"), ["target"], "left", steps
        )
    )
    can_shortcut = (F.col("target") != goal) & (
        F.coalesce("onward", F.lit(0)) <= 2 * F.col("degree")
    )
    unchanged = with_degrees.where(~can_shortcut).select(*steps.columns)
    return _sum_transitions(
        unchanged.union(_compose_transitions(with_degrees.where(can_shortcut), steps))
    )


def _compose_transitions(first: DataFrame, second: DataFrame) -> DataFrame:
    joined = lookup_join(first, second.toDF("target", "beyond", "further"), ["target"])
    return joined.selectExpr("source", "beyond AS target", "chance * further AS chance")


def _sum_transitions(steps: DataFrame) -> DataFrame:
    return steps.groupBy("source", "target").agg(F.sum("chance").alias("chance"))
