"""Community detection on a weighted graph using the Louvain method (Blondel et al., 2008).

Each node moves to the neighboring community with the highest modularity gain; each community is
then collapsed into one node and the process repeats. Unlike plain label propagation, this doesn't
let a hub absorb the whole graph into its own community.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import HotKeys
from tunelake.sources.sizes import fits_broadcast, shuffle_partitions
from tunelake.workspace import Scratch, cached, materialize, scratch


def modularity_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign each `node` to a `community`.

    `edges` must have two node columns and a weight column, with each edge in both directions.
    Iteration stops when neither node moves nor community merges improve modularity by `tolerance`.
    """
    edges = edges.toDF("node", "other", "weight")
    with scratch(edges.sparkSession) as workspace:
        graph = _Graph(edges, workspace)
        labels, gain = graph.improve(graph.singletons(), tolerance)
        while gain >= tolerance:
            coarse = _Graph(
                workspace.keep(_aggregate_community_edges(edges, labels)), workspace
            )
            coarse_labels, gain = coarse.improve(coarse.singletons(), tolerance)
            merges = coarse_labels.select("node", "community").toDF(
                "community", "merged"
            )
            joined = lookup_join(labels, merges, ["community"])
            labels = workspace.keep(
                joined.withColumn("community", F.col("merged")).drop("merged")
            )
        # Refine on the original graph so that nodes misassigned by an early merge can still move.
        labels, _ = graph.improve(labels, tolerance)
        return materialize(labels.select("node", "community"))


def _aggregate_community_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in ("node", "other"):
        endpoint_labels = labels.select("node", "community").toDF(endpoint, "community")
        relabeled = lookup_join(relabeled, endpoint_labels, [endpoint], keys_from=edges)
        relabeled = relabeled.drop(endpoint).withColumnRenamed("community", endpoint)
    return relabeled.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _is_active_in_sweep(sweep: int) -> Column:
    """Skip a hash-selected quarter of the nodes after the first sweep to break oscillations."""
    return F.lit(sweep == 0) | (F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(4)) > 0)


class _Graph:
    """A materialized edge list. Label DataFrames have `node`, `degree` and `community` columns."""

    def __init__(self, edges: DataFrame, workspace: Scratch):
        degrees = edges.groupBy("node").agg(
            F.sum("weight").cast("double").alias("degree")
        )
        # A zero-weight self-loop keeps each node's current community among its candidates.
        loops = degrees.withColumns({"other": F.col("node"), "weight": F.lit(0)})
        links = lookup_join(
            edges.filter("node != other"), degrees, ["node"]
        ).unionByName(loops)
        total_degree = F.sum(F.when(F.col("node") == F.col("other"), F.col("degree")))
        self._links, metrics = workspace.measure(links, total=total_degree)
        self._total = metrics["total"] or 1.0
        self._work = workspace
        self._is_small = fits_broadcast(self._links)
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        self._hubs = None if self._is_small else HotKeys(self._links, ["node"])

    def singletons(self) -> DataFrame:
        return self._links.filter("node = other").selectExpr(
            "node", "degree", "node AS community"
        )

    def improve(self, labels: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
        """Run the local moving phase and return the best labels and their modularity gain.

        Stops when no node has a better community, or a sweep's moves gain less than `tolerance`.
        """
        best_labels, scores, moves = labels, [], 0
        with self._placed_links() as links:
            for sweep in count():
                updated, metrics = self._work.measure(
                    self._moved(self._options(links, labels), sweep),
                    score=F.sum("share"),
                    restless=F.count_if("restless"),
                    moves=F.count_if(F.col("restless") & _is_active_in_sweep(sweep)),
                )
                scores.append(metrics["score"] or 0.0)
                if scores[-1] == max(scores):
                    best_labels = labels
                if not metrics["restless"] or (
                    moves and scores[-1] - scores[-2] < tolerance
                ):
                    return best_labels, max(scores) - scores[0]
                labels, moves = (
                    updated.select("node", "degree", "community"),
                    metrics["moves"],
                )

    def _parts(self) -> Column:
        """Return the number of salt buckets for each `node`'s edges."""
        return self._hubs.parts() if self._hubs else F.lit(1)

    @contextmanager
    def _placed_links(self) -> Iterator[DataFrame]:
        """Yield salted `node`-to-`neighbor` edges, shuffled at most once for all sweeps."""
        links = self._links.selectExpr(
            "other AS node", "node AS neighbor", "degree", "weight"
        )
        links = links.withColumn("part", F.pmod(F.hash("neighbor"), self._parts()))
        if self._is_small:
            yield links
            return
        num_tasks = shuffle_partitions(links.sparkSession)
        shuffled = links.repartition(num_tasks, "node", "part").sortWithinPartitions(
            "node", "part"
        )
        with cached(shuffled):
            # Spark only reuses a cached DataFrame's partitioning once it is fully materialized.
            shuffled.count()
            yield shuffled

    def _options(self, links: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each node's candidate communities.

        `pull` is the node's total edge weight to a community, and `own` flags its current one.
        """
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        enriched = lookup_join(
            labels.select("node", "community"), volumes, ["community"]
        )
        salted = enriched.withColumn(
            "part", F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )
        messages = links.join(
            F.broadcast(salted) if self._is_small else salted, ["node", "part"]
        )
        messages = messages.selectExpr(
            "neighbor AS node",
            "degree",
            "community",
            "volume",
            "weight",
            "node = neighbor AS own",
        )

        def sum_weights(df: DataFrame) -> DataFrame:
            return df.groupBy("node", "degree", "community", "volume").agg(
                F.sum("weight").alias("pull"), F.count_if("own").alias("own")
            )

        # Non-hub nodes need only one shuffle. Hub messages are pre-aggregated to avoid skew.
        if not self._hubs:
            return sum_weights(messages.repartition("node"))
        non_hub_messages = messages.filter(~self._hubs.is_hot()).repartition("node")
        return sum_weights(non_hub_messages).union(
            sum_weights(messages.filter(self._hubs.is_hot()))
        )

    def _moved(self, candidates: DataFrame, sweep: int) -> DataFrame:
        """Return the next labels, with each node's `share` of the current labels' modularity."""
        degree = F.col("degree")
        volume = F.col("volume")
        is_own = F.col("own") == 1
        gain = F.col("pull") - degree * (volume - F.col("own") * degree) / self._total
        score = F.struct(gain, "own", "community")
        # Two singletons moving at once would just swap labels, so only the smaller one may move.
        is_singleton = F.bool_or(is_own & (volume == degree))
        is_larger = (volume > degree) | (
            (volume == degree) & (F.col("community") > F.col("node"))
        )
        best = F.when(is_singleton, F.max(F.when(is_own | is_larger, score))).otherwise(
            F.max(score)
        )
        current = F.max_by("community", "own")
        community = F.when(_is_active_in_sweep(sweep), best["community"]).otherwise(
            current
        )
        share = (
            F.sum(F.when(is_own, F.col("pull") - degree * volume / self._total))
            / self._total
        )
        return candidates.groupBy("node", "degree").agg(
            community.alias("community"),
            share.alias("share"),
            (best["own"] == 0).alias("restless"),
        )
