"""Graph analysis of sessions: song PageRank and artist community detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.kinds import SONG_KEY
from tunelake.operators.communities import modularity_communities
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import rank_all
from tunelake.operators.sequences import with_next_row
from tunelake.operators.walks import page_rank
from tunelake.workspace import materialize, tidy


@dataclass(frozen=True)
class ListeningGraph:
    """A directed graph with 1-based node IDs and edges weighted by transition count."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, listens: DataFrame) -> "ListeningGraph":
        """Build the song transition graph from listens with a session ID and timestamp."""
        valid_listens = listens.select("sessionId", "ts", *SONG_KEY).dropna()
        nodes = rank_all(valid_listens.select(*SONG_KEY).distinct(), [], SONG_KEY)
        return cls.over(
            listens, materialize(nodes.withColumnRenamed("position", "node"))
        )

    @classmethod
    def over(cls, listens: DataFrame, nodes: DataFrame) -> "ListeningGraph":
        """Build the graph from existing `node` IDs, which also break timestamp ties."""
        join_keys = nodes.drop("node").columns
        valid_listens = listens.select("sessionId", "ts", *join_keys).dropna()
        indexed_listens = lookup_join(valid_listens, nodes, join_keys).select(
            "sessionId", "ts", "node"
        )
        transitions = with_next_row(
            indexed_listens, ["sessionId"], ["ts", "node"], keys_from=valid_listens
        )
        edges = (
            transitions.filter("node != next.node")
            .groupBy(F.col("node").alias("source"), F.col("next.node").alias("target"))
            .agg(F.count("*").alias("weight"))
        )
        return cls(nodes, materialize(edges))

    def undirected(self) -> DataFrame:
        """Return a symmetric edge list with weights summed over both directions."""
        endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        )
        symmetric_edges = self.edges.select(endpoints, "weight")
        return symmetric_edges.groupBy("source", "target").agg(
            F.sum("weight").alias("weight")
        )


@tidy
def flow_ranks(listens: DataFrame) -> DataFrame:
    """Compute each song's PageRank `score` and weighted in-degree in the transition graph."""
    graph = ListeningGraph.of(listens)
    in_weights = (
        graph.edges.groupBy("target").agg(F.sum("weight")).toDF("node", "in_weight")
    )
    return (
        graph.nodes.join(page_rank(graph.nodes.select("node"), graph.edges), "node")
        .join(in_weights, "node", "left")
        .fillna({"in_weight": 0})
        .drop("node")
    )


@tidy
def artist_scenes(listens: DataFrame) -> DataFrame:
    """Detect artist communities, naming each `scene` after its highest-degree (`links`) artist.

    The bipartite artist-session graph is bounded by the number of listens and ignores event order
    and timestamps. An artist who never shares a session forms a singleton community.
    """
    session_artists = materialize(
        listens.select("sessionId", "artist").dropna().distinct()
    )
    labeled_artists = rank_all(
        session_artists.select("artist").distinct(), [], ["artist"]
    )
    nodes = materialize(labeled_artists.withColumnRenamed("position", "node"))
    multi_artist_sessions = (
        session_artists.groupBy("sessionId").count().filter("count > 1")
    )
    # Artist node IDs are positive and session node IDs are negative.
    session_node = F.xxhash64("sessionId").bitwiseOR(-(2**63))
    memberships = lookup_join(
        session_artists, multi_artist_sessions, ["sessionId"], "semi"
    )
    endpoints = F.stack(F.lit(2), "node", session_node, session_node, "node").alias(
        "node", "other"
    )
    indexed_memberships = lookup_join(
        memberships, nodes, ["artist"], keys_from=session_artists
    )
    edges = materialize(indexed_memberships.select(endpoints, F.lit(1).alias("weight")))
    degrees = edges.filter("node > 0").groupBy("node").agg(F.count("*").alias("links"))
    artists = materialize(
        nodes.join(modularity_communities(edges), "node", "left")
        .join(degrees, "node", "left")
        .select("artist", F.coalesce("community", "node").alias("community"), "links")
        .fillna({"links": 0})
    )
    communities = artists.groupBy("community").agg(
        F.min(F.struct(-F.col("links"), "artist"))["artist"].alias("scene"),
        F.count("*").alias("scene_size"),
    )
    labeled_artists = lookup_join(artists, communities, ["community"])
    return labeled_artists.select("artist", "scene", "scene_size", "links")
