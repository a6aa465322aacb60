"""Song embeddings learned from play order within sessions."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.discovery.flows import ListeningGraph
from tunelake.kinds import SONG_KEY
from tunelake.workspace import materialize, tidy

# ALS confidence (alpha) for observed pairs relative to unobserved ones, and the L2 penalty.
_CONFIDENCE = 20.0
_REG_PARAM = 0.5


@tidy
def song_vectors(
    listens: DataFrame, dimensions: int = 16, sweeps: int = 6
) -> DataFrame:
    """Return a unit `vector` per song. Songs played next to the same songs get similar vectors.

    The matrix of adjacent plays is factorized with implicit ALS, which keeps the factors
    distributed regardless of catalog size. `contexts` is the number of adjacent plays a vector
    was trained on; songs with none get the zero vector.
    """
    graph = ListeningGraph.of(listens)
    edges = materialize(graph.undirected())
    context_counts = (
        edges.groupBy("source").agg(F.sum("weight")).toDF("node", "contexts")
    )
    songs = graph.nodes.join(context_counts, "node", "left").fillna({"contexts": 0})
    vector = F.array_repeat(F.lit(0.0).cast("float"), dimensions)
    if not edges.isEmpty():
        songs = songs.join(
            _fit_normalized_factors(edges, dimensions, sweeps), "node", "left"
        )
        vector = F.coalesce("vector", vector)
    return songs.select(*SONG_KEY, "contexts", vector.alias("vector"))


def _fit_normalized_factors(
    edges: DataFrame, dimensions: int, sweeps: int
) -> DataFrame:
    als = ALS(
        rank=dimensions,
        maxIter=sweeps,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        regParam=_REG_PARAM,
        seed=0,
    ).setNumBlocks(edges.sparkSession.sparkContext.defaultParallelism)
    ratings = edges.select("source", "target", F.log1p("weight")).toDF(
        "user", "item", "rating"
    )
    l2_norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    factors = (
        als.fit(ratings).userFactors.withColumn("length", l2_norm).filter("length > 0")
    )
    unit_vector = F.transform("features", lambda x: (x / F.col("length")).cast("float"))
    return materialize(
        factors.select(F.col("id").alias("node"), unit_vector.alias("vector"))
    )
