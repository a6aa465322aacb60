"""Song and artist co-occurrence within accounts and sessions."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.kinds import SONG_KEY
from tunelake.operators.cooccurrence import top_partners
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import rank_all
from tunelake.operators.similarity import find_similar_sets
from tunelake.operators.skew import repartition_for_fanout
from tunelake.workspace import materialize, tidy

_ARTISTS_PER_TASK = 64


@tidy
def lookalike_accounts(
    listens: DataFrame, threshold: float = 0.5, least_songs: int = 10
) -> DataFrame:
    """Find account pairs whose songs have high Jaccard similarity, a sign of play-count fraud."""
    user_songs = listens.select("userId", *SONG_KEY).dropna()
    pairs = find_similar_sets(user_songs, "userId", SONG_KEY, threshold, least_songs)
    return pairs.toDF("user_a", "user_b", "shared_songs", "jaccard")


@tidy
def session_companions(listens: DataFrame, top: int = 10) -> DataFrame:
    """Return each song's top co-occurring songs by shared sessions, with cosine similarity."""
    session_songs = materialize(
        listens.select("sessionId", *SONG_KEY).dropna().distinct()
    )
    repeated_songs = (
        session_songs.groupBy(*SONG_KEY)
        .agg(F.count("*").alias("sessions"))
        .filter("sessions > 1")
    )
    # Integer IDs are cheaper to pair than names. Assigning them in name order preserves tie-breaking.
    songs = materialize(
        rank_all(repeated_songs, [], SONG_KEY).withColumnRenamed("position", "item")
    )
    session_items = lookup_join(session_songs, songs, SONG_KEY).select(
        F.col("sessionId").alias("group"), "item"
    )

    other_songs = songs.toDF("other_artist", "other_song", "other_sessions", "other")
    top_pairs = materialize(top_partners(session_items, top))
    song_pairs = lookup_join(top_pairs, other_songs, ["other"]).join(songs, "item")
    cosine = F.col("shared") / F.sqrt(
        F.col("sessions").cast("double") * F.col("other_sessions")
    )
    return song_pairs.select(
        *SONG_KEY,
        "position",
        "other_artist",
        "other_song",
        F.col("shared").alias("shared_sessions"),
        cosine.alias("cosine"),
    )


@tidy
def artist_sets(
    listens: DataFrame, largest: int = 4, least_sessions: int = 5, one_in: int = 1_000
) -> DataFrame:
    """Mine frequent itemsets of two to `largest` artists, treating each session as a basket.

    An itemset must occur in at least `least_sessions` sessions and 1 / `one_in` of all sessions.
    As in Apriori, only frequent itemsets are extended, which limits the cost of long sessions.
    """
    session_artists = materialize(
        listens.select("sessionId", "artist").dropna().distinct()
    )
    session_count = session_artists.select("sessionId").distinct().count()
    min_support_count = max(least_sessions, ceil(session_count / one_in))

    # At most `one_in` * (mean artists per session) artists are frequent, which bounds basket size.
    candidates = session_artists.withColumn("others", F.array().cast("array<string>"))
    frequent_itemsets = []
    for size in range(1, largest + 1):
        counts = candidates.groupBy("others", "artist").agg(
            F.count("*").alias("baskets")
        )
        frequent_itemsets.append(
            materialize(counts.filter(F.col("baskets") >= min_support_count))
        )
        if size < largest:
            candidates = _generate_candidate_itemsets(
                lookup_join(
                    candidates, frequent_itemsets[-1], ["others", "artist"], "semi"
                )
            )
    return (
        reduce(DataFrame.union, frequent_itemsets)
        .filter("size(others) > 0")
        .select(
            F.array_append("others", F.col("artist")).alias("artists"),
            (F.size("others") + 1).alias("set_size"),
            "baskets",
            (F.col("baskets") / max(session_count, 1)).alias("support"),
        )
    )


def _generate_candidate_itemsets(session_itemsets: DataFrame) -> DataFrame:
    """Merge each pair of a session's frequent itemsets that differ only in their last `artist`.

    Long suffix lists are chunked and repartitioned to spread the pairwise explode across tasks.
    """
    prefix_groups = session_itemsets.groupBy("sessionId", "others").agg(
        F.sort_array(F.collect_list("artist")).alias("lasts")
    )
    prefix_groups = materialize(prefix_groups.filter("size(lasts) > 1"))
    chunk_starts = F.explode(
        F.sequence(F.lit(1), F.size("lasts"), F.lit(_ARTISTS_PER_TASK))
    )
    chunk_artists = F.posexplode(F.slice("lasts", "start", _ARTISTS_PER_TASK)).alias(
        "index", "first"
    )
    remaining_artists = F.slice(
        "lasts", F.col("start") + F.col("index") + 1, F.size("lasts")
    )
    chunks = repartition_for_fanout(
        prefix_groups.withColumn("start", chunk_starts), "sessionId", "others", "start"
    )
    prefix = F.array_append("others", F.col("first")).alias("others")
    return chunks.select("*", chunk_artists).select(
        "sessionId", prefix, F.explode(remaining_artists).alias("artist")
    )
