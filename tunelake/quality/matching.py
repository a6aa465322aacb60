"""Diagnostics for listens dropped or duplicated by the gold join, and suggested catalog fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import normalize_name
from tunelake.functions.time import event_day
from tunelake.functions.values import all_not_null
from tunelake.kinds import SONG_KEY
from tunelake.operators.components import connected_components
from tunelake.operators.joins import lookup_join
from tunelake.operators.layers import (
    SONG_JOIN_KEYS,
    rename_to_catalog_columns,
    get_distinct_song_keys,
    with_state_name,
)
from tunelake.operators.ranking import first_per_group
from tunelake.operators.spelling import find_fuzzy_matches
from tunelake.workspace import materialize, tidy


def reconcile_layer_counts(
    listens: DataFrame, songs: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Reconcile daily silver and gold row counts, reporting unmatched rows and join fan-out."""
    enriched = with_state_name(
        rename_to_catalog_columns(listens.filter(all_not_null("ts"))), state_codes
    )
    listen_counts = enriched.groupBy(event_day(), *SONG_JOIN_KEYS).agg(
        F.count("*").alias("rows"), F.count_if(F.isnull("stateName")).alias("unnamed")
    )
    catalog_counts = songs.groupBy(*SONG_JOIN_KEYS).count()
    row_count = F.col("rows")
    match_count = F.coalesce("count", F.lit(0))
    return (
        listen_counts.join(catalog_counts, list(SONG_JOIN_KEYS), "left")
        .groupBy("date_id")
        .agg(
            F.sum(row_count).alias("silver_rows"),
            F.sum(F.when(match_count == 0, row_count).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.sum(F.when(match_count > 1, row_count).otherwise(0)).alias(
                "multiplied_rows"
            ),
            F.sum(row_count * F.greatest(match_count - 1, F.lit(0))).alias(
                "extra_rows"
            ),
            F.sum(row_count * match_count).alias("gold_rows"),
            F.sum("unnamed").alias("unnamed_state_rows"),
        )
    )


def _find_unmatched_songs(listens: DataFrame, songs: DataFrame) -> DataFrame:
    listen_counts = listens.groupBy(*SONG_KEY).agg(F.count("*").alias("listens"))
    return materialize(
        lookup_join(
            listen_counts, get_distinct_song_keys(songs), SONG_KEY, "anti", listens
        )
    )


def diagnose_unmatched_songs(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Return songs with no catalog match, along with their listen counts and likely `cause`."""
    normalized_cols = {
        "tidy_artist": normalize_name("artist"),
        "tidy_song": normalize_name("song"),
    }
    catalog = songs.select(
        normalize_name("artist_name").alias("tidy_artist"),
        normalize_name("title").alias("tidy_song"),
    )
    known_songs = catalog.distinct().withColumn("known_song", F.lit(True))
    known_artists = (
        catalog.select("tidy_artist").distinct().withColumn("known_artist", F.lit(True))
    )
    unmatched = _find_unmatched_songs(listens, songs).withColumns(normalized_cols)
    unmatched = lookup_join(unmatched, known_songs, list(normalized_cols), "left")
    unmatched = lookup_join(unmatched, known_artists, ["tidy_artist"], "left")
    cause = (
        F.when(~all_not_null(*SONG_KEY), "missing_name")
        .when(F.col("known_song"), "spelling")
        .when(F.col("known_artist"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return unmatched.select(*SONG_KEY, "listens", cause.alias("cause"))


@tidy
def closest_listings(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the closest catalog entry for each unmatched song.

    Either the artist or the title must match exactly, and the other within an edit distance of 2.
    """
    unmatched = _find_unmatched_songs(listens.filter(all_not_null(*SONG_KEY)), songs)
    catalog_keys = get_distinct_song_keys(songs)
    same_artist = find_fuzzy_matches(
        unmatched, catalog_keys, "artist", "song"
    ).withColumns({"artist_name": F.col("artist"), "title": F.col("match")})
    same_title = find_fuzzy_matches(
        unmatched, catalog_keys, "song", "artist"
    ).withColumns({"artist_name": F.col("match"), "title": F.col("song")})
    candidates = same_artist.unionByName(same_title)
    best_matches = first_per_group(candidates, SONG_KEY, ["distance", *SONG_JOIN_KEYS])
    return best_matches.select(*SONG_KEY, *SONG_JOIN_KEYS, "distance", "listens")


@tidy
def song_identities(songs: DataFrame) -> DataFrame:
    """Map each `song_id` to its `canonical_id`, the minimum id in its connected component.

    Two ids are connected when they share a normalized artist name and title.
    """
    normalized_cols = {name: F.lower(F.trim(name)) for name in SONG_JOIN_KEYS}
    catalog = (
        songs.filter(all_not_null("song_id"))
        .select("song_id", *SONG_JOIN_KEYS)
        .withColumns(normalized_cols)
    )
    # Linking each id to the minimum id for its key gives the same components as linking all pairs.
    min_ids = catalog.groupBy(*SONG_JOIN_KEYS).agg(F.min("song_id").alias("leader"))
    edges = lookup_join(catalog, min_ids, SONG_JOIN_KEYS).select("song_id", "leader")
    components = connected_components(edges).toDF("song_id", "canonical_id")

    cluster_sizes = components.groupBy("canonical_id").agg(
        F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(components, cluster_sizes, ["canonical_id"])
    return (
        catalog.select("song_id")
        .distinct()
        .join(clustered, "song_id", "left")
        .select(
            "song_id",
            F.coalesce("canonical_id", "song_id").alias("canonical_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
