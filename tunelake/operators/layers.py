"""Transformations from typed events to the silver layer, and from silver listens to gold."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import event_day, is_valid_time
from tunelake.functions.values import all_not_null
from tunelake.kinds import (
    GOLD_COLUMNS,
    SONG_KEY,
    SONG_ATTRIBUTES,
    EventKind,
    event_kind,
)
from tunelake.operators.joins import lookup_join
from tunelake.operators.ranking import first_per_group
from tunelake.sources.sizes import fits_broadcast, source_bytes

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

SONG_JOIN_KEYS = ("artist_name", "title")

# A state lookup up to this size is broadcast even when automatic broadcast joins are disabled.
_LOOKUP_BYTES = 2**20


def with_state_name(events: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Add `stateName`, null for an unknown state, without dropping or duplicating events."""
    state_names = state_codes.groupBy(F.trim("stateCode").alias("state")).agg(
        F.min("stateName").alias("stateName")
    )
    if source_bytes(state_codes) <= _LOOKUP_BYTES:
        enriched = events.join(F.broadcast(state_names), "state", "left")
    else:
        enriched = lookup_join(events, state_names, ["state"], "left")
    return enriched.select(*events.columns, "stateName")


def drop_identifiers(events: DataFrame, kind: str | EventKind) -> DataFrame:
    """Drop names, IDs and coordinates, plus the page view song fields that listens also record."""
    kind = event_kind(kind)
    return events.drop(
        *(field for field in kind.fields if field not in kind.silver_fields)
    )


def to_silver(
    events: DataFrame, kind: str | EventKind, state_codes: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Drop identifiers from typed events and add the state name and the event date in `zone`.

    An invalid `ts`, such as one logged in microseconds, gets a null `date_id`.
    """
    enriched = with_state_name(drop_identifiers(events, kind), state_codes)
    return enriched.withColumn("date_id", F.when(is_valid_time(), event_day(zone=zone)))


def rename_to_catalog_columns(listens: DataFrame) -> DataFrame:
    """Rename the artist and song columns to match the catalog schema."""
    return listens.withColumnsRenamed({"artist": "artist_name", "song": "title"})


def get_distinct_song_keys(songs: DataFrame) -> DataFrame:
    """Return the catalog's distinct non-null artist and song pairs, using listen column names."""
    return songs.select(*SONG_JOIN_KEYS).dropna().distinct().toDF(*SONG_KEY)


def join_songs(
    listens: DataFrame, songs: DataFrame, join_fn: Join = lookup_join
) -> DataFrame:
    """Join listens to the catalog on exact artist and title, returning one row per match."""
    listen_cols = [name for name in listens.columns if name not in SONG_KEY]
    joined = join_fn(rename_to_catalog_columns(listens), songs, SONG_JOIN_KEYS)
    return joined.select(*listen_cols, *songs.columns)


def get_unmatched_listens(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the listens with no catalog match, which `join_songs` drops."""
    return lookup_join(listens, get_distinct_song_keys(songs), SONG_KEY, "anti")


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Deduplicate songs by artist and title, keeping the row with the lowest `song_id`."""
    tiebreakers = [
        name for name in SONG_ATTRIBUTES if name not in ("song_id", *SONG_JOIN_KEYS)
    ]
    order = [F.asc_nulls_last(name) for name in ("song_id", *tiebreakers)]
    return first_per_group(
        songs.filter(all_not_null(*SONG_JOIN_KEYS)), SONG_JOIN_KEYS, order
    )


def to_gold(
    silver_listens: DataFrame, songs: DataFrame, join_fn: Join = lookup_join
) -> DataFrame:
    """Enrich silver listens that have a `date_id` with the attributes of each matching song."""
    dated_listens = silver_listens.filter(all_not_null("date_id"))
    return join_songs(dated_listens, songs.select(*SONG_ATTRIBUTES), join_fn).select(
        *GOLD_COLUMNS
    )


def weighted_plays(
    listens: DataFrame,
    songs: DataFrame,
    by: Sequence[Column | str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return listen columns `by` and catalog `attributes` with `plays` and `listening_seconds`.

    A play corresponds to one gold row, but duplicate catalog rows multiply the weights here instead
    of adding rows. If the catalog is too large to broadcast, listens are pre-aggregated before the
    shuffle join.
    """
    valid_listens = rename_to_catalog_columns(listens.filter(all_not_null("ts")))
    song_counts = songs.groupBy(*dict.fromkeys([*SONG_JOIN_KEYS, *attributes])).count()
    weights = {"plays": F.lit(1), "listening_seconds": F.col("duration")}
    if fits_broadcast(song_counts):
        plays = valid_listens.withColumns(weights).select(
            *SONG_JOIN_KEYS, *by, *weights
        )
    else:
        sums = (F.sum(weight).alias(name) for name, weight in weights.items())
        plays = valid_listens.groupBy(*SONG_JOIN_KEYS, *by).agg(*sums)
    return lookup_join(
        plays, song_counts, SONG_JOIN_KEYS, keys_from=valid_listens
    ).select(
        *valid_listens.select(*by).columns,
        *attributes,
        *((F.col(name) * F.col("count")).alias(name) for name in weights),
    )


def count_plays(
    listens: DataFrame,
    songs: DataFrame,
    by: Sequence[Column | str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Sum `plays` and `listening_seconds` for each combination of `by` and `attributes`."""
    plays = weighted_plays(listens, songs, by, attributes)
    *group_cols, count, seconds = plays.columns
    return plays.groupBy(*group_cols).agg(
        F.sum(count).alias(count), F.sum(seconds).alias(seconds)
    )
