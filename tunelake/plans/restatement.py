"""Propagate catalog updates to the published gold table and its rollup."""

from collections.abc import Collection
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import is_in_days
from tunelake.functions.values import all_not_null
from tunelake.kinds import LISTEN, SONG_KEY, SONG_ATTRIBUTES
from tunelake.operators.joins import (
    Sieve,
    lookup_join,
    bloom_semi_join,
    split_by_bloom_filter,
)
from tunelake.operators.layers import (
    SONG_JOIN_KEYS,
    rename_to_catalog_columns,
    deduplicate_songs,
    to_gold,
)
from tunelake.operators.rollup import hourly_rollup
from tunelake.plans.catalog import latest_deliveries, upsert_catalog
from tunelake.plans.rollups import build_rollup, stale_days
from tunelake.schemas import TEXT
from tunelake.sources.catalog import FolderCatalog
from tunelake.sources.deliveries import parse_deliveries
from tunelake.sources.lake import Lake
from tunelake.sources.sizes import fits_broadcast
from tunelake.sources.table import Transform, Partition, Table, as_they_are
from tunelake.workspace import materialize, tidy

REPORT_COLUMNS = ("date_id", "song_id", "artist_name", "title", "song_hotttnesss")


@tidy
def restate(
    lake: Lake,
    lines: DataFrame,
    catalog: FolderCatalog,
    delivery: str,
    one_match: bool = False,
) -> DataFrame:
    """Upsert a delivery into the catalog and restate gold and the listen rollup to match.

    Only plays whose song key (artist and title) has catalog changes are rejoined and reaggregated,
    and only their day partitions are rewritten. Stale rollup partitions are rebuilt in full.
    Returns `plays_before` and `plays_after`, grouped by `REPORT_COLUMNS`, where the counts differ.
    Gold must already be built for every day in silver.

    The changed keys and previous counts are snapshotted first because the upsert overwrites their
    source data. Each step is idempotent per `delivery`, so a rerun completes an interrupted run.
    """
    batch_id = f"restatement {delivery}"
    catalog.table.recover()
    updates = materialize(
        latest_deliveries(parse_deliveries(lines)).select(*SONG_ATTRIBUTES)
    )
    changed_keys = _get_or_create_snapshot(
        lake, "names", delivery, _find_changed_song_keys(catalog.read(), updates)
    )
    bloom_filter = (
        None
        if fits_broadcast(changed_keys)
        else Sieve.of(changed_keys, SONG_JOIN_KEYS).stored()
    )

    silver = lake.silver(LISTEN)
    gold = lake.gold()
    rollup = lake.rollup(LISTEN)
    gold.recover()
    rollup.recover()
    listens = rename_to_catalog_columns(silver.read().select("date_id", *SONG_KEY))
    join = lookup_join
    if bloom_filter:
        # Both listen joins detect hot keys from this result, which avoids rescanning silver.
        listens = materialize(
            split_by_bloom_filter(listens, changed_keys, SONG_JOIN_KEYS, bloom_filter)[
                0
            ]
        )
        join = partial(lookup_join, keys_from=listens)
    days = silver.partitions_of(
        lookup_join(listens, changed_keys, SONG_JOIN_KEYS, "semi")
    ) - {None}
    stale = stale_days(gold, rollup, days)
    revised = _RevisedPlays(gold.read(days), changed_keys, bloom_filter)
    old_counts = _get_or_create_snapshot(lake, "plays", delivery, revised.counts)

    upsert_catalog(lake, lines, catalog, delivery)
    if gold.has_applied(batch_id):
        # Silver or the catalog may have changed since this batch ran; the rollup must match gold.
        plays = revised.among(gold.read(days))
    else:
        songs = deduplicate_songs(catalog.read()) if one_match else catalog.read()
        candidates, _ = split_by_bloom_filter(
            silver.read(days), changed_keys.toDF(*SONG_KEY), SONG_KEY, bloom_filter
        )
        plays = materialize(
            to_gold(
                candidates,
                bloom_semi_join(songs, changed_keys, SONG_JOIN_KEYS, bloom_filter),
                join,
            )
        )
        _replace_rows(gold, days, revised.others, _rebalance_by_day(plays), batch_id)
    build_rollup(lake, LISTEN, stale, replace=True)
    pending_plays = plays.filter(~is_in_days("date_id", stale))
    hourly_counts = hourly_rollup(pending_plays, LISTEN.dimensions, SONG_JOIN_KEYS)
    _replace_rows(rollup, days - stale, revised.others, hourly_counts, batch_id)

    new_counts = revised.among(rollup.read(days))
    counts = old_counts.select(
        *REPORT_COLUMNS, F.col("count").alias("old"), F.lit(0).alias("new")
    ).union(new_counts.select(*REPORT_COLUMNS, F.lit(0), "count"))
    totals = F.sum("old").alias("plays_before"), F.sum("new").alias("plays_after")
    return (
        counts.groupBy(*REPORT_COLUMNS)
        .agg(*totals)
        .filter("plays_before != plays_after")
    )


class _RevisedPlays:
    """Selects plays with changed song keys from gold partitions or a rollup consistent with them.

    A `bloom_filter` is supplied when the keys are too large to broadcast. The scan that computes
    `counts` then also finds its false positives. If those can be broadcast, a table's rows are
    classified in a single scan without a shuffle.
    """

    def __init__(
        self, gold: DataFrame, changed_keys: DataFrame, bloom_filter: Sieve | None
    ):
        self._names = changed_keys
        self._sieve = bloom_filter
        self._false_hits = None
        if not bloom_filter:
            self.counts = self.among(gold).groupBy(*REPORT_COLUMNS).count()
            return
        candidates = self._sifted(gold)[0].filter(all_not_null(*SONG_JOIN_KEYS))
        counts = materialize(candidates.groupBy(*REPORT_COLUMNS).count())
        candidate_keys = counts.select(*SONG_JOIN_KEYS).distinct()
        false_positives = materialize(
            candidate_keys.join(changed_keys, list(SONG_JOIN_KEYS), "anti")
        )
        self.counts = lookup_join(counts, false_positives, SONG_JOIN_KEYS, "anti")
        if fits_broadcast(false_positives):
            self._false_hits = false_positives

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a changed song key."""
        if self._false_hits:
            return self._sifted(rows)[0]
        return bloom_semi_join(rows, self._names, SONG_JOIN_KEYS, self._sieve)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows with an unchanged or null song key."""
        if not self._sieve:
            return lookup_join(rows, self._names, SONG_JOIN_KEYS, "anti")
        candidates, unmatched = self._sifted(rows)
        if self._false_hits:
            return unmatched
        return unmatched.unionByName(
            _rebalance_by_day(
                lookup_join(candidates, self._names, SONG_JOIN_KEYS, "anti")
            )
        )

    def _sifted(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_by_bloom_filter(
            rows, self._names, SONG_JOIN_KEYS, self._sieve, self._false_hits
        )


def _replace_rows(
    table: Table,
    days: Collection[Partition],
    retain: Transform,
    rows: DataFrame,
    batch_id: str,
) -> None:
    """Rewrite `days` with `rows` plus the existing rows that `retain` selects, left unshuffled."""
    table.rewrite(
        days, lambda df: retain(df).unionByName(rows), batch_id, layout=as_they_are
    )


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "date_id")


def _find_changed_song_keys(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Return song keys that gain or lose a catalog row, comparing only the columns used in gold."""
    replaced = lookup_join(songs, updates.select("song_id"), ["song_id"], "semi")
    changes = replaced.select(*SONG_ATTRIBUTES, F.lit(-1).alias("rows")).union(
        updates.select(*SONG_ATTRIBUTES, F.lit(1))
    )
    net_changes = (
        changes.groupBy(*SONG_ATTRIBUTES)
        .agg(F.sum("rows").alias("rows"))
        .filter("rows != 0")
    )
    return net_changes.select(*SONG_JOIN_KEYS).dropna().distinct()


def _get_or_create_snapshot(
    lake: Lake, name: str, delivery: str, rows: DataFrame
) -> DataFrame:
    """Persist `rows` on the first run for `delivery` and return that snapshot on every run."""
    tag = f"d{sha256(delivery.encode()).hexdigest()[:32]}"
    tagged = rows.withColumn("delivery", F.lit(tag).cast(TEXT))
    table = lake.table(f"restatements/{name}", tagged.schema, "delivery")
    table.append_once(tagged, delivery)
    return table.read([tag]).drop("delivery")
