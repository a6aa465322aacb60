"""Star schema for listens: a narrow fact table with song, place and device dimensions."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.time import event_day
from tunelake.functions.values import all_not_null
from tunelake.kinds import SONG_KEY
from tunelake.operators.joins import lookup_join
from tunelake.operators.layers import SONG_JOIN_KEYS, with_state_name
from tunelake.operators.ranking import rank_all
from tunelake.schemas import LONG, schema_of
from tunelake.sources.lake import Lake
from tunelake.sources.table import Transform, Partition
from tunelake.workspace import run_concurrently, tidy


class Dimension:
    """Dimension table with one row and surrogate key per natural key. Matching is null-safe."""

    def __init__(
        self, lake: Lake, name: str, natural_key: tuple[str, ...], *attributes: str
    ):
        self.ref = f"{name}_ref"
        schema = schema_of(*natural_key, *attributes, "bucket", **{self.ref: LONG})
        self.table = lake.table(f"star/{name}", schema, "bucket")
        self.columns = (self.ref, *natural_key, *attributes)
        self._natural = F.struct(*natural_key).alias("combination")
        self._buckets = lake.buckets

    @tidy
    def extend(self, listens: DataFrame, enrich: Transform) -> None:
        """Insert new natural keys with sequential surrogate keys. Existing rows never change."""
        self.table.recover()
        existing = self.table.read()
        # `subtract` deduplicates only after its join, so apply `distinct` first to avoid skew.
        new_keys = (
            listens.select(self._natural)
            .distinct()
            .subtract(existing.select(self._natural))
        )
        max_key = existing.agg(F.max(self.ref)).first()[0] or 0
        surrogate_key = (F.col("position") + max_key).alias(self.ref)
        new_rows = rank_all(new_keys, [], ["combination"]).select(
            "combination.*", surrogate_key
        )
        bucket = self.table.bucket_of(self.ref, self._buckets)
        self.table.append(enrich(new_rows).select("*", bucket))

    def with_key(self, rows: DataFrame, listens: DataFrame) -> DataFrame:
        """Add the dimension's surrogate key to `rows`, which are derived from `listens`."""
        key_lookup = self.table.read().select(self._natural, self.ref)
        keyed_df = rows.select("*", self._natural)
        source_keys = listens.select(self._natural)
        return lookup_join(
            keyed_df, key_lookup, ["combination"], keys_from=source_keys
        ).drop("combination")


class ListenStar:
    """The fact and dimension tables under `star/`. A song keeps the id from its first load."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self.dimensions = (
            Dimension(lake, "song", SONG_KEY, "song_id"),
            Dimension(lake, "place", ("city", "state"), "stateName"),
            Dimension(lake, "device", ("userAgent",)),
        )
        foreign_keys = {dimension.ref: LONG for dimension in self.dimensions}
        self._measures = ("ts", "date_id", "level", "duration")
        self.facts = lake.table(
            "star/listens", schema_of(*self._measures, **foreign_keys)
        )

    def load(self, listens: DataFrame, songs: DataFrame, batch_id: str) -> None:
        """Append a fact row for each listen with a non-null `ts`, once per `batch_id`.

        Dimensions load first and insert only missing keys, so an interrupted load is safe to retry.
        """
        if self.facts.has_applied(batch_id):
            return
        listens = listens.filter(all_not_null("ts"))
        song_ids = (
            songs.groupBy(*SONG_JOIN_KEYS)
            .agg(F.min("song_id"))
            .toDF(*SONG_KEY, "song_id")
        )
        enrichments = (
            lambda rows: lookup_join(rows, song_ids, SONG_KEY, "left"),
            lambda rows: with_state_name(rows, self._lake.state_codes()),
            lambda rows: rows,
        )
        jobs = list(zip(self.dimensions, enrichments))
        run_concurrently(
            self._lake.spark, lambda job: job[0].extend(listens, job[1]), jobs
        )
        facts = listens.select("*", event_day())
        for dimension in self.dimensions:
            facts = dimension.with_key(facts, listens)
        self.facts.append_once(facts, batch_id)

    def read(self, days: Collection[Partition] | None = None) -> DataFrame:
        """Return the facts for all or selected days, joined to the three dimensions."""
        joined = facts = self.facts.read(days)
        for dimension in self.dimensions:
            dimension_df = dimension.table.read().drop("bucket")
            joined = lookup_join(joined, dimension_df, [dimension.ref], keys_from=facts)
        dimension_cols = (
            name for dimension in self.dimensions for name in dimension.columns
        )
        return joined.select(*self._measures, *dimension_cols)
