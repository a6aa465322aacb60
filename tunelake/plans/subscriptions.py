"""Subscription level history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.values import all_not_null
from tunelake.operators.joins import lookup_join
from tunelake.operators.sequences import with_next_row
from tunelake.schemas import BOOLEAN, INT, LONG, TEXT, schema_of
from tunelake.sources.lake import Lake
from tunelake.workspace import tidy


def build_subscription_periods(changes: DataFrame) -> DataFrame:
    """Return one row per continuous period a user spent on a level. Ties in `ts` take the max level."""
    valid_changes = changes.filter(all_not_null("userId", "ts", "level"))
    deduplicated = valid_changes.groupBy("userId", "ts").agg(
        F.max("level").alias("level")
    )
    with_previous = with_next_row(
        deduplicated, ["userId"], [F.desc("ts")], keys_from=valid_changes
    )
    transitions = with_previous.filter(
        ~F.col("next.level").eqNullSafe(F.col("level"))
    ).drop("next")
    return with_next_row(
        transitions, ["userId"], ["ts"], keys_from=valid_changes
    ).select(
        "userId",
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        "level",
        F.isnull("next").alias("is_current"),
    )


class SubscriptionHistory:
    """A persisted subscription history that handles late-arriving changes.

    The change log is stored alongside the periods: a change that repeats the current level starts
    no new period, but may do so once a late-arriving change is inserted just before it.
    """

    def __init__(self, lake: Lake):
        changes_schema = schema_of("userId", "ts", "level", "bucket")
        periods_schema = schema_of(
            "userId",
            valid_from=LONG,
            valid_to=LONG,
            level=TEXT,
            is_current=BOOLEAN,
            bucket=INT,
        )
        self._changes = lake.table("users/level_changes", changes_schema, "bucket")
        self.table = lake.table("users/subscription_history", periods_schema, "bucket")
        self._buckets = lake.buckets

    @tidy
    def merge(self, changes: DataFrame, batch_id: str) -> None:
        """Append a batch of changes and rebuild the periods of the affected users."""
        valid_changes = changes.filter(all_not_null("userId", "ts", "level"))
        bucket = self._changes.bucket_of("userId", self._buckets)
        valid_changes = valid_changes.select("userId", "ts", "level", bucket)
        self._changes.append_once(valid_changes, batch_id)
        users = valid_changes.select("userId").distinct()
        buckets = self.table.partitions_of(valid_changes)

        def rebuild_periods(existing: DataFrame) -> DataFrame:
            user_changes = lookup_join(
                self._changes.read(buckets), users, ["userId"], "semi"
            )
            rebuilt = build_subscription_periods(user_changes).withColumn(
                "bucket", bucket
            )
            return lookup_join(existing, users, ["userId"], "anti").unionByName(rebuilt)

        self.table.rewrite(buckets, rebuild_periods, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")
