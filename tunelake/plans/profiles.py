"""Maintain each user's latest attributes from batches that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions.values import all_not_null
from tunelake.schemas import LONG, schema_of
from tunelake.sources.lake import Lake

ATTRIBUTES = ("level", "city", "state", "gender", "registration")


class UserProfiles:
    """User profile table that stores each attribute with its event time and keeps the latest.

    Late-arriving rows never overwrite newer values, and replaying a batch is idempotent.
    """

    def __init__(self, lake: Lake):
        attribute_schemas = {name: schema_of("ts", name) for name in ATTRIBUTES}
        schema = schema_of(
            "userId", "bucket", first_ts=LONG, last_ts=LONG, **attribute_schemas
        )
        self.table = lake.folded_table(
            "users/profiles", schema, _merge_latest_attributes, partition="bucket"
        )
        self._buckets = lake.buckets

    def upsert(self, events: DataFrame) -> None:
        updates = events.filter(all_not_null("userId", "ts")).select(
            "userId",
            self.table.bucket_of("userId", self._buckets),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            *(
                F.when(all_not_null(name), F.struct("ts", name)).alias(name)
                for name in ATTRIBUTES
            ),
        )
        self.table.upsert(updates)
        self.table.fold()

    def read(self) -> DataFrame:
        values = (F.col(name)[name].alias(name) for name in ATTRIBUTES)
        return self.table.read().select("userId", "first_ts", "last_ts", *values)


def _merge_latest_attributes(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("userId", "bucket").agg(
        F.min("first_ts").alias("first_ts"),
        *(F.max(name).alias(name) for name in ("last_ts", *ATTRIBUTES)),
    )
