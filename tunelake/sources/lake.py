"""Storage layout of the lake's tables.

<root>/bronze/kind=<kind>/arrival_day=<day>/    raw log lines
<root>/silver/<kind>/date_id=<day>/             typed events without identifiers
<root>/gold/listen/date_id=<day>/               listens enriched with song attributes
<root>/rollups/<name>/date_id=<day>/            counts by hour and dimensions
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.functions.text import is_blank
from tunelake.kinds import GOLD_COLUMNS, KINDS, LISTEN, EventKind, event_kind
from tunelake.schemas import DATE, LONG, dimension_type, schema_of
from tunelake.sources.folded import MergeOnReadTable
from tunelake.sources.json_lines import parse_events
from tunelake.sources.silver import SilverTable
from tunelake.sources.states import read_state_codes, us_state_codes
from tunelake.sources.table import DEFAULT_BUCKETS, Transform, Table


class Lake:
    """Access to the tables under one root folder, on any file system that Spark supports.

    Tables keyed by id are created with `buckets` partitions; the count is fixed after creation.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        state_codes_path: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        if not root:
            raise ValueError("the lake needs a root folder")
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_codes_path = state_codes_path
        self.buckets = buckets

    def table(
        self, name: str, schema: StructType, partition: str = "date_id", **table_options
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition, **table_options
        )

    def folded_table(
        self, name: str, schema: StructType, combine: Transform, **table_options
    ) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark, f"{self.root}/{name}", schema, combine, **table_options
        )

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream}"

    def state_codes(self) -> DataFrame:
        """Return the state code lookup from the configured CSV file, defaulting to US states."""
        if self.state_codes_path is None:
            return us_state_codes(self.spark)
        return read_state_codes(self.spark, self.state_codes_path)

    def bronze(self, kind: str | EventKind) -> Table:
        path = f"{self.root}/bronze/kind={event_kind(kind).name}"
        return Table(
            self.spark, path, schema_of("line", "arrival_day"), "arrival_day", "text"
        )

    def bronze_lines(self) -> DataFrame:
        """Return `kind`, `arrival_day` and `line` for every non-blank bronze line."""
        logs = (
            self.bronze(kind).read().withColumn("kind", F.lit(kind.name))
            for kind in KINDS
        )
        lines = reduce(DataFrame.unionByName, logs).filter(~is_blank("line"))
        return lines.select("kind", "arrival_day", "line")

    def bronze_events(
        self, kind: str | EventKind, arrival_days: Collection[date] | None = None
    ) -> DataFrame:
        """Return one log's typed events, including identifiers, as input for reports and models."""
        return parse_events(self.bronze(kind).read(arrival_days), kind)

    def silver(self, kind: str | EventKind) -> SilverTable:
        """Return a kind's silver table. Reloads use `arrival_day` to find the rows to replace."""
        kind = event_kind(kind)
        schema = schema_of(*kind.silver_columns, "arrival_day")
        return SilverTable(self.spark, f"{self.root}/silver/{kind.name}", schema)

    def gold(self) -> Table:
        return self.table("gold/listen", schema_of(*GOLD_COLUMNS))

    def held_listens(self) -> Table:
        """Return the holding table for unmatched listens whose song is not yet in the catalog."""
        return self.table("holding/listen", schema_of(*LISTEN.silver_columns))

    def rollup(self, kind: str | EventKind, name: str | None = None) -> Table:
        kind = event_kind(kind)
        dimensions = {
            dimension: dimension_type(dimension) for dimension in kind.dimensions
        }
        schema = schema_of("event_hour", **dimensions, count=LONG, date_id=DATE)
        return self.table(f"rollups/{name or kind.name + '_hourly'}", schema)
