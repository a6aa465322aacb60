"""Snapshots of the service's logs and catalog, stored as Parquet tables in one folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.kinds import AUTH, KINDS, LISTEN, PAGE_VIEW, STATUS_CHANGE, EventKind
from tunelake.schemas import SONG_FIELDS, schema_of

TABLES = {
    "auth_events": schema_of(*AUTH.fields, "tag", "received_ts"),
    "listen_events": schema_of(*LISTEN.fields, "tag", "received_ts"),
    "page_view_events": schema_of(*PAGE_VIEW.fields, "tag", "received_ts"),
    "status_change_events": schema_of(
        *STATUS_CHANGE.fields, "auth", "tag", "received_ts"
    ),
    "log_lines": schema_of("line_id", "kind", "log_dir", "received_ts", "line"),
    "songs": schema_of(*SONG_FIELDS),
    "song_csv_lines": schema_of("line_id", "file_name", "line"),
    "state_codes": schema_of("stateCode", "stateName"),
}


class Snapshot:
    """Reads `<folder>/<table>.parquet` with the table's declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table_name]).parquet(self.path(table_name))

    def events(self, kind: EventKind) -> DataFrame:
        return self.table(f"{kind.name}_events")

    def all_events(self, *columns: str) -> DataFrame:
        """Union the given shared columns of all four event tables, adding each row's `kind`."""
        tagged_dfs = (
            self.events(k).select(F.lit(k.name).alias("kind"), *columns) for k in KINDS
        )
        return reduce(DataFrame.unionByName, tagged_dfs)

    def logins(self) -> DataFrame:
        return self.events(AUTH)

    def listens(self) -> DataFrame:
        return self.events(LISTEN)

    def page_views(self) -> DataFrame:
        return self.events(PAGE_VIEW)

    def level_changes(self) -> DataFrame:
        return self.events(STATUS_CHANGE)

    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    def songs(self) -> DataFrame:
        return self.table("songs")

    def song_csv_lines(self) -> DataFrame:
        return self.table("song_csv_lines")

    def state_codes(self) -> DataFrame:
        return self.table("state_codes")
