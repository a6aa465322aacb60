"""The song catalog, backed by a Parquet folder or a database table."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.kinds import SONG_ATTRIBUTES
from tunelake.schemas import SONG_FIELDS, TEXT, schema_of
from tunelake.sources.database import Database
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.table import DEFAULT_BUCKETS, Table
from tunelake.workspace import scratch


class Catalog(Protocol):
    """Storage-independent interface that jobs use to access the song catalog."""

    def read(self) -> DataFrame:
        """Read all songs."""

    def for_joins(self) -> AbstractContextManager[DataFrame]:
        """Provide the songs with size statistics so Spark can decide whether to broadcast them."""

    def append(self, songs: DataFrame) -> None:
        """Append songs without checking for existing ids."""


class FolderCatalog:
    """A Parquet catalog bucketed by song_id. A new catalog gets `buckets` partitions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path
        self._buckets = buckets

    @cached_property
    def table(self) -> Table:
        """The writable catalog table.

        Requires a bucketed layout: adding bucket partitions next to unpartitioned files would
        hide those files from readers.
        """
        names = HadoopFileSystem(self.spark).names(self.path)
        if not all(name.startswith(("bucket=", "_", ".")) for name in names):
            raise ValueError(
                f"{self.path} isn't bucketed by song_id, so it can only be read"
            )
        schema = schema_of(*SONG_FIELDS, "bucket", delivery=TEXT, action=TEXT)
        return Table(self.spark, self.path, schema, "bucket")

    def read(self) -> DataFrame:
        """Read all songs. A missing path raises, since an empty catalog would drop every listen."""
        songs = self.spark.read.schema(schema_of(*SONG_FIELDS)).parquet(self.path)
        return songs.select(*SONG_FIELDS)

    def for_joins(self) -> AbstractContextManager[DataFrame]:
        return nullcontext(self.read())

    def append(self, songs: DataFrame) -> None:
        null_merge_cols = dict.fromkeys(("delivery", "action"), F.lit(None).cast(TEXT))
        self.table.append(songs.select("*", self.bucket()).withColumns(null_merge_cols))

    def bucket(self) -> Column:
        """Return the bucket partition for each row's song_id."""
        return self.table.bucket_of("song_id", self._buckets)

    def after_merge(self, delivery: str) -> DataFrame:
        """Return all songs with their merge `action` for `delivery`, the latest one merged."""
        action = F.when(F.col("delivery") == delivery, F.col("action")).otherwise(
            "kept"
        )
        return self.table.read().select(*SONG_FIELDS, action.alias("action"))


class DatabaseCatalog:
    """A catalog in a SQL table. If `query` is set, songs are read from its result instead."""

    def __init__(
        self,
        database: Database,
        table: str,
        split_on: str | None = None,
        query: str | None = None,
    ):
        self.database = database
        self.table = table
        self.split_on = split_on
        self.query = query

    def read(self) -> DataFrame:
        """Read the song columns, cast to lake types. A query must return all columns gold needs."""
        if self.query:
            songs = self.database.query(self.query, self.split_on)
        else:
            songs = self.database.table(self.table, self.split_on)
        available_cols = [
            name for name in SONG_FIELDS if name in map(str.lower, songs.columns)
        ]
        if self.query and (
            missing := [name for name in SONG_ATTRIBUTES if name not in available_cols]
        ):
            raise ValueError(f"the catalog query returns no {', '.join(missing)}")
        return songs.select(
            *(
                songs[name].try_cast(SONG_FIELDS[name]).alias(name)
                for name in available_cols
            )
        )

    @contextmanager
    def for_joins(self) -> Iterator[DataFrame]:
        with scratch(self.database.spark) as workspace:
            yield workspace.keep(self.read())

    def append(self, songs: DataFrame) -> None:
        self.database.append(self.table, songs.select(*SONG_FIELDS))


def open_catalog(
    spark: SparkSession,
    location: str,
    table: str = "songs",
    properties: Mapping[str, str] | None = None,
    split_on: str | None = None,
    query: str | None = None,
) -> Catalog:
    """Open the catalog at a JDBC URL or folder path."""
    if location.startswith("jdbc:"):
        return DatabaseCatalog(
            Database(spark, location, properties), table, split_on, query
        )
    if query:
        raise ValueError("only a catalog in a database can answer a query")
    return FolderCatalog(spark, location)
