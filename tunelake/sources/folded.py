"""Merge-on-read tables: upserts are appended, so write cost depends only on batch size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.sources.table import (
    REWRITTEN_FILE_PREFIX,
    Transform,
    Partition,
    Table,
    as_they_are,
)

_FEW_FILES, _MANY_FILES = 8, 1_000


class MergeOnReadTable(Table):
    """A table that may store multiple rows per key and merges them with `combine` on read.

    `combine` must return the same result even if any subset of the rows was already combined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: Transform,
        partition: str = "date_id",
        sort_by: tuple[str, ...] = (),
    ):
        super().__init__(spark, path, schema, partition, sort_by=sort_by)
        self._combine = combine

    def read(self, partitions=None) -> DataFrame:
        """Return the merged row for each key, optionally limited to `partitions`."""
        return self._combine(self.versions(partitions)).select(*self.schema.names)

    def versions(self, partitions=None) -> DataFrame:
        """Return the stored row versions without merging them."""
        return super().read(partitions)

    def upsert(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Upsert rows without rewriting existing files. Idempotent per `batch_id`, if given."""
        self.append(self._combine(rows), batch=batch_id)

    def fold(self, few_files: int = _FEW_FILES) -> set[Partition]:
        """Compact eligible partitions by rewriting their merged rows, and return those partitions.

        A partition is eligible when it has more than `few_files` appended files and they make up
        at least half its bytes, which keeps total compaction cost proportional to the data
        appended. It is also eligible when it has more than `_MANY_FILES` appended files.
        """
        self.recover()
        is_appended = ~F.col("name").startswith(REWRITTEN_FILE_PREFIX)
        appended_count = F.count_if(is_appended)
        appended_bytes = F.sum(F.when(is_appended, F.col("bytes")))
        needs_compaction = (appended_count > _MANY_FILES) | (
            (appended_count > few_files) & (2 * appended_bytes >= F.sum("bytes"))
        )
        partition_flags = (
            self.files().groupBy(self.partition).agg(needs_compaction.alias("pays"))
        )
        partitions_to_compact = self.partitions_of(partition_flags.filter("pays"))
        self.rewrite(partitions_to_compact, as_they_are, purge=True)
        return partitions_to_compact
