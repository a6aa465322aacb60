"""Rewriting the small files that appends leave behind into few large ones."""

from collections.abc import Iterable
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.skew import salt
from tunelake.sources.table import Partition, Table, as_they_are

TARGET_FILE_BYTES = 256 * 2**20


def file_inventory(
    table: Table, partitions: Iterable[Partition] | None = None
) -> DataFrame:
    """`files` and `bytes` of each partition, or of some, without opening a file."""
    totals = F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    return table.files(partitions).groupBy(table.partition).agg(*totals)


def compact(
    table: Table,
    partitions: Iterable[Partition] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[Partition]:
    """Rewrite those of the partitions that have more files than their size calls for; return them.

    The old files are retired only after new ones with the same row counts are in the journal.
    """
    table.recover()
    inventory = file_inventory(table, partitions).collect()
    wanted_files = {
        partition: wanted
        for partition, files, size in inventory
        if files > (wanted := ceil(size / target_bytes))
    }

    def row_counts(rows: DataFrame) -> dict[Partition, int]:
        return dict(rows.groupBy(table.partition).count().collect())

    def check(copy: DataFrame) -> None:
        if row_counts(copy) != row_counts(table.read(wanted_files)):
            raise RuntimeError(
                f"{table.path} changed during compaction; its files are untouched"
            )

    layout = partial(_repartition_by_file_count, table.partition, wanted_files)
    table.rewrite(wanted_files, as_they_are, check=check, layout=layout)
    return set(wanted_files)


def _repartition_by_file_count(
    partition: str, files: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Give each partition its own run of tasks, as long as its number of files."""
    names = F.lit([str(value) for value in files])
    name = F.coalesce(F.col(partition).cast("string"), F.lit(str(None)))
    *starts, total = accumulate(files.values(), initial=0)

    def looked_up(numbers: Iterable[int]) -> Column:
        return F.map_from_arrays(names, F.lit(list(numbers)))[name]

    return rows.repartitionById(
        total, looked_up(starts) + salt(rows, looked_up(files.values()))
    )
