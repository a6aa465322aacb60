"""File-based partitioned tables with recoverable writes.

Spark's writer cannot safely append after a failed run, rewrite partitions it is reading from, or
apply a batch exactly once. To support this, new files are staged in a fresh directory under
`_journal`, alongside a commit plan. Publishing a plan is idempotent, so the next writer completes
any interrupted commit. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable
from contextlib import nullcontext
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.functions.text import preserve_leading_bom
from tunelake.schemas import DATE, INT, LONG, TEXT
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.literals import create_empty_df
from tunelake.sources.sizes import estimate_task_count
from tunelake.sources.writers import unsorted_writes

Partition = date | int | str | None
Transform = Callable[[DataFrame], DataFrame]

# Default number of hash buckets for tables partitioned by ID instead of by date.
DEFAULT_BUCKETS = 16
# File name prefix that marks rewritten files, so streaming readers can skip them.
REWRITTEN_FILE_PREFIX = "part-rewritten"

_PARSERS = {DATE: date.fromisoformat, INT: int, TEXT: str}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, for use as a no-op transform or layout."""
    return rows


class _CommitPlan(NamedTuple):
    """A pending commit: archive or purge the replaced partitions, then move in the staged files."""

    batch: str | None
    replaces: list[str]
    purge: bool = False


class Table:
    """A file-based table with an explicit schema, partitioned by one date, int or string column.

    With `sort_by`, rows are written in sorted order, so filters on those columns skip most of a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str = "date_id",
        file_format: str = "parquet",
        sort_by: Iterable[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition
        self._format = file_format
        self._sort_by = list(sort_by)
        self._files = HadoopFileSystem(spark)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the other partitions' files."""
        return self._load(self.path, partitions)

    def for_counting(self) -> "Table":
        """Return this table configured to answer per-partition counts from Parquet footers.

        Aggregate pushdown requires the DataSource V2 reader, which is enabled in a cloned session
        so that other reads are unaffected.
        """
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.conf.set("spark.sql.sources.useV1SourceList", "text")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return Table(session, self.path, self.schema, self.partition, self._format)

    def files(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """List the partition, `name` and `bytes` of each data file without reading its contents."""
        partition_type = self.schema[self.partition].dataType
        if not (paths := self._paths(self.path, partitions)):
            schema = (
                StructType()
                .add(self.partition, partition_type)
                .add("name", TEXT)
                .add("bytes", LONG)
            )
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(paths, "binaryFile", basePath=self.path).select(
            F.col(self.partition).cast(partition_type),
            F.substring_index("path", "/", -1).alias("name"),
            F.col("length").alias("bytes"),
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `rows`."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def setting(self, name: str, default: object) -> object:
        """Return a persisted table setting, initializing it to `default` on first use."""
        setting_path = f"{self.path}/_settings/{name}.json"
        if not self._files.exists(setting_path):
            self._files.write_note(setting_path, json.dumps(default))
        return json.loads(self._files.read_note(setting_path))

    def bucket_of(self, key: str, num_buckets: int = DEFAULT_BUCKETS) -> Column:
        """Return the hash bucket of `key` as `bucket`. `num_buckets` applies only to new tables."""
        bucket_count = self.setting(
            "buckets", DEFAULT_BUCKETS if self._folders() else num_buckets
        )
        return F.pmod(F.xxhash64(key), F.lit(bucket_count)).cast("int").alias("bucket")

    def append(
        self, rows: DataFrame, layout: Transform | None = None, batch: str | None = None
    ) -> set[Partition]:
        """Append `rows` in an all-or-nothing commit and return the partitions written.

        `layout` overrides the default repartitioning of rows across tasks and output files.
        """
        if self.has_applied(batch):
            return set()
        with self._files.temporary_folder(f"{self.path}/_journal") as entry_dir:
            written = self._write(
                (layout or self._into_files)(rows), f"{entry_dir}/rows"
            )
            self._commit(entry_dir, _CommitPlan(batch, replaces=[]))
        return written

    def append_once(self, rows: DataFrame, batch: str) -> None:
        """Append `rows` idempotently, skipping the write if `batch` is already committed."""
        self.append(rows, batch=batch)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        layout: Transform | None = None,
    ) -> set[Partition]:
        """Overwrite the partitions present in `rows`, which must not be read from this table.

        Any of the given `partitions` that receives no rows is truncated.
        """
        self.recover()
        repartitioned_df = (layout or self._into_files)(rows)
        return self._overwrite(map(self._folder_name, partitions), repartitioned_df)

    def rewrite(
        self,
        partitions: Iterable[Partition],
        transform: Transform,
        batch: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
        layout: Transform | None = None,
        purge: bool = False,
    ) -> None:
        """Rewrite `partitions` by applying `transform` to their rows, once per `batch` if given.

        `check` validates the staged rows before the commit and may raise to abort it. By default,
        rows are written once and the old files are archived in `_retired`. With `purge`, Spark
        overwrites the old files instead, at the cost of writing one new file per partition twice.
        """
        partitions = set(partitions)
        if self.has_applied(batch) or not partitions:
            return
        replaced_dirs = sorted(
            set(map(self._folder_name, partitions)) & self._folders()
        )
        transformed_df = (layout or self._into_files)(transform(self.read(partitions)))
        with self._files.temporary_folder(f"{self.path}/_journal") as entry_dir:
            if (
                unexpected := self._write(
                    transformed_df, f"{entry_dir}/rows", REWRITTEN_FILE_PREFIX
                )
                - partitions
            ):
                raise ValueError(
                    f"the change puts rows into other partitions: {unexpected}"
                )
            if check:
                check(self._load(f"{entry_dir}/rows"))
            self._commit(entry_dir, _CommitPlan(batch, replaced_dirs, purge))

    def merge(
        self,
        rows: DataFrame,
        combine: Transform,
        batch: str | None = None,
        purge: bool = False,
    ) -> set[Partition]:
        """Upsert `rows`, using `combine` to reduce existing and new rows to one row per key."""
        partitions = self.partitions_of(rows)
        self.rewrite(
            partitions, lambda df: combine(df.unionByName(rows)), batch, purge=purge
        )
        return partitions

    def recover(self) -> None:
        """Complete any interrupted commit whose data and plan are already in the journal."""
        for name in self._files.names(f"{self.path}/_journal"):
            entry_dir = f"{self.path}/_journal/{name}"
            if self._files.exists(f"{entry_dir}/plan.json"):
                plan = json.loads(self._files.read_note(f"{entry_dir}/plan.json"))
                self._publish(entry_dir, _CommitPlan(**plan))

    def has_applied(self, batch: str | None) -> bool:
        """Recover any interrupted commit, then return whether `batch` has been committed."""
        self.recover()
        return batch is not None and self._files.exists(self._receipt(batch))

    def _receipt(self, batch: str) -> str:
        return f"{self.path}/_applied/{sha256(batch.encode()).hexdigest()}.json"

    def _commit(self, entry_dir: str, plan: _CommitPlan) -> None:
        self._files.write_note(f"{entry_dir}/plan.json", json.dumps(plan._asdict()))
        self._publish(entry_dir, plan)

    def _publish(self, entry_dir: str, plan: _CommitPlan) -> None:
        if plan.replaces and plan.purge:
            copied_files = self._overwrite_once(entry_dir, plan.replaces)
            self._move_in(f"{entry_dir}/rows", copied_files)
        else:
            self._retire(
                plan.replaces, f"{self.path}/_retired/{entry_dir.rpartition('/')[2]}"
            )
            self._move_in(f"{entry_dir}/rows")
        self._close(entry_dir, plan.batch)

    def _close(self, entry_dir: str, batch: str | None) -> None:
        """Mark the plan as complete and its batch as committed with a single rename."""
        marker_path = (
            f"{entry_dir}/done.json" if batch is None else self._receipt(batch)
        )
        self._files.move(f"{entry_dir}/plan.json", marker_path)

    def _retire(self, partition_dirs: Iterable[str], archive_dir: str) -> None:
        pending = set(partition_dirs) - self._folders(archive_dir)
        self._files.move_all(
            {f"{self.path}/{name}": f"{archive_dir}/{name}" for name in pending}
        )

    def _move_in(self, staging_dir: str, copied_files: Collection[str] = ()) -> None:
        staged_dirs = self._folders(staging_dir)
        existing_dirs = self._folders()
        to_move = list(staged_dirs - existing_dirs)
        for dir_name in staged_dirs & existing_dirs:
            files = (
                f"{dir_name}/{name}"
                for name in self._files.names(f"{staging_dir}/{dir_name}")
            )
            to_move += (file for file in files if file not in copied_files)
        self._files.move_all(
            {f"{staging_dir}/{path}": f"{self.path}/{path}" for path in to_move}
        )

    def _overwrite_once(
        self, entry_dir: str, partition_dirs: Iterable[str]
    ) -> set[str]:
        """Overwrite each partition with its smallest staged file, and return those files.

        The files are recorded in a manifest so that a retry skips the overwrite, which would
        otherwise delete the files moved in since the first attempt.
        """
        staging_dir = f"{entry_dir}/rows"
        manifest_path = f"{entry_dir}/copied.json"
        if not self._files.exists(manifest_path):
            staged_dirs = sorted(self._folders(staging_dir))
            files = [
                f"{name}/{self._files.smallest(f'{staging_dir}/{name}')}"
                for name in staged_dirs
            ]
            self._overwrite(
                partition_dirs,
                self._open(staging_dir, [f"{staging_dir}/{file}" for file in files]),
            )
            self._files.write_note(manifest_path, json.dumps(files))
        return set(json.loads(self._files.read_note(manifest_path)))

    def _overwrite(
        self, partition_dirs: Iterable[str], rows: DataFrame
    ) -> set[Partition]:
        existing_dirs = set(partition_dirs) & self._folders()
        written = self._write(rows, self.path, REWRITTEN_FILE_PREFIX, "overwrite")
        for dir_name in existing_dirs - set(map(self._folder_name, written)):
            self._overwrite_with_nothing(dir_name.removeprefix(f"{self.partition}="))
        return written

    def _overwrite_with_nothing(self, value: str) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips those with no new rows."""
        literal = "NULL" if value == _NULL_PARTITION else f"'{value}'"
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({self.partition} = {literal}) "
            "SELECT * FROM {nothing}",
            table=self.spark.read.load(self.path, self._format, self.schema),
            nothing=create_empty_df(self.spark, self.schema).drop(self.partition),
        )

    def _write(
        self, rows: DataFrame, path: str, prefix: str = "part", mode: str = "error"
    ) -> set[Partition]:
        """Write `rows` and return their partitions, using an Observation to avoid a second scan."""
        rows = rows.select(*self.schema.names)
        if self._sort_by:
            rows = rows.sortWithinPartitions(self.partition, *self._sort_by)
        if self._format == "text":
            rows = rows.withColumn("line", preserve_leading_bom("line"))
        # Cast to string: observed dates are converted through a calendar that omits some days.
        observation = Observation()
        partition_str = F.col(self.partition).cast("string")
        observed_df = rows.observe(
            observation, F.collect_set(F.struct(partition_str)).alias("partitions")
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            "mapreduce.output.basename": prefix,
        }
        with (
            unsorted_writes(rows.sparkSession)
            if estimate_task_count(rows) > 1
            else nullcontext()
        ):
            observed_df.write.save(path, self._format, mode, self.partition, **options)
        parse = _PARSERS[self.schema[self.partition].dataType]
        return {
            None if value is None else parse(value)
            for (value,) in observation.get["partitions"]
        }

    def _into_files(self, rows: DataFrame) -> DataFrame:
        """Repartition so that small partitions produce one file and large ones span many tasks."""
        rows = rows.select(*self.schema.names)
        if estimate_task_count(rows) > 1:
            return rows.hint("rebalance", self.partition)
        # Rebalancing a small batch would leave a single task writing every file sequentially, so
        # distribute the partitions across cores instead.
        is_date = self.schema[self.partition].dataType == DATE
        partition_id = (
            F.unix_date(self.partition) if is_date else F.hash(self.partition)
        )
        return rows.repartitionById(
            self.spark.sparkContext.defaultParallelism, partition_id
        )

    def _load(
        self, root: str, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        return self._open(root, self._paths(root, partitions))

    def _open(self, root: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(basePath=root, lineSep="\n")
        return reader.load(paths, self._format, self.schema).select(*self.schema.names)

    def _paths(self, root: str, partitions: Iterable[Partition] | None) -> list[str]:
        partition_dirs = self._folders(root)
        if partitions is not None:
            partition_dirs &= set(map(self._folder_name, partitions))
        return [f"{root}/{dir_name}" for dir_name in sorted(partition_dirs)]

    def _folders(self, path: str | None = None) -> set[str]:
        names = self._files.names(path or self.path)
        return {name for name in names if name.startswith(f"{self.partition}=")}

    def _folder_name(self, value: Partition) -> str:
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"
