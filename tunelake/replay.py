"""Replays a snapshot into a fresh lake, so that any job can be run on archived data.

Replay only stages rows in the layout a job expects in production: log files, catalog deliveries,
daily bronze partitions or batches in arrival order.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import date
from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.text import preserve_leading_bom
from tunelake.functions.time import arrival_day
from tunelake.kinds import LISTEN, EventKind
from tunelake.operators.layers import to_gold, to_silver
from tunelake.operators.sequences import with_running_aggregate, time_slice
from tunelake.operators.skew import salt
from tunelake.sources.catalog import FolderCatalog
from tunelake.sources.deliveries import read_deliveries
from tunelake.sources.files import HadoopFileSystem
from tunelake.sources.lake import Lake
from tunelake.sources.sizes import source_bytes
from tunelake.sources.snapshot import Snapshot
from tunelake.sources.states import write_state_codes
from tunelake.sources.table import Partition, Table, as_they_are
from tunelake.workspace import new_folder

_TASK_BYTES = 32 * 2**20


class Replay:
    """Loads snapshot data into a new, empty lake in the shared folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Snapshot(spark, data_dir)
        root = new_folder(spark, "lake")
        self.lake = Lake(spark, root, f"{root}/state_codes.csv")
        self.inbox = f"{root}/inbox"

    @cached_property
    def catalog(self) -> FolderCatalog:
        """The snapshot's song catalog, intended for read-only use."""
        return FolderCatalog(self.spark, self.data.path("songs"))

    def store_state_codes(self) -> None:
        write_state_codes(self.data.state_codes(), self.lake.state_codes_path)

    def log_lines(self, kind: EventKind) -> DataFrame:
        lines = self.data.log_lines().filter(F.col("kind") == kind.name)
        return lines.select("line", "received_ts", arrival_day())

    def store_log_lines(self, kind: EventKind) -> set[Partition]:
        """Append a log's lines to bronze and return the arrival-day partitions written."""
        return self.lake.bronze(kind).append(self.log_lines(kind))

    def store_events(self, kind: EventKind) -> Table:
        """Write typed events, including identifiers, to a table partitioned by arrival day."""
        events = self.data.events(kind).select("*", arrival_day())
        table = self.lake.table(
            f"bronze_events/kind={kind.name}", events.schema, "arrival_day"
        )
        table.append(events)
        return table

    def silver_rows(
        self, kind: EventKind, events: DataFrame | None = None
    ) -> DataFrame:
        """Transform `events` to silver rows, defaulting to the snapshot's typed events."""
        events = self.data.events(kind) if events is None else events
        return to_silver(
            events.select(*kind.fields, arrival_day()), kind, self.data.state_codes()
        )

    def store_silver(self, kind: EventKind) -> set[Partition]:
        """Append typed events to silver and return the event-day partitions written."""
        rows = self.silver_rows(kind)
        # Skip repartitioning for large logs: each input task has enough rows for its own files.
        layout = as_they_are if source_bytes(rows) > _TASK_BYTES else None
        return self.lake.silver(kind).append(rows, layout)

    def store_gold(self) -> set[Partition]:
        """Append listens joined with songs to gold and return the event-day partitions written."""
        return self.lake.gold().append(
            to_gold(self.silver_rows(LISTEN), self.data.songs())
        )

    def store_silver_by_arrival_day(self, kind: EventKind) -> None:
        """Write typed events to silver in separate files per arrival day, as daily loads would."""
        rows = self.silver_rows(kind)
        days = arrival_days(self.data.events(kind))
        if not days:
            return
        # Each task writes a single arrival day, and large days are salted across several tasks.
        tasks_per_day = ceil(source_bytes(rows) / len(days) / _TASK_BYTES)
        day_index = F.array_position(F.lit(days), F.col("arrival_day")) - 1
        partition_id = (
            day_index * tasks_per_day + salt(rows, F.lit(tasks_per_day))
        ).cast("int")
        repartitioned = rows.repartitionById(len(days) * tasks_per_day, partition_id)
        repartitioned.write.partitionBy("date_id").parquet(self.lake.silver(kind).path)

    def store_deliveries(self, stamped: bool = False) -> str:
        """Write the catalog deliveries to the inbox, preserving each file name's suffix."""
        line = (
            F.concat_ws("\t", "line_id", "line")
            if stamped
            else preserve_leading_bom("line")
        )
        lines = self.data.song_csv_lines().select(
            F.url_encode("file_name").alias("file"), line
        )
        lines.write.partitionBy("file").text(self.inbox)
        return self.inbox

    def delivered_lines(self) -> DataFrame:
        """Write the deliveries to files and read them back, preserving the archived line order."""
        lines, _ = read_deliveries(
            self.spark, self.store_deliveries(stamped=True), stamped=True
        )
        return lines

    def writable_catalog(self) -> FolderCatalog:
        """Create a copy of the snapshot's song catalog that deliveries can be merged into."""
        catalog = FolderCatalog(self.spark, f"{self.lake.root}/catalog")
        catalog.append(self.data.songs())
        return catalog

    def store_foreign_bronze(self) -> str:
        """Write all logs to the inbox as an external collector would: `<kind>/<day>/<name>.json`."""
        lines = self.data.log_lines().select(
            F.url_encode("kind").alias("kind"),
            arrival_day(),
            preserve_leading_bom("line"),
        )
        partition_cols = ["kind", "arrival_day"]
        staging_dir = f"{self.lake.root}/in_transit/bronze"
        lines.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        ).text(staging_dir)
        fs = HadoopFileSystem(self.spark)
        targets = {f"{staging_dir}/_SUCCESS": f"{self.inbox}/_SUCCESS"}
        for kind in (
            name for name in fs.names(staging_dir) if re.fullmatch(r"kind=\w+", name)
        ):
            for day in fs.names(f"{staging_dir}/{kind}"):
                folder = "/".join(
                    [self.inbox, *(name.partition("=")[2] for name in (kind, day))]
                )
                for name in fs.names(f"{staging_dir}/{kind}/{day}"):
                    targets[f"{staging_dir}/{kind}/{day}/{name}"] = (
                        f"{folder}/{name}.json"
                    )
        fs.move_all(targets)
        return self.inbox

    def store_backlog(self, lines: DataFrame, max_file_bytes: int) -> str:
        """Write log lines prefixed with `received_ts` to the inbox and return their glob pattern.

        No file exceeds `max_file_bytes` unless it consists of a single line.
        """
        stamped = lines.withColumn("line", F.concat_ws("\t", "received_ts", "line"))
        with_sizes = stamped.withColumn("size", F.octet_length("line") + 1)
        order_by = ["received_ts", "line_id"]
        slices = time_slice("received_ts")
        with_offsets = with_running_aggregate(
            with_sizes, ["kind"], order_by, slices, F.sum, "size", "end"
        )
        # Chunk lines by end offset, leaving headroom for a line that starts in the previous chunk.
        max_line_bytes = max_file_bytes // 4
        chunk_id = F.floor((F.col("end") - 1) / (max_file_bytes - max_line_bytes)).cast(
            "string"
        )
        file_id = F.when(F.col("size") <= max_line_bytes, chunk_id).otherwise(
            F.concat(F.lit("line"), "line_id")
        )
        repartitioned = with_offsets.select(
            "kind", file_id.alias("file"), "line"
        ).repartition("kind", "file")
        repartitioned.write.partitionBy("kind", "file").text(self.inbox)
        return f"{self.inbox}/kind={{kind}}/*/part-*"

    def stream_of(self, rows: DataFrame, folder: str) -> DataFrame:
        """Return a streaming DataFrame over the files that `deliver` writes for `rows`."""
        return self.spark.readStream.schema(rows.schema).parquet(
            f"{self.inbox}/{folder}/*"
        )

    def deliver(
        self,
        rows: DataFrame,
        num_batches: int,
        folder: str,
        file_format: str = "parquet",
        partition_cols: Sequence[str] = (),
    ) -> Iterator[int]:
        """Publish rows to an inbox folder in `received_ts` order, one batch per iteration."""
        probabilities = [
            batch_index / num_batches for batch_index in range(1, num_batches)
        ]
        cutoffs = (
            rows.approxQuantile("received_ts", probabilities, 0.01)
            if probabilities
            else []
        )
        batch = sum(
            ((F.col("received_ts") > cutoff).cast("int") for cutoff in cutoffs),
            F.lit(0),
        )
        batched = rows.withColumn("batch", batch)
        if file_format == "text":
            batched = batched.drop("received_ts")
        if partition_cols:
            batched = batched.hint("rebalance", "batch", *partition_cols)
        staging_dir = f"{self.lake.root}/in_transit/{folder}"
        batched.write.save(
            staging_dir, file_format, partitionBy=["batch", *partition_cols]
        )
        fs = HadoopFileSystem(self.spark)
        for batch_index in range(num_batches):
            if fs.exists(f"{staging_dir}/batch={batch_index}"):
                fs.move(
                    f"{staging_dir}/batch={batch_index}",
                    f"{self.inbox}/{folder}/{batch_index}",
                )
            yield batch_index


def arrival_days(rows: DataFrame) -> list[date]:
    """Return the distinct arrival days in ascending order."""
    return sorted(row[0] for row in rows.select(arrival_day()).distinct().collect())


def split_by_arrival_day(
    rows: DataFrame, num_batches: int
) -> Iterator[tuple[date, DataFrame]]:
    """Split rows into batches of whole arrival days and yield `(last_day, batch)`, oldest first."""
    days = arrival_days(rows)
    for i in range(num_batches):
        if batch_days := days[
            i * len(days) // num_batches : (i + 1) * len(days) // num_batches
        ]:
            yield batch_days[-1], rows.filter(
                arrival_day().between(batch_days[0], batch_days[-1])
            )
