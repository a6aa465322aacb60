"""Streaming ingestion from server log files to bronze, and from bronze to gold.

Each micro-batch reads up to `batch_bytes` of files, but always at least one file. The remaining
files are deferred to the next batch.
"""

from contextlib import ExitStack
from functools import reduce
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelake.functions.text import (
    is_blank,
    extract_timestamp_prefix,
    strip_timestamp_prefix,
)
from tunelake.functions.time import arrival_day, event_day, is_valid_time
from tunelake.kinds import KINDS, LISTEN, EventKind
from tunelake.operators.joins import lookup_join
from tunelake.operators.layers import to_gold
from tunelake.plans.silver import silver_from_lines
from tunelake.schemas import LONG, TEXT, schema_of
from tunelake.sources.catalog import Catalog, DatabaseCatalog
from tunelake.sources.json_lines import parse_events
from tunelake.sources.lake import Lake
from tunelake.sources.table import REWRITTEN_FILE_PREFIX, Table
from tunelake.streaming.batches import await_all, for_each_batch
from tunelake.streaming.nearby import BatchBounds
from tunelake.workspace import cached

BATCH_BYTES = 256 * 2**20
LISTEN_DEDUP_KEYS = ("sessionId", "itemInSession", "ts", "userId", "artist", "song")


def _read_text_stream(lake: Lake, pattern: str, batch_bytes: int) -> DataFrame:
    # By default a file source ignores files a week older than the newest one it has seen.
    options = {
        "lineSep": "\n",
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": batch_bytes,
    }
    return lake.spark.readStream.options(**options).text(pattern)


def collect_logs(
    lake: Lake,
    logs: str,
    stamped: bool = False,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    account: bool = False,
) -> list[StreamingQuery]:
    """Stream the raw lines of all four event logs into bronze exactly once.

    `logs` is a glob with a `{kind}` placeholder, such as `/logs/*/{kind}_events.*`. Each file is
    read once, so the glob should match rotated files only. A line's arrival time is its file's
    modification time or, in `stamped` logs, its tab-separated prefix in epoch milliseconds. With
    `account`, each batch's line and byte counts are recorded for `landing_report`.
    """
    if "{kind}" not in logs:
        raise ValueError("the pattern of the log files needs a {kind}")

    def start_query(kind: EventKind) -> StreamingQuery:
        def process_batch(lines: DataFrame, batch: str) -> None:
            lake.bronze(kind).append_once(lines, batch)
            if account:
                labels = {"kind": F.lit(kind.name), "batch": F.lit(batch)}
                batch_metrics = _count_lines_and_bytes(
                    lines, "arrival_day"
                ).withColumns(labels)
                _get_batch_log_table(lake, kind).append_once(batch_metrics, batch)

        raw_df = _read_text_stream(lake, logs.replace("{kind}", kind.name), batch_bytes)
        received_ts = F.unix_millis("_metadata.file_modification_time")
        line = F.col("value")
        if stamped:
            received_ts = F.when(
                is_valid_time(extract_timestamp_prefix(line)),
                extract_timestamp_prefix(line),
            ).otherwise(received_ts)
            line = strip_timestamp_prefix(line)
        lines = raw_df.select(received_ts.alias("received_ts"), line.alias("line"))
        lines = lines.filter(~is_blank("line")).select("line", arrival_day())
        return for_each_batch(
            lines, lake.checkpoint(f"collect_{kind.name}"), process_batch, interval
        )

    return [start_query(kind) for kind in KINDS]


def drain_backlog(
    lake: Lake, logs: str, stamped: bool = False, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Ingest all pending log files in batches and return the `landing_report`."""
    await_all(collect_logs(lake, logs, stamped, batch_bytes=batch_bytes, account=True))
    return landing_report(lake)


def landing_report(lake: Lake) -> DataFrame:
    """Count the lines, bytes and recorded batches in bronze by event kind and arrival date.

    `largest_batch_bytes` is the size of the largest of those batches, summed across all its dates.
    """
    batch_metrics = reduce(
        DataFrame.union, (_get_batch_log_table(lake, kind).read() for kind in KINDS)
    )
    batch_sizes = batch_metrics.groupBy("kind", "batch").agg(
        F.sum("byte_count").alias("batch_bytes")
    )
    batch_summary = (
        batch_metrics.join(batch_sizes, ["kind", "batch"])
        .groupBy("kind", "arrival_day")
        .agg(
            F.count("*").alias("batches"),
            F.max("batch_bytes").alias("largest_batch_bytes"),
        )
    )
    bronze_counts = _count_lines_and_bytes(lake.bronze_lines(), "kind", "arrival_day")
    return bronze_counts.join(batch_summary, ["kind", "arrival_day"], "left")


def _count_lines_and_bytes(lines: DataFrame, *by: str) -> DataFrame:
    byte_count = F.sum(F.octet_length("line") + 1)
    return lines.groupBy(*by).agg(
        F.count("*").alias("line_count"), byte_count.alias("byte_count")
    )


def _get_batch_log_table(lake: Lake, kind: EventKind) -> Table:
    schema = schema_of(
        "kind", "arrival_day", batch=TEXT, line_count=LONG, byte_count=LONG
    )
    return lake.table(f"landed_batches/{kind.name}", schema, "kind")


def stream_bronze_lines(
    lake: Lake, kind: str | EventKind, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the raw lines of one event kind as they land in bronze.

    Files rewritten by a data erasure contain no new lines and are skipped.
    """
    raw_df = _read_text_stream(
        lake, f"{lake.bronze(kind).path}/arrival_day=*", batch_bytes
    )
    # Parse the date from the path, since partition discovery fails until a partition exists.
    day = F.regexp_extract(
        "_metadata.file_path", r"arrival_day=([^/]+)/[^/]+\z", 1
    ).cast("date")
    new_lines = raw_df.filter(
        ~F.col("_metadata.file_name").startswith(REWRITTEN_FILE_PREFIX)
    )
    return new_lines.select(F.col("value").alias("line"), day.alias("arrival_day"))


def stream_bronze_events(
    lake: Lake, kind: str | EventKind, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream bronze lines parsed into typed events, for the live views."""
    return parse_events(stream_bronze_lines(lake, kind, batch_bytes), kind)


def start_listen_pipeline(
    lake: Lake,
    catalog: Catalog,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    catalog_ttl_seconds: float = 600,
) -> StreamingQuery:
    """Stream listens from bronze into silver and gold.

    Changes to the state lookup or a file-based catalog take effect in the next batch. A database
    catalog is cached and reloaded only after `catalog_ttl_seconds`.
    """
    lines = stream_bronze_lines(lake, LISTEN, batch_bytes)
    catalog_cache = _CatalogCache(
        catalog, catalog_ttl_seconds if isinstance(catalog, DatabaseCatalog) else 0
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(silver_from_lines(batch_df, LISTEN, lake.state_codes())) as listens:
            lake.silver(LISTEN).append_once(listens, batch)
            lake.gold().append_once(to_gold(listens, catalog_cache.current()), batch)

    return for_each_batch(
        lines, lake.checkpoint("listens_to_gold"), process_batch, interval
    )


class _CatalogCache:
    """A TTL cache of the song catalog used in joins, shared across batches."""

    def __init__(self, catalog: Catalog, ttl_seconds: float):
        self._catalog = catalog
        self._seconds = ttl_seconds
        self._copy = ExitStack()
        self._songs = None
        self._expires = monotonic()

    def current(self) -> DataFrame:
        if monotonic() >= self._expires:
            self._copy.close()
            self._songs = self._copy.enter_context(self._catalog.for_joins())
            self._expires = monotonic() + self._seconds
        return self._songs


def unique_listens(lake: Lake) -> Table:
    """Return the output table of `keep_unique_listens`, partitioned by event date."""
    schema = schema_of(*LISTEN_DEDUP_KEYS, "date_id")
    return lake.table("live/unique_listens", schema, sort_by=["ts", "sessionId"])


def keep_unique_listens(
    lake: Lake, listens: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store listens, no matter how late a duplicate arrives.

    Duplicates share a timestamp and session, so each batch reads only the stored listens within
    its time and session bounds, then semi-joins them to its own keys.
    """
    table = unique_listens(lake)
    dedup_key = F.struct(*LISTEN_DEDUP_KEYS, "date_id").alias("listen")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        table.recover()
        bounds = BatchBounds(batch_df)
        batch_keys = batch_df.select(dedup_key).distinct()
        stored_keys = (
            table.read(bounds.days()).filter(bounds.covers()).select(dedup_key)
        )
        duplicates = lookup_join(stored_keys, batch_keys, ["listen"], "semi")
        table.append_once(
            batch_keys.join(duplicates, "listen", "anti").select("listen.*"), batch
        )

    listen_keys = listens.select(*LISTEN_DEDUP_KEYS, event_day())
    return for_each_batch(
        listen_keys, lake.checkpoint("unique_listens"), process_batch, interval
    )
