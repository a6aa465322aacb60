"""Erase cancelled accounts from bronze, the only layer with PII (names, ids and coordinates)."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import is_blank
from tunelake.functions.values import all_not_null
from tunelake.kinds import KINDS, PAGE_VIEW, EventKind
from tunelake.operators.joins import lookup_join
from tunelake.schemas import LONG, TEXT, schema_of
from tunelake.sources.json_lines import is_json_object, parse_lines
from tunelake.sources.lake import Lake
from tunelake.sources.sizes import fits_broadcast
from tunelake.sources.table import Transform, Table, as_they_are
from tunelake.workspace import run_concurrently, materialize, scratch

CANCEL_PAGE = "Cancel Account"

_ID_COLUMNS = ("userId", "sessionId")


class ErasureList:
    """The userIds and sessionIds to erase.

    The list is persisted before any deletion because its source records are erased too. This lets
    a rerun finish an interrupted erasure and remove late-arriving records for the same accounts.
    """

    def __init__(self, lake: Lake):
        self._table = lake.table(
            "erasure_list", schema_of(id=LONG, field=TEXT), "field"
        )

    def ids(self, field: str) -> DataFrame:
        return self._table.read([field]).select(F.col("id").alias(field))

    def add(self, rows: DataFrame, field: str) -> None:
        new_ids = rows.filter(all_not_null(field)).select(field).distinct()
        new_ids = new_ids.join(self.ids(field), field, "anti")
        self._table.append(
            new_ids.select(F.col(field).alias("id"), F.lit(field).alias("field"))
        )

    def mark(self, rows: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Add an `erase` flag: true for a listed userId, or a null one with a listed sessionId."""
        flagged = rows
        for field in _ID_COLUMNS:
            erasure_ids = self.ids(field).withColumn(f"_{field}", F.lit(True))
            flagged = lookup_join(
                flagged, erasure_ids, [field], "left", keys_from or rows
            )
        should_erase = all_not_null("_userId") | (
            F.isnull("userId") & all_not_null("_sessionId")
        )
        return flagged.select(*rows.columns, should_erase.alias("erase"))


def erase_cancelled(
    lake: Lake, tables: Mapping[EventKind, Table] | None = None
) -> DataFrame:
    """Erase events of cancelled accounts and their sessions; return daily before/after row counts.

    `tables` hold raw log lines or typed events partitioned by arrival day, and default to the
    lake's bronze tables. Other rows are unchanged, and only affected partitions are rewritten.
    """
    tables = tables or {kind: lake.bronze(kind) for kind in KINDS}
    erasure_list = ErasureList(lake)
    for table in tables.values():
        table.recover()

    with scratch(lake.spark) as work:
        activity = work.keep(_union_summaries(tables, _summarize_activity))
        cancellations = activity.filter(
            F.col("cancels") & (F.col("kind") == PAGE_VIEW.name)
        )
        erasure_list.add(cancellations, "userId")
        erasure_list.add(
            lookup_join(activity, erasure_list.ids("userId"), ["userId"], "semi"),
            "sessionId",
        )
        counts_before = materialize(
            erasure_list.mark(activity)
            .groupBy("kind", "arrival_day")
            .agg(
                F.sum("rows").alias("rows_before"), F.bool_or("erase").alias("affected")
            )
        )
        affected_partitions = counts_before.filter("affected").collect()
        # Broadcast joins preserve the file grouping of the retained rows, so no shuffle is needed.
        can_broadcast = all(
            fits_broadcast(erasure_list.ids(field)) for field in _ID_COLUMNS
        )
        layout = as_they_are if can_broadcast else None

        def drop_flagged_rows(rows: DataFrame) -> DataFrame:
            return erasure_list.mark(_with_ids(rows), activity).filter("NOT erase")

        def erase_from_table(kind: EventKind) -> None:
            days = [
                row.arrival_day for row in affected_partitions if row.kind == kind.name
            ]
            tables[kind].rewrite(days, drop_flagged_rows, layout=layout, purge=True)

        run_concurrently(lake.spark, erase_from_table, list(tables))

    counts_after = _union_summaries(
        {kind: tables[kind].for_counting() for kind in tables}, _count_rows_per_day
    )
    rows_after = F.coalesce("count", F.lit(0))
    return counts_before.join(counts_after, ["kind", "arrival_day"], "left").select(
        "kind",
        "arrival_day",
        "rows_before",
        (F.col("rows_before") - rows_after).alias("rows_erased"),
        rows_after.alias("rows_after"),
    )


def _union_summaries(
    tables: Mapping[EventKind, Table], summarize: Transform
) -> DataFrame:
    dfs = (
        summarize(tables[kind].read()).withColumn("kind", F.lit(kind.name))
        for kind in tables
    )
    return reduce(DataFrame.unionByName, dfs)


def _with_ids(rows: DataFrame) -> DataFrame:
    """Parse ids from raw lines, with a regex fallback because truncated JSON can still hold PII."""
    if "line" not in rows.columns:
        return rows

    def extract_id(field: str) -> Column:
        fallback = F.regexp_extract(
            "line", rf'"{field}"\s*:\s*(-?[0-9]+)\s*[,}}]', 1
        ).try_cast("long")
        return F.coalesce(field, F.when(~is_json_object(), fallback))

    events = parse_lines(rows, schema_of(*_ID_COLUMNS, "page"))
    return events.withColumns({field: extract_id(field) for field in _ID_COLUMNS})


def _summarize_activity(rows: DataFrame) -> DataFrame:
    events = _with_ids(rows)
    is_cancellation = (
        F.col("page") == CANCEL_PAGE if "page" in events.columns else F.lit(False)
    )
    return events.groupBy("arrival_day", "userId", "sessionId").agg(
        F.count("*").alias("rows"), F.bool_or(is_cancellation).alias("cancels")
    )


def _count_rows_per_day(rows: DataFrame) -> DataFrame:
    non_blank_df = rows.filter(~is_blank("line")) if "line" in rows.columns else rows
    return non_blank_df.groupBy("arrival_day").count()
