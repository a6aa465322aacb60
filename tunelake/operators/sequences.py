"""Window functions that don't require a group to fit in one task.

A large group is split into ordered slices, such as 15-minute intervals of an account's events. The
window is evaluated within each slice, and only one or two rows per slice go through a window over
the whole group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelake.functions.time import MINUTE_MS, floor_to
from tunelake.operators.joins import lookup_join
from tunelake.operators.skew import HotKeys
from tunelake.workspace import materialize

Order = Sequence[Column | str]

# About 3,000 slices per month, enough to spread one key across a large cluster.
SLICE_MS = 15 * MINUTE_MS


def time_slice(ts_col: str = "ts") -> Column:
    """Floor a timestamp to the start of its slice, for splitting time-ordered groups."""
    return floor_to(ts_col, SLICE_MS)


def with_next_row(
    rows: DataFrame, by: Sequence[str], order: Order, keys_from: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows and add the following row in each group as a `next` struct, or null.

    `order` must have no ties between distinct rows of a group. Non-skewed groups need one shuffle
    and one sort, which also handles deduplication. Hot keys are range-partitioned on the full sort
    key, so even rows with identical timestamps are spread across tasks. Range boundaries are
    sampled, so the partitioned rows are materialized to keep them stable.
    """
    payload = F.struct(*rows.drop(*by).columns)
    group_window = Window.partitionBy(*by).orderBy(*order)

    def lead_by_group(df: DataFrame) -> DataFrame:
        with_next = df.withColumn("next", F.lead(payload).over(group_window))
        return with_next.filter(~payload.eqNullSafe(F.col("next")))

    def lead_by_slice(df: DataFrame) -> DataFrame:
        slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
        window_cols = {
            "next": F.lead(payload).over(slice_window),
            "_follows": F.lag(F.lit(True)).over(slice_window),
        }
        partitioned = df.distinct().repartitionByRange(*by, *order)
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        with_next = sliced.withColumns(window_cols)
        is_boundary = F.isnull("next") | F.isnull("_follows")
        next_across_slices = F.coalesce("next", F.lead(payload).over(group_window))
        boundary_rows = with_next.filter(is_boundary).withColumn(
            "next", next_across_slices
        )
        return (
            with_next.filter(~is_boundary)
            .unionByName(boundary_rows)
            .drop("_slice", "_follows")
        )

    hot_keys = HotKeys(keys_from or rows, by)
    if not hot_keys:
        return lead_by_group(rows)
    return lead_by_group(rows.filter(~hot_keys.is_hot())).unionByName(
        lead_by_slice(rows.filter(hot_keys.is_hot()))
    )


def with_running_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    slice_expr: Column,
    agg_fn: Callable[[str], Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running sum, min or max of `value_col` within each group.

    `slice_expr` must be non-decreasing along `order`. The aggregate of all earlier slices is
    carried into each slice's window as one extra row.
    """
    sliced = rows.withColumn("_slice", slice_expr)
    prior_slices = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_rows = (
        sliced.groupBy(*by, "_slice")
        .agg(agg_fn(value_col).alias(value_col))
        .withColumn(value_col, agg_fn(value_col).over(prior_slices))
        .filter(F.col(value_col).isNotNull())
        .withColumn("_own", F.lit(False))
    )
    return (
        sliced.withColumn("_own", F.lit(True))
        .unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_fn(value_col).over(
                _cumulative_window([*by, "_slice"], ["_own", *order])
            ),
        )
        .filter("_own")
        .drop("_own", "_slice")
    )


def as_of_join(
    events: DataFrame,
    lookup: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = (),
    forward: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest `lookup` row for its key at or before the event's `ts`.

    The matched row's `ts` and `columns` are added as an `as_of` struct. With `forward`, the match
    is the earliest row at or after the event. Lookup rows are ordered by `ts`, then `columns`.
    Keys and timestamps must not be null.
    """
    lookup = lookup.select(*by, "ts", F.struct("ts", *columns).alias("_mark"))
    agg_fn, direction = (F.min, -1) if forward else (F.max, 1)
    is_event = F.isnull("_mark")
    order = [direction * F.col("ts"), is_event]

    def join_by_group(events: DataFrame, lookup: DataFrame) -> DataFrame:
        timeline = events.unionByName(lookup, allowMissingColumns=True)
        resolved = timeline.withColumn(
            "as_of", agg_fn("_mark").over(_cumulative_window(by, order))
        )
        return resolved.filter(is_event).drop("_mark")

    def join_by_slice(events: DataFrame, lookup: DataFrame) -> DataFrame:
        # Events sharing a timestamp can't be split across slices, so resolve each timestamp once.
        combined = events.select(*by, "ts").unionByName(
            lookup, allowMissingColumns=True
        )
        timeline = combined.groupBy(*by, "ts", is_event).agg(
            agg_fn("_mark").alias("_mark")
        )
        resolved = with_running_aggregate(
            timeline, by, order, direction * time_slice(), agg_fn, "_mark", "as_of"
        )
        matches = resolved.filter(is_event).select(*by, "ts", "as_of")
        return lookup_join(events, matches, [*by, "ts"], "left", keys_from)

    hot_keys = HotKeys(keys_from or events.select(*by).union(lookup.select(*by)), by)
    if not hot_keys:
        return join_by_group(events, lookup)
    non_skewed = join_by_group(
        events.filter(~hot_keys.is_hot()), lookup.filter(~hot_keys.is_hot())
    )
    return non_skewed.unionByName(
        join_by_slice(
            events.filter(hot_keys.is_hot()), lookup.filter(hot_keys.is_hot())
        )
    )


def _cumulative_window(by: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
