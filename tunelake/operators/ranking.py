"""Top-N selection and full rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.sequences import Order, with_running_aggregate
from tunelake.workspace import materialize


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, top: int
) -> DataFrame:
    """Return the first `top` rows of each group, with a 1-based `position`.

    Spark applies the window group limit in every task before the shuffle, so even a huge group
    sends only each partition's top rows to the task that ranks them.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= top)


def first_per_group(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group according to `order`."""
    return top_per_group(rows, by, order, 1).drop("position")


def top_overall(rows: DataFrame, order: Order, top: int) -> DataFrame:
    """Return the first `top` rows overall, with a 1-based `position`."""
    top_rows = rows.orderBy(*order).limit(top)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def rank_all(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add each row's 1-based `position` within its group, for groups of any size.

    Rows are range-partitioned, and each partition offsets its row numbers by the counts of earlier
    partitions. Range boundaries are sampled, so the partitioned rows are materialized to keep the
    counting and numbering steps consistent.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    with_ones = materialize(partitioned).withColumn("_one", F.lit(1))
    ranked = with_running_aggregate(
        with_ones, by, order, F.col("_range"), F.sum, "_one", "position"
    )
    return ranked.select(*rows.columns, "position")
