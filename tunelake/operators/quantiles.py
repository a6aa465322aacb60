"""Exact percentiles without sorting or collecting all of a group's values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions.values import any_of
from tunelake.operators.joins import lookup_join
from tunelake.workspace import materialize


def exact_percentiles(
    rows: DataFrame,
    by: Sequence[str],
    value_col: str,
    bin_expr: Column,
    percentiles: Mapping[str, int],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute exact percentiles of `value_col` per group, optionally weighted by `weight_col`.

    Percentile p is the smallest value whose cumulative weight is at least p% of the group total.

    `bin_expr` must be non-decreasing in `value_col`, and the `by` columns must not be null. A first
    pass builds a histogram to find the bins containing a percentile; a second sorts only those.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    binned = rows.select(*by, value_col, weight.alias("_size"), bin_expr.alias("_bin"))
    weight_sum = F.sum("_size").alias("_size")
    bin_offset = F.col("_before")
    window = Window.partitionBy(*by)

    def reaches(cumulative_weight: Column, percentile: int) -> Column:
        return cumulative_weight * 100 >= F.col("_total") * percentile

    contains_percentile = [
        reaches(bin_offset + F.col("_size"), p) & ~reaches(bin_offset, p)
        for p in percentiles.values()
    ]
    target_bins = materialize(
        binned.groupBy(*by, "_bin")
        .agg(weight_sum)
        .withColumn(
            "_before", F.sum("_size").over(window.orderBy("_bin")) - F.col("_size")
        )
        .withColumn("_total", F.sum("_size").over(window))
        .filter(any_of(contains_percentile))
        .drop("_size")
    )
    rank_in_bin = F.sum("_size").over(
        Window.partitionBy(*by, "_bin").orderBy(value_col)
    )
    percentile_exprs = (
        F.min(F.when(reaches(F.col("_rank"), percentile), F.col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        lookup_join(binned, target_bins, [*by, "_bin"])
        .groupBy(*target_bins.columns, value_col)
        .agg(weight_sum)
        .withColumn("_rank", bin_offset + rank_in_bin)
        .groupBy(*by)
        .agg(*percentile_exprs)
    )
