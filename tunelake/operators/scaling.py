"""Feature scaling for numeric columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is rounding error in a constant column.
_STDDEV_EPSILON = 1e-12


def standardize(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Set each column named in `features` to the z-score of its expression.

    Nulls and constant columns become 0.
    """
    stat_exprs = (
        F.array(F.avg(value), F.stddev_pop(value)) for value in features.values()
    )

    def scale(value: Column, mean: float | None, stddev: float | None) -> Column:
        if mean is None or stddev <= _STDDEV_EPSILON * abs(mean):
            return F.lit(0.0)
        return F.coalesce((value - mean) / stddev, F.lit(0.0))

    feature_stats = zip(features.items(), rows.agg(*stat_exprs).first())
    return rows.withColumns(
        {name: scale(value, *stats) for (name, value), stats in feature_stats}
    )
