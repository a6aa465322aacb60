"""Column helpers for null handling, ratios and hashing."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*cols: str) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in cols))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is zero."""
    return F.try_divide(to_column(numerator), to_column(denominator))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the weighted mean of the non-null values."""
    weighted_sum = F.sum(F.col(value_col).cast("double") * F.col(weight_col))
    return safe_divide(
        weighted_sum, F.sum(F.when(all_not_null(value_col), F.col(weight_col)))
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to [`lower`, `upper`]. Null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def nulls_last_key(*cols: str) -> Column:
    """Build a struct sort key for `min` and `max` that compares columns in order, nulls last."""
    field_pairs = ((F.isnull(name).alias(f"no_{name}"), F.col(name)) for name in cols)
    return F.struct(*(field for pair in field_pairs for field in pair))


def set_fingerprint(*cols: str) -> Column:
    """Aggregate rows into an order-independent 128-bit hash. Input rows must be distinct."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), *cols)).alias(f"half{seed}")
        for seed in (0, 1)
    )
    return F.struct(*hashes)
