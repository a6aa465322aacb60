"""Apply a fitted linear model as a native column expression."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_predictor(model, features: Iterable[Column]) -> Column:
    """Return the intercept plus the weighted features. Unlike `transform`, this needs no UDF."""
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), F.lit(model.intercept))
