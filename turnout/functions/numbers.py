"""Numeric column expressions used by the models."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``]. Nulls become ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def linear_predictor(
    features: Iterable[Column], weights: Iterable[float], intercept: float
) -> Column:
    """Build an expression that scores a fitted linear model without assembling feature vectors."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
