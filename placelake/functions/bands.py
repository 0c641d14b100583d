"""Banding numbers into descriptive labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column, bounds, labels) -> Column:
    """Label of the first upper bound the value is strictly below, else the last.

    A value equal to a bound takes the next label; NULL gives NULL.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    expr = None
    for bound, label in zip(bounds, labels):
        cond = col < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(labels[-1]))


# Tag scales: (upper bounds, labels in order).
CLOUD_COVERAGE = ((10, 25, 50, 75),
                  ("clear", "mostly clear", "partly cloudy", "mostly cloudy", "very cloudy"))
HUMIDITY = ((40, 55, 70, 85), ("very dry", "dry", "moderate", "humid", "very humid"))
TEMPERATURE = ((0, 10, 20, 30), ("very cold", "cold", "mild", "hot", "very hot"))
PRECIPITATION = ((1, 2, 3, 4, 5),
                 ("dry", "slightly dry", "moderate", "moderately wet", "wet", "very wet"))
AIR_QUALITY = ((20, 40, 60, 80, 100),
               ("good", "fair", "moderate", "poor", "very poor", "extremely poor"))
DAYLIGHT = ((4, 8, 12, 16), ("very low", "low", "moderate", "high", "very high"))
CITY_SIZE = ((200000, 500000, 1000000, 5000000),
             ("small", "moderate", "big", "very big", "giant"))
COUNTRY_SIZE = ((1e3, 1e5, 1e6, 5e6), ("very small", "small", "moderate", "big", "very big"))
INCOME_TAX = ((10, 20, 30, 40), ("very low", "low", "moderate", "high", "very high"))
SALES_TAX = ((5, 10, 15, 20), ("very low", "low", "moderate", "high", "very high"))
SOCIAL_SECURITY = ((5, 10, 15, 20), ("very low", "low", "moderate", "high", "very high"))
INFLATION = ((0, 2, 5, 10), ("deflation", "stable", "high", "very high", "hyperinflation"))
UNEMPLOYMENT = ((3, 6, 8, 10), ("full employment", "low unemployment",
                                "moderate unemployment", "high", "very high"))
