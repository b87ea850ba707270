"""Least-squares linear trends per group, fitted with Spark's regression aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def days_since(day_column: str, origin: dt.date) -> F.Column:
    return F.datediff(F.col(day_column), F.lit(origin)).cast("double")


def linear_fit(series: DataFrame, keys: list[str], x: str, y: str, min_points: int = 2) -> DataFrame:
    """Per group of ``keys``: intercept, slope of y = a + b * x by ordinary least squares, and points.

    ``regr_intercept`` / ``regr_slope`` aggregate partial sums map-side, so a fit is one shuffle of one
    row per group and partition no matter how long the series are.
    """
    fits = series.filter(F.col(y).isNotNull() & F.col(x).isNotNull()).groupBy(*keys).agg(
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.count("*").alias("points"),
    )
    return fits.filter(F.col("points") >= min_points)


def horizon_dates(start: dt.date, days: int) -> F.Column:
    """The dates start + 1 .. start + days, exploded to rows."""
    return F.explode(F.sequence(F.lit(start + dt.timedelta(days=1)), F.lit(start + dt.timedelta(days=days))))
