"""Bed demand by exponential smoothing with a weekly pattern, fitted to each branch."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date
from carepulse.plans.moving import daily_branch_occupancy
from carepulse.sources.tables import tables_of

WEEK = 7
#: Weights of the newest day in level, trend and weekday pattern that are tried for each branch.
WEIGHTS = np.array(list(product((0.05, 0.1, 0.2, 0.35, 0.5, 0.7), (0.0, 0.01, 0.05), (0.02, 0.05, 0.1, 0.2, 0.35)))).T
#: Standard deviations on either side of a forecast that hold about 95 of 100 days.
BAND = 1.96
FORECAST = "branch_id bigint, forecast_date date, predicted_occupancy_pct double, lower_pct double, upper_pct double, training_days int"


def smooth(values: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts for the ``horizon`` days after ``values`` (one a day, NaN where none is known) and their deviations.

    All :data:`WEIGHTS` are smoothed side by side, and those with the smallest errors one day ahead are taken. The first
    two weeks give the starting state and count for no error.
    """
    level_weight, trend_weight, week_weight = WEIGHTS
    start = values[: 2 * WEEK]
    level = np.full(len(level_weight), np.nanmean(start))
    trend = np.zeros(len(level_weight))
    by_weekday = [start[d::WEEK] - level[0] for d in range(WEEK)]
    week = np.array([np.full(len(level), np.nanmean(d) if np.isfinite(d).any() else 0.0) for d in by_weekday])
    squares, days = np.zeros(len(level)), 0
    for i, value in enumerate(values):
        expected = level + trend
        if np.isnan(value):
            level = expected
            continue
        error = value - expected - week[i % WEEK]
        if i >= len(start):
            squares, days = squares + error**2, days + 1
        level = expected + level_weight * error
        trend = trend + level_weight * trend_weight * error
        week[i % WEEK] += (1 - level_weight) * week_weight * error
    best = int(np.argmin(squares))
    ahead = np.arange(1, horizon + 1)
    forecast = level[best] + ahead * trend[best] + week[(len(values) + ahead - 1) % WEEK, best]
    # what an error of one day does to the days after it, by the same three weights
    alpha, beta, gamma = WEIGHTS[:, best]
    carried = alpha * (1 + beta * ahead[:-1]) + (1 - alpha) * gamma * (ahead[:-1] % WEEK == 0)
    deviation = np.sqrt(squares[best] / max(days, 1) * np.cumsum(np.append(1, carried**2)))
    return forecast, deviation


def seasonal_bed_forecast(spark: SparkSession, source, horizon: int = 7, min_days: int = 14, as_of=AS_OF) -> DataFrame:
    """Daily bed occupancy of each branch for the ``horizon`` days after ``as_of``, with the range to expect it in.

    Level, trend and weekday pattern follow the newest days most, so a forecast keeps up with changes that a straight line
    through all history misses. A branch needs ``min_days`` days with readings; days without any are bridged. The readings
    are reduced to one mean per branch and day before a branch's series, a few hundred numbers a year, goes to one task.
    """
    day = as_date(as_of)

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        known = series.assign(record_date=pd.to_datetime(series["record_date"])).set_index("record_date")["daily"]
        values = known.reindex(pd.date_range(known.index.min(), pd.Timestamp(day))).to_numpy()
        predicted, deviation = smooth(values, horizon)
        return pd.DataFrame({
            "branch_id": series["branch_id"].iloc[0],
            "forecast_date": [(pd.Timestamp(day) + pd.Timedelta(days=n)).date() for n in range(1, horizon + 1)],
            "predicted_occupancy_pct": predicted,
            "lower_pct": np.maximum(predicted - BAND * deviation, 0),
            "upper_pct": predicted + BAND * deviation,
            "training_days": len(known),
        })

    daily = daily_branch_occupancy(tables_of(spark, source), until=day).select("branch_id", "record_date", "daily").filter("daily IS NOT NULL")
    known_days = F.count("*").over(Window.partitionBy("branch_id"))
    daily = daily.withColumn("known_days", known_days).filter(F.col("known_days") >= min_days)
    return daily.groupBy("branch_id").applyInPandas(forecast, FORECAST)
