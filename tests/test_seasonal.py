"""The seasonal bed forecast on series with a known pattern and on weeks that it has not seen."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.plans.moving import bed_demand_forecast, daily_branch_occupancy
from carepulse.plans.seasonal import seasonal_bed_forecast, smooth
from carepulse.sources.tables import tables_of
from tests.conftest import data_root


def test_a_weekly_pattern_with_gaps_is_continued():
    pattern = np.array([80.0, 82, 81, 79, 75, 60, 55])
    days = np.tile(pattern, 20)
    days[[15, 16, 40, *range(70, 77)]] = np.nan
    forecast, deviation = smooth(days, 14)
    assert forecast == pytest.approx(np.tile(pattern, 2), abs=1) and (deviation < 2).all() and (np.diff(deviation) >= 0).all()


def test_a_change_of_level_is_followed():
    days = np.append(np.full(200, 50.0), np.full(30, 90.0)) + np.tile([1.0, -1.0], 115)
    assert smooth(days, 7)[0] == pytest.approx(np.full(7, 90.0), abs=4)


def test_unseen_weeks_are_nearer_than_on_a_straight_line(spark):
    folder = os.path.join(data_root(), "sf0.1")
    actual = daily_branch_occupancy(tables_of(spark, folder)).select("branch_id", F.col("record_date").alias("forecast_date"), "daily")
    ours, line, inside = [], [], []
    for day in ("2026-05-03", "2026-05-17", "2026-05-31", "2026-06-14"):
        straight = bed_demand_forecast(spark, folder, as_of=day).select("branch_id", "forecast_date", F.col("predicted_occupancy_pct").alias("straight"))
        rows = seasonal_bed_forecast(spark, folder, as_of=day).join(straight, ["branch_id", "forecast_date"]).join(actual, ["branch_id", "forecast_date"])
        for r in rows.filter("daily IS NOT NULL").collect():
            ours.append(abs(r.predicted_occupancy_pct - r.daily))
            line.append(abs(r.straight - r.daily))
            inside.append(r.lower_pct <= r.daily <= r.upper_pct)
    assert len(ours) > 50 and np.mean(ours) < np.mean(line) and np.mean(inside) > 0.85


def test_branches_with_few_readings_are_left_out(spark, sf_dir, odd_dir):
    rows = seasonal_bed_forecast(spark, sf_dir, horizon=3).collect()
    assert {r.forecast_date for r in rows} == {dt.date(2026, 7, d) for d in (1, 2, 3)}
    assert all(r.lower_pct <= max(r.predicted_occupancy_pct, 0) <= r.upper_pct for r in rows)
    assert seasonal_bed_forecast(spark, sf_dir, min_days=10_000).count() == 0
    seasonal_bed_forecast(spark, odd_dir).collect()
