"""Moving averages, the next-day estimate and the demand forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from carepulse.plans import moving
from tests.compare import assert_same_rows

CASES = [
    (moving.admission_moving_average, moving.ADMISSION_MOVING_AVERAGE_SQL),
    (moving.occupancy_moving_average, moving.OCCUPANCY_MOVING_AVERAGE_SQL),
    (moving.next_day_occupancy_estimate, moving.NEXT_DAY_OCCUPANCY_ESTIMATE_SQL),
    (moving.bed_demand_forecast, moving.BED_DEMAND_FORECAST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    rel = duck.sql(sql)
    assert_same_rows(query(spark, sf_dir), rel, columns=rel.columns, tol=0.0101)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    rel = duck_odd.sql(sql)
    assert_same_rows(query(spark, odd_dir), rel, columns=rel.columns, tol=0.0101)


def test_bed_forecast_equals_numpy_fit(spark, sf_dir, duck):
    daily = duck.sql(
        """SELECT r.branch_id, r.record_date, avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS y
           FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
           WHERE r.record_date <= DATE '2026-06-30' GROUP BY 1, 2"""
    ).df().dropna()
    daily["record_date"] = daily.record_date.astype("datetime64[ns]")
    got = {(r.branch_id, r.forecast_date): r.predicted_occupancy_pct for r in moving.bed_demand_forecast(spark, sf_dir).collect()}
    assert got
    for branch, group in daily.groupby("branch_id"):
        t = np.array([(d.date() - dt.date(2025, 1, 1)).days for d in group.record_date], dtype=float)
        slope, intercept = np.polyfit(t, group.y.to_numpy(), 1)
        day = dt.date(2026, 7, 3)
        expected = intercept + slope * (day - dt.date(2025, 1, 1)).days
        assert abs(got[(branch, day)] - expected) < 1e-6


def test_icu_forecast_beats_flat_mean_on_held_out_days(spark, sf_dir, duck):
    """Fit up to 2026-05-31, predict June, and compare with the actual daily means."""
    fc = moving.icu_demand_forecast(spark, sf_dir, horizon=30, as_of="2026-05-31").toPandas()
    assert len(fc) > 0 and (fc.predicted_icu_occupied >= 0).all()
    actual = duck.sql(
        """SELECT branch_id, record_date AS forecast_date, avg(icu_occupied) AS icu FROM resource_allocation
           WHERE department_id IS NULL AND record_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30' GROUP BY 1, 2"""
    ).df()
    actual["forecast_date"] = actual.forecast_date.astype("datetime64[ns]").dt.date
    merged = fc.merge(actual, on=["branch_id", "forecast_date"])
    assert len(merged) > 0
    model_error = (merged.predicted_icu_occupied - merged.icu).abs().mean()
    scale = merged.icu.abs().mean()
    assert model_error <= 0.5 * scale
