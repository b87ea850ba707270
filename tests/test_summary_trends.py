"""KPI summary, trends, comparisons and peak profiles against their DuckDB statements."""

from __future__ import annotations

import pytest

from carepulse.plans import summary, trends
from tests.compare import assert_same_rows

CASES = [
    (summary.kpi_summary, summary.KPI_SUMMARY_SQL),
    (trends.admission_trends, trends.ADMISSION_TRENDS_SQL),
    (trends.department_comparison, trends.DEPARTMENT_COMPARISON_SQL),
    (trends.branch_comparison, trends.BRANCH_COMPARISON_SQL),
    (trends.peak_hours, trends.PEAK_HOURS_SQL),
    (trends.peak_weekday_hours, trends.PEAK_WEEKDAY_HOURS_SQL),
    (trends.peak_hour_by_department, trends.PEAK_HOUR_BY_DEPARTMENT_SQL),
    (trends.peak_day_of_week, trends.PEAK_DAY_OF_WEEK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck.sql(sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_odd.sql(sql))


def test_kpi_summary_is_all_zero_without_stays(spark, sf_dir):
    row = summary.kpi_summary(spark, sf_dir, date_from="1990-01-01", date_to="1990-01-31").collect()
    assert len(row) == 1 and all(v == 0 for v in row[0])


def test_kpi_metric_rows_labels(spark, sf_dir):
    rows = {r.metric: r.value for r in summary.kpi_metric_rows(spark, sf_dir).collect()}
    assert len(rows) == 15
    assert "Readmission Rate 30D Pct" in rows and "Avg Length Of Stay Days" in rows


def test_quarter_labels(spark, sf_dir):
    rows = trends.admission_trends(spark, sf_dir, "quarterly", date_from="2025-01-01").collect()
    assert {r.period for r in rows} >= {"2025-1", "2026-2"}
    weekly = trends.admission_trends(spark, sf_dir, "weekly").collect()
    assert all(r.period_dt.weekday() == 0 for r in weekly)
