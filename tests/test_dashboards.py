"""Dashboard datasets and report rows against their DuckDB statements."""

from __future__ import annotations

import pytest

from carepulse.plans import dashboards as d
from tests.compare import assert_same_rows

CASES = [
    (d.alos_by_department, d.ALOS_BY_DEPARTMENT_SQL),
    (d.admission_drilldown, d.ADMISSION_DRILLDOWN_SQL),
    (d.monthly_admission_discharge_line, d.MONTHLY_ADMISSION_DISCHARGE_LINE_SQL),
    (d.hourly_branch_occupancy, d.HOURLY_BRANCH_OCCUPANCY_SQL),
    (d.dashboard_kpi_summary, d.DASHBOARD_KPI_SUMMARY_SQL),
    (d.dashboard_branch_comparison, d.DASHBOARD_BRANCH_COMPARISON_SQL),
    (d.dashboard_department_comparison, d.DASHBOARD_DEPARTMENT_COMPARISON_SQL),
    (d.outcomes_pie, d.OUTCOMES_PIE_SQL),
    (d.trends_monthly_dataset, d.TRENDS_MONTHLY_DATASET_SQL),
    (d.alos_by_period, d.ALOS_BY_PERIOD_SQL),
    (d.outcome_distribution_report, d.OUTCOME_DISTRIBUTION_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, query, sql):
    rel = duck.sql(sql)
    assert_same_rows(query(spark, sf_dir), rel, columns=rel.columns)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    rel = duck_odd.sql(sql)
    assert_same_rows(query(spark, odd_dir), rel, columns=rel.columns)


def test_filters_narrow_the_rows(spark, sf_dir):
    all_rows = d.admission_drilldown(spark, sf_dir).count()
    some = d.admission_drilldown(spark, sf_dir, branch_ids=[1], date_from="2026-01-01", date_to="2026-03-31").collect()
    assert 0 < len(some) < all_rows
    assert all(r.branch_id == 1 and r.period_date.year == 2026 and r.period_date.month <= 3 for r in some)
    mid_month = d.outcome_distribution_report(spark, sf_dir, date_from="2026-01-15").collect()
    assert mid_month and all(r.period_month.isoformat() >= "2026-02-01" for r in mid_month)
