"""Report jobs write their files and return what they wrote."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from carepulse.plans import reports, summary, trends
from tests.compare import assert_same_rows


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="carepulse-report-")


def test_kpi_summary_export_is_one_csv_row(spark, sf_dir):
    out = fresh_dir()
    got = reports.kpi_summary_export(spark, sf_dir, out_dir=out)
    files = glob.glob(os.path.join(out, "kpi_summary.csv", "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().strip().splitlines()
    assert lines[0].split(",") == list(summary.KPI_COLUMNS) and len(lines) == 2
    assert got.collect() == summary.kpi_summary(spark, sf_dir).collect()


def test_trends_export_named_after_granularity(spark, sf_dir):
    out = fresh_dir()
    got = reports.trends_export(spark, sf_dir, "quarterly", out_dir=out)
    assert os.path.isdir(os.path.join(out, "trends_quarterly.csv"))
    expected = trends.admission_trends(spark, sf_dir, "quarterly", date_from=dt.date(2025, 6, 30))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_comparison_exports(spark, sf_dir, duck):
    assert_same_rows(reports.department_wise_export(spark, sf_dir, out_dir=fresh_dir()), duck.sql(trends.DEPARTMENT_COMPARISON_SQL))
    assert_same_rows(reports.branch_comparison_export(spark, sf_dir, out_dir=fresh_dir()), duck.sql(trends.BRANCH_COMPARISON_SQL))


def test_monthly_performance_report_sections(spark, sf_dir):
    out = fresh_dir()
    counts = {r.section: r.row_count for r in reports.monthly_performance_report(spark, sf_dir, out_dir=out).collect()}
    assert counts["KPI Summary"] == 1
    assert counts["Branch Comparison"] == spark.read.parquet(f"{sf_dir}/hospital_branches.parquet").count()
    assert counts["Monthly Trends"] >= 12
    sections = sorted(name for name in os.listdir(out) if name.startswith("section="))
    assert sections == ["section=branch_comparison", "section=kpi_summary", "section=monthly_trends"]


def test_monthly_summary_period_resolution():
    assert reports.reporting_period(as_of=dt.date(2026, 6, 30)) == (dt.date(2026, 6, 1), dt.date(2026, 6, 30))
    assert reports.reporting_period(as_of=dt.date(2026, 6, 1)) == (dt.date(2026, 5, 1), dt.date(2026, 5, 31))
    assert reports.reporting_period(2024, 2) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_monthly_summary_report(spark, sf_dir):
    rows = reports.monthly_summary_report(spark, sf_dir, out_dir=fresh_dir()).collect()
    assert {r.section for r in rows} == {"kpis", "monthly_trends", "branch_comparison", "alerts", "bottlenecks"}
    assert all(r.date_from == dt.date(2026, 6, 1) and r.date_to == dt.date(2026, 6, 30) for r in rows)
    assert {r.section: r.row_count for r in rows}["kpis"] == 1


def test_trends_csv_is_in_period_order(spark, sf_dir):
    out = fresh_dir()
    reports.trends_export(spark, sf_dir, "daily", out_dir=out)
    lines = open(glob.glob(os.path.join(out, "trends_daily.csv", "*.csv"))[0]).read().strip().splitlines()[1:]
    periods = [line.split(",")[0] for line in lines]
    assert periods == sorted(periods) and len(periods) > 100
