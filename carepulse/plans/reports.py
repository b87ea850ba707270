"""Report jobs: CSV exports, multi-section reports and publication of the KPI views as tables.

Each job writes its files under ``out_dir`` (default: a fresh folder below the shared checkpoint root)
and returns a DataFrame read back from what it wrote, so the result reflects the files.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date
from carepulse.plans import views
from carepulse.plans.alerts import bottleneck_rows, resource_alert_rows
from carepulse.plans.readmissions import write_readmissions
from carepulse.plans.summary import filtered_admissions, kpi_row, stored_stays
from carepulse.plans.trends import branch_comparison, default_window, department_comparison, trends
from carepulse.session import job_dir
from carepulse.sources.files import write_csv, write_dataset
from carepulse.sources.tables import tables_of


def kpi_summary_export(
    spark: SparkSession, source, branch_ids=None, department_ids=None, date_from=None, date_to=None, as_of=AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """The KPI row of a period (default: last 90 days) as one CSV file with a header."""
    start, end = default_window(date_from, date_to, 90, as_of)
    row = kpi_row(tables_of(spark, source), branch_ids, department_ids, start, end)
    return write_csv(row, f"{job_dir(spark, 'kpi_summary_export', out_dir)}/kpi_summary.csv")


def trends_export(
    spark: SparkSession, source, granularity: str = "monthly", branch_ids=None, date_from=None, date_to=None,
    as_of=AS_OF, out_dir: str | None = None,
) -> DataFrame:
    """Period trends (default: monthly over the last 365 days) as a CSV file named after the granularity."""
    start, end = default_window(date_from, date_to, 365, as_of)
    rows = trends(tables_of(spark, source), granularity, branch_ids, None, start, end)
    return write_csv(rows, f"{job_dir(spark, 'trends_export', out_dir)}/trends_{granularity}.csv", ["period_dt"])


def department_wise_export(
    spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The department comparison of a period (default: last 365 days) as a CSV file."""
    rows = department_comparison(spark, source, branch_ids, date_from, date_to, as_of)
    order = [F.col("admissions").desc(), F.col("department_id")]
    return write_csv(rows, f"{job_dir(spark, 'department_wise_export', out_dir)}/department_wise.csv", order)


def branch_comparison_export(
    spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The branch comparison of a period (default: last 365 days) as a CSV file."""
    rows = branch_comparison(spark, source, date_from, date_to, as_of)
    order = [F.col("admissions").desc(), F.col("branch_id")]
    return write_csv(rows, f"{job_dir(spark, 'branch_comparison_export', out_dir)}/branch_comparison.csv", order)


def _section_counts(spark: SparkSession, written: dict[str, DataFrame], extra: dict | None = None) -> DataFrame:
    parts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("section"), *(extra or {}).values(), "row_count")
        for name, df in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_performance_report(
    spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF, out_dir: str | None = None
) -> DataFrame:
    """KPI summary, monthly trends and branch comparison of one period, each written as its own dataset."""
    start, end = default_window(date_from, date_to, 365, as_of)
    root = job_dir(spark, "monthly_performance_report", out_dir)
    t = tables_of(spark, source)
    t = write_readmissions(t, f"{root}/_work/readmissions", stored_stays(filtered_admissions(t, None, None, start, end), t))
    sections = {
        "KPI Summary": ("kpi_summary", kpi_row(t, branch_ids, None, start, end)),
        "Monthly Trends": ("monthly_trends", trends(t, "monthly", branch_ids, None, start, end)),
        "Branch Comparison": ("branch_comparison", branch_comparison(spark, t, start, end)),
    }
    written = {name: write_dataset(df, f"{root}/section={folder}") for name, (folder, df) in sections.items()}
    return _section_counts(spark, written)


def reporting_period(year: int | None = None, month: int | None = None, as_of=AS_OF) -> tuple[dt.date, dt.date]:
    """A given month in full; otherwise month-to-date of as_of, or the previous month when as_of is the 1st."""
    if year is not None and month is not None:
        return dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1])
    day = as_date(as_of)
    if day.day == 1:
        last = day - dt.timedelta(days=1)
        return last.replace(day=1), last
    return day.replace(day=1), day


def monthly_summary_report(
    spark: SparkSession, source, branch_ids=None, year: int | None = None, month: int | None = None, as_of=AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """KPIs, monthly trends, branch comparison, resource alerts and bottlenecks of a reporting period."""
    start, end = reporting_period(year, month, as_of)
    root = job_dir(spark, "monthly_summary_report", out_dir) + f"/period={start.isoformat()}_{end.isoformat()}"
    t = tables_of(spark, source)
    t = write_readmissions(t, f"{root}/_work/readmissions", stored_stays(filtered_admissions(t, None, None, start, end), t))
    sections = {
        "kpis": kpi_row(t, branch_ids, None, start, end),
        "monthly_trends": trends(t, "monthly", branch_ids, None, start, end),
        "branch_comparison": branch_comparison(spark, t, start, end),
        "alerts": resource_alert_rows(t, branch_ids, as_of),
        "bottlenecks": bottleneck_rows(t, branch_ids, start, end),
    }
    stamp = {"date_from": F.lit(start).alias("date_from"), "date_to": F.lit(end).alias("date_to")}
    written = {
        name: write_dataset(df.withColumn("report_date_from", F.lit(start)).withColumn("report_date_to", F.lit(end)),
                            f"{root}/section={name}")
        for name, df in sections.items()
    }
    return _section_counts(spark, written, stamp)


def publish_kpi_views(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Write the eleven KPI views as tables (replacing earlier ones) and report their row counts."""
    root = job_dir(spark, "publish_kpi_views", out_dir)
    t = write_readmissions(tables_of(spark, source), f"{root}/_work/readmissions")
    written = {name: write_dataset(build(spark, t), f"{root}/{name}") for name, build in views.VIEWS.items()}
    return _section_counts(spark, written).withColumnRenamed("section", "view_name")
