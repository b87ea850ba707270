"""Period trends, department and branch comparisons, and peak-hour profiles of admissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import (
    AS_OF,
    as_date,
    as_instant,
    day_of_week_sunday0,
    pct,
    round2,
    ts_lit,
    where_date_between,
    where_in,
)
from carepulse.operators.stays import admissions_with_discharge, of_admissions, stays as stays_of
from carepulse.plans.readmissions import readmission_pairs
from carepulse.plans.sql_parts import READMISSIONS_CTE, STAYS_CTE
from carepulse.plans.summary import filtered_admissions
from carepulse.plans.views import bills_per_admission, is_emergency, procedure_records
from carepulse.session import checkpoint_root
from carepulse.sources.tables import Tables, tables_of

GRANULARITIES = {"daily": "day", "weekly": "week", "monthly": "month", "quarterly": "quarter"}


def default_window(date_from, date_to, days: int, as_of=AS_OF) -> tuple[dt.date, dt.date]:
    """date_to defaults to as_of and date_from to as_of - days."""
    end = as_date(date_to) if date_to is not None else as_date(as_of)
    start = as_date(date_from) if date_from is not None else as_date(as_of) - dt.timedelta(days=days)
    return start, end


def period_start(column: Column, granularity: str) -> Column:
    """Start of the UTC day, Monday-based week, month or quarter, as a date."""
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {sorted(GRANULARITIES)}")
    return F.to_date(F.date_trunc(GRANULARITIES[granularity], column))


def period_label(start: Column, granularity: str) -> Column:
    """'yyyy-MM-dd' for days and weeks, 'yyyy-MM' for months, 'yyyy-Q' for quarters."""
    if granularity in ("daily", "weekly"):
        return F.date_format(start, "yyyy-MM-dd")
    if granularity == "monthly":
        return F.date_format(start, "yyyy-MM")
    return F.concat(F.year(start).cast("string"), F.lit("-"), F.quarter(start).cast("string"))


def census_with_branch_pct(t: Tables) -> DataFrame:
    """Census rows joined to their branch with 100 * beds_occupied / branch bed_count."""
    return t.resource_allocation.join(
        t.hospital_branches.select("branch_id", F.col("name").alias("branch_name"), "bed_count", "icu_beds", "ventilator_count"),
        "branch_id",
    ).withColumn("bed_pct", pct("beds_occupied", "bed_count"))


# ---------------------------------------------------------------- admission_trends
def trends(t: Tables, granularity, branch_ids, department_ids, start: dt.date, end: dt.date) -> DataFrame:
    admissions = filtered_admissions(t, branch_ids, department_ids, start, end)
    stays = stays_of(admissions, t.discharges).withColumn("period_dt", period_start(F.col("admission_at"), granularity))
    counts = stays.groupBy("period_dt").agg(F.count("*").alias("n"), F.avg("los_days").alias("los"))
    census = where_date_between(where_in(census_with_branch_pct(t), "branch_id", branch_ids), "record_date", start, end)
    occupancy = (
        census.withColumn("period", period_label(period_start(F.col("record_date"), granularity), granularity))
        .groupBy("period")
        .agg(F.avg("bed_pct").alias("occ"))
    )
    return (
        counts.withColumn("period", period_label(F.col("period_dt"), granularity))
        .join(occupancy, "period", "left")
        .select(
            "period", "period_dt", F.col("n").alias("admissions"), F.col("n").alias("discharges"),
            round2("los").alias("avg_los_days"), F.coalesce(round2("occ"), F.lit(0.0)).alias("occupancy_pct"),
        )
    )


def admission_trends(
    spark: SparkSession, source, granularity: str = "monthly", branch_ids=None, department_ids=None,
    date_from=None, date_to=None, as_of=AS_OF,
) -> DataFrame:
    """Stays, mean stay and bed occupancy per day, week, month or quarter (default: last 90 days)."""
    start, end = default_window(date_from, date_to, 90, as_of)
    return trends(tables_of(spark, source), granularity, branch_ids, department_ids, start, end)


def admission_trends_sql(date_from: str, date_to: str) -> str:
    """DuckDB statement of the monthly trend rows for a window, no filters."""
    return "WITH" + STAYS_CTE + f""",
fs AS (SELECT *, CAST(date_trunc('month', timezone('UTC', admission_at)) AS DATE) AS pdt FROM stays
       WHERE admission_at >= TIMESTAMPTZ '{date_from} 00:00:00+00' AND admission_at < TIMESTAMPTZ '{date_to} 00:00:00+00' + INTERVAL 1 DAY),
occ AS (SELECT strftime(r.record_date, '%Y-%m') AS period, avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS v
        FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
        WHERE r.record_date BETWEEN DATE '{date_from}' AND DATE '{date_to}' GROUP BY 1)
SELECT strftime(pdt, '%Y-%m') AS period, pdt AS period_dt, count(*) AS admissions, count(*) AS discharges,
       round(avg(los), 2) AS avg_los_days, COALESCE(round(any_value(occ.v), 2), 0) AS occupancy_pct
FROM fs LEFT JOIN occ ON occ.period = strftime(pdt, '%Y-%m') GROUP BY pdt"""


ADMISSION_TRENDS_SQL = admission_trends_sql("2026-04-01", "2026-06-30")


# ---------------------------------------------------------------- department_comparison
def department_rows(t: Tables, branch_ids, start: dt.date, end: dt.date, with_procedures: bool = True) -> DataFrame:
    """Per department: counted admissions, mean stay of the discharged ones, procedures, emergencies."""
    counted = filtered_admissions(t, branch_ids, None, start, end)
    per_dept = admissions_with_discharge(counted, t.discharges).groupBy("department_id").agg(
        F.count("*").alias("admissions"),
        F.avg("los_days").alias("los"),
        F.count_if(is_emergency()).alias("emergency_count"),
    )
    procedures = (
        procedure_records(
            t.procedures.select("admission_id", "procedure_record_id"), counted.select("admission_id", "department_id")
        )
        .groupBy("department_id")
        .agg(F.count("*").alias("procedure_volume"))
    )
    departments = t.departments.select(
        "department_id", F.col("code").alias("department_code"), F.col("name").alias("department_name"), "branch_id"
    ).join(t.hospital_branches.select("branch_id", F.col("name").alias("branch_name")), "branch_id")
    rows = departments.join(per_dept, "department_id", "left")
    return rows.join(procedures, "department_id", "left") if with_procedures else rows


def department_comparison(
    spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """Every department with admissions, mean stay, procedure volume and emergencies (default: last 365 days)."""
    start, end = default_window(date_from, date_to, 365, as_of)
    rows = department_rows(tables_of(spark, source), branch_ids, start, end)
    admissions = F.coalesce("admissions", F.lit(0)).cast("bigint")
    return rows.select(
        "department_id", "department_code", "department_name", "branch_name", admissions.alias("admissions"),
        admissions.alias("discharges"), F.coalesce(round2("los"), F.lit(0.0)).alias("avg_los_days"),
        F.coalesce("procedure_volume", F.lit(0)).cast("bigint").alias("procedure_volume"),
        F.coalesce("emergency_count", F.lit(0)).cast("bigint").alias("emergency_count"),
    )


def department_comparison_sql(date_from: str, date_to: str) -> str:
    return "WITH" + STAYS_CTE + f""",
ca AS (SELECT * FROM admissions
       WHERE admission_at >= TIMESTAMPTZ '{date_from} 00:00:00+00' AND admission_at < TIMESTAMPTZ '{date_to} 00:00:00+00' + INTERVAL 1 DAY),
agg AS (SELECT ca.department_id, count(*) AS n, avg(s.los) AS los, count(*) FILTER (WHERE ca.admission_type = 'Emergency') AS em
        FROM ca LEFT JOIN stays s USING (admission_id) GROUP BY 1),
pr AS (SELECT ca.department_id, count(DISTINCT p.procedure_record_id) AS v FROM procedures p JOIN ca USING (admission_id) GROUP BY 1)
SELECT d.department_id, d.code AS department_code, d.name AS department_name, b.name AS branch_name,
       COALESCE(agg.n, 0) AS admissions, COALESCE(agg.n, 0) AS discharges, COALESCE(round(agg.los, 2), 0) AS avg_los_days,
       COALESCE(pr.v, 0) AS procedure_volume, COALESCE(agg.em, 0) AS emergency_count
FROM departments d JOIN hospital_branches b ON b.branch_id = d.branch_id
LEFT JOIN agg ON agg.department_id = d.department_id LEFT JOIN pr ON pr.department_id = d.department_id"""


DEPARTMENT_COMPARISON_SQL = department_comparison_sql("2025-06-30", "2026-06-30")


# ---------------------------------------------------------------- branch_comparison
def branch_rows(t: Tables, start: dt.date, end: dt.date, with_readmissions: bool = True, with_census: bool = True) -> DataFrame:
    """Per branch: counted admissions, mean stay, billed cost, readmissions and mean census occupancy.

    Discharges and bills of other admissions are left out before they are ranked and summed. The counted admissions are
    stored before their readmissions are sought, which takes several passes over them.
    """
    admissions = filtered_admissions(t, None, None, start, end).select("admission_id", "patient_id", "branch_id", "admission_at")
    counted = admissions_with_discharge(admissions, of_admissions(t.discharges, admissions))
    if with_readmissions:
        checkpoint_root(t.spark)
        counted = counted.checkpoint()
        window_stays = counted.filter(F.col("discharge_id").isNotNull())
        flags = readmission_pairs(t, stays=window_stays).select(
            F.col("previous_admission_id").alias("admission_id"), F.lit(1).alias("readm")
        )
        counted = counted.join(flags, "admission_id", "left")
    else:
        counted = counted.withColumn("readm", F.lit(None).cast("int"))
    per_branch = (
        counted.join(bills_per_admission(t, admissions), "admission_id", "left")
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("admissions"),
            F.avg("los_days").alias("los"),
            F.sum("billed_inr").alias("billed"),
            F.count("bills").alias("billed_admissions"),
            F.count("readm").alias("readmitted"),
        )
    )
    branches = t.hospital_branches.select("branch_id", F.col("name").alias("branch_name"), "city")
    rows = branches.join(per_branch, "branch_id", "left")
    if not with_census:
        return rows
    census = where_date_between(census_with_branch_pct(t), "record_date", start, end)
    occupancy = census.groupBy("branch_id").agg(F.avg("bed_pct").alias("occ"))
    return rows.join(occupancy, "branch_id", "left")


def branch_comparison(spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Every branch with admissions, mean stay, cost per billed stay, readmission % and occupancy."""
    start, end = default_window(date_from, date_to, 365, as_of)
    rows = branch_rows(tables_of(spark, source), start, end)
    admissions = F.coalesce("admissions", F.lit(0)).cast("bigint")
    cost = F.col("billed").cast("double") / F.nullif("billed_admissions", F.lit(0))
    readmission = F.coalesce("readmitted", F.lit(0)) * F.lit(100.0) / F.greatest(admissions, F.lit(1))
    return rows.select(
        "branch_id", "branch_name", "city", admissions.alias("admissions"), admissions.alias("discharges"),
        F.coalesce(round2("los"), F.lit(0.0)).alias("avg_los_days"),
        F.coalesce(round2(cost), F.lit(0.0)).alias("cost_per_discharge_inr"),
        round2(readmission).alias("readmission_rate_pct"),
        F.coalesce(round2("occ"), F.lit(0.0)).alias("bed_occupancy_pct"),
    )


def branch_comparison_sql(date_from: str, date_to: str) -> str:
    return "WITH" + READMISSIONS_CTE + f""",
ca AS (SELECT * FROM admissions
       WHERE admission_at >= TIMESTAMPTZ '{date_from} 00:00:00+00' AND admission_at < TIMESTAMPTZ '{date_to} 00:00:00+00' + INTERVAL 1 DAY),
agg AS (SELECT ca.branch_id, count(*) AS n, avg(s.los) AS los,
               count(*) FILTER (WHERE ca.admission_id IN (SELECT previous_admission_id FROM readm)) AS re
        FROM ca LEFT JOIN stays s USING (admission_id) GROUP BY 1),
bill AS (SELECT ca.branch_id, CAST(sum(bl.total_amount) AS DOUBLE) / count(DISTINCT bl.admission_id) AS v
         FROM billing bl JOIN ca USING (admission_id) GROUP BY 1),
occ AS (SELECT r.branch_id, avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS v
        FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
        WHERE r.record_date BETWEEN DATE '{date_from}' AND DATE '{date_to}' GROUP BY 1)
SELECT b.branch_id, b.name AS branch_name, b.city, COALESCE(agg.n, 0) AS admissions, COALESCE(agg.n, 0) AS discharges,
       COALESCE(round(agg.los, 2), 0) AS avg_los_days, COALESCE(round(bill.v, 2), 0) AS cost_per_discharge_inr,
       round(COALESCE(agg.re, 0) * 100.0 / greatest(COALESCE(agg.n, 0), 1), 2) AS readmission_rate_pct,
       COALESCE(round(occ.v, 2), 0) AS bed_occupancy_pct
FROM hospital_branches b LEFT JOIN agg USING (branch_id) LEFT JOIN bill USING (branch_id) LEFT JOIN occ USING (branch_id)"""


BRANCH_COMPARISON_SQL = branch_comparison_sql("2025-06-30", "2026-06-30")


# ---------------------------------------------------------------- peak hours
def peak_hours(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Admissions per UTC hour of day over a period (default: last 30 days); empty hours are absent."""
    start, end = default_window(date_from, date_to, 30, as_of)
    admissions = filtered_admissions(tables_of(spark, source), branch_ids, None, start, end)
    return admissions.groupBy(F.hour("admission_at").alias("hour")).agg(F.count("*").alias("admissions_count"))


def peak_weekday_hours(
    spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """Admissions per (day of week, hour), Sunday = 0, over a period (default: last 30 days)."""
    start, end = default_window(date_from, date_to, 30, as_of)
    admissions = filtered_admissions(tables_of(spark, source), branch_ids, None, start, end)
    return admissions.groupBy(
        day_of_week_sunday0("admission_at").alias("day_of_week"), F.hour("admission_at").alias("hour")
    ).agg(F.count("*").alias("admissions_count"))


def drilldown_admissions(t: Tables, from_ts, to_ts, branch_id, department_id, as_of) -> DataFrame:
    """Admissions in [from_ts, to_ts) matching the optional branch and department ids."""
    day = as_date(as_of)
    start = as_instant(from_ts) if from_ts is not None else as_instant(day - dt.timedelta(days=30))
    stop = as_instant(to_ts) if to_ts is not None else as_instant(day + dt.timedelta(days=1))
    admissions = t.admissions.filter((F.col("admission_at") >= ts_lit(start)) & (F.col("admission_at") < ts_lit(stop)))
    if branch_id is not None:
        admissions = admissions.filter(F.col("branch_id") == int(branch_id))
    if department_id is not None:
        admissions = admissions.filter(F.col("department_id") == int(department_id))
    return admissions


def peak_hour_by_department(
    spark: SparkSession, source, from_ts=None, to_ts=None, branch_id=None, department_id=None, as_of=AS_OF
) -> DataFrame:
    """Admissions per hour for a timestamp range and optionally one branch and one department."""
    admissions = drilldown_admissions(tables_of(spark, source), from_ts, to_ts, branch_id, department_id, as_of)
    return admissions.groupBy(F.hour("admission_at").alias("hour")).agg(F.count("*").alias("admissions_count"))


def peak_day_of_week(
    spark: SparkSession, source, from_ts=None, to_ts=None, branch_id=None, department_id=None, as_of=AS_OF
) -> DataFrame:
    """Admissions per day of week (Sunday = 0) for a timestamp range."""
    admissions = drilldown_admissions(tables_of(spark, source), from_ts, to_ts, branch_id, department_id, as_of)
    return admissions.groupBy(day_of_week_sunday0("admission_at").alias("day_of_week")).agg(
        F.count("*").alias("admissions_count")
    )


_LAST_30 = "admission_at >= TIMESTAMPTZ '2026-05-31 00:00:00+00' AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"
PEAK_HOURS_SQL = f"""
SELECT CAST(hour(timezone('UTC', admission_at)) AS INTEGER) AS hour, count(*) AS admissions_count
FROM admissions WHERE {_LAST_30} GROUP BY 1"""
PEAK_WEEKDAY_HOURS_SQL = f"""
SELECT CAST(dayofweek(timezone('UTC', admission_at)) AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', admission_at)) AS INTEGER) AS hour, count(*) AS admissions_count
FROM admissions WHERE {_LAST_30} GROUP BY 1, 2"""
PEAK_HOUR_BY_DEPARTMENT_SQL = PEAK_HOURS_SQL
PEAK_DAY_OF_WEEK_SQL = f"""
SELECT CAST(dayofweek(timezone('UTC', admission_at)) AS INTEGER) AS day_of_week, count(*) AS admissions_count
FROM admissions WHERE {_LAST_30} GROUP BY 1"""
