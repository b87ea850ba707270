"""Datasets behind the dashboards and the per-endpoint report rows, built on the KPI views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, null_to_zero, pct, round2, where_admitted_between, where_date_between, where_in
from carepulse.operators.stays import of_admissions, stays as stays_of
from carepulse.plans import views
from carepulse.plans.readmissions import readmission_pairs
from carepulse.plans.reports import reporting_period
from carepulse.plans.sql_parts import STAYS_CTE
from carepulse.plans.summary import filtered_admissions, stored_stays
from carepulse.plans.trends import branch_rows, census_with_branch_pct, default_window, department_rows
from carepulse.sources.tables import tables_of


# ---------------------------------------------------------------- bar and line charts
def doctor_utilization_by_department(
    spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None
) -> DataFrame:
    """Mean of the doctor-day utilisation rows per department."""
    rows = where_date_between(
        where_in(views.doctor_utilization_view(spark, source), "branch_id", branch_ids), "period_date", date_from, date_to
    )
    return rows.groupBy("department_id", "department_name", "branch_id", "branch_name").agg(
        round2(F.avg("utilization_pct")).alias("avg_utilization_pct"), F.count("*").alias("doctor_days")
    )


def procedure_volume_by_department(
    spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None
) -> DataFrame:
    """Procedure records per (admission branch, department)."""
    rows = where_date_between(
        where_in(views.procedure_volume_view(spark, source), "branch_id", branch_ids), "period_date", date_from, date_to
    )
    return rows.groupBy("department_id", "department_name", "branch_id", "branch_name").agg(
        F.sum("procedure_count").alias("procedure_count")
    )



def alos_by_department(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None) -> DataFrame:
    """Mean stay per department weighting every stay equally (not a mean of daily means)."""
    t = tables_of(spark, source)
    stays = where_date_between(where_in(views.stays_with_period(t), "branch_id", branch_ids), "period_date", date_from, date_to)
    agg = stays.groupBy("branch_id", "department_id").agg(
        F.count("*").alias("discharge_count"), round2(F.avg("los_days")).alias("alos_days")
    )
    return agg.join(views.branch_names(t), "branch_id").join(views.department_names(t), "department_id").select(
        "department_id", "department_name", "branch_id", "branch_name", "discharge_count", "alos_days"
    )


ALOS_BY_DEPARTMENT_SQL = "WITH" + STAYS_CTE + """
SELECT s.department_id, d.name AS department_name, s.branch_id, b.name AS branch_name, count(*) AS discharge_count,
       round(avg(s.los), 2) AS alos_days
FROM stays s JOIN hospital_branches b ON b.branch_id = s.branch_id JOIN departments d ON d.department_id = s.department_id
GROUP BY 1, 2, 3, 4"""


def icu_ventilator_daily(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None) -> DataFrame:
    """Daily means of the ICU and ventilator utilisation rows."""
    rows = where_date_between(
        where_in(views.icu_utilization_view(spark, source), "branch_id", branch_ids), "record_date", date_from, date_to
    )
    return rows.groupBy("record_date").agg(
        round2(F.avg("icu_occupancy_pct")).alias("icu_occupancy_pct"),
        round2(F.avg("ventilator_utilization_pct")).alias("ventilator_utilization_pct"),
    )


def admission_drilldown(
    spark: SparkSession, source, branch_ids=None, department_ids=None, date_from=None, date_to=None
) -> DataFrame:
    """Daily admission and discharge counts by department for chosen branches, departments and dates."""
    rows = where_in(
        where_in(views.admission_discharge_counts(spark, source), "branch_id", branch_ids), "department_id", department_ids
    )
    return where_date_between(rows, "period_date", date_from, date_to).select(
        "branch_id", "department_id", "period_date", "department_name", "admissions", "discharges"
    )


ADMISSION_DRILLDOWN_SQL = f"""
WITH v AS ({views.ADMISSION_DISCHARGE_COUNTS_SQL})
SELECT branch_id, department_id, period_date, department_name, admissions, discharges FROM v"""


def monthly_admission_discharge_line(
    spark: SparkSession, source, branch_ids=None, month_from=None, month_to=None
) -> DataFrame:
    """Monthly sums of the daily admission and discharge counts."""
    rows = where_date_between(
        where_in(views.admission_discharge_counts(spark, source), "branch_id", branch_ids), "period_month", month_from, month_to
    )
    return rows.groupBy("period_month").agg(
        F.sum("admissions").alias("admissions"), F.sum("discharges").alias("discharges")
    )


MONTHLY_ADMISSION_DISCHARGE_LINE_SQL = f"""
WITH v AS ({views.ADMISSION_DISCHARGE_COUNTS_SQL})
SELECT period_month, sum(admissions) AS admissions, sum(discharges) AS discharges FROM v GROUP BY 1"""


def emergency_scheduled_split(spark: SparkSession, source, branch_ids=None, month_from=None, month_to=None) -> DataFrame:
    """Total emergency, scheduled and other admissions over a range of months, one row."""
    rows = where_date_between(
        where_in(views.emergency_scheduled_ratio(spark, source), "branch_id", branch_ids), "period_month", month_from, month_to
    )
    sums = rows.agg(
        F.coalesce(F.sum("emergency_count"), F.lit(0)).alias("e"),
        F.coalesce(F.sum("scheduled_count"), F.lit(0)).alias("s"),
        F.coalesce(F.sum("total_admissions"), F.lit(0)).alias("n"),
    )
    return sums.select(
        F.col("e").cast("bigint").alias("emergency_count"), F.col("s").cast("bigint").alias("scheduled_count"),
        (F.col("n") - F.col("e") - F.col("s")).cast("bigint").alias("other_count"),
    )



def occupancy_by_department(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None) -> DataFrame:
    """Mean bed occupancy per department name; whole-branch readings form the null-name group."""
    rows = where_date_between(
        where_in(views.bed_occupancy_view(spark, source), "branch_id", branch_ids), "record_date", date_from, date_to
    )
    return rows.groupBy("department_name").agg(
        round2(F.avg("occupancy_pct")).alias("avg_occupancy_pct"), F.count("*").alias("readings")
    )


def hourly_branch_occupancy(spark: SparkSession, source) -> DataFrame:
    """Every census reading against its branch's bed count."""
    rows = census_with_branch_pct(tables_of(spark, source))
    return rows.select(
        "allocation_id", "record_date", "record_hour", "branch_name", "beds_occupied", "bed_count",
        round2("bed_pct").alias("occupancy_pct"),
    )


HOURLY_BRANCH_OCCUPANCY_SQL = """
SELECT r.allocation_id, r.record_date, r.record_hour, b.name AS branch_name, r.beds_occupied, b.bed_count,
       round(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0), 2) AS occupancy_pct
FROM resource_allocation r JOIN hospital_branches b USING (branch_id)"""


# ---------------------------------------------------------------- summary datasets
def dashboard_kpi_summary(spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Stay counts, rounded mean stay, outcome and case-mix counts for a window (default: last 90 days)."""
    t = tables_of(spark, source)
    start, end = default_window(date_from, date_to, 90, as_of)
    stays = stays_of(filtered_admissions(t, None, None, start, end), t.discharges)
    outcome = F.col("outcome_code")
    return stays.agg(
        F.count("*").alias("total_admissions"),
        F.count("*").alias("total_discharges"),
        round2(F.avg("los_days")).alias("avg_length_of_stay_days"),
        F.count_if(outcome == "Recovered").alias("outcome_recovered"),
        F.count_if(outcome == "Improved").alias("outcome_improved"),
        F.count_if(outcome == "Transferred").alias("outcome_transferred"),
        F.count_if(outcome == "Deceased").alias("outcome_deceased"),
        F.count_if(views.is_emergency()).alias("emergency_cases"),
        F.count_if(views.is_scheduled()).alias("scheduled_cases"),
    )


DASHBOARD_KPI_SUMMARY_SQL = "WITH" + STAYS_CTE + """
SELECT count(*) AS total_admissions, count(*) AS total_discharges, round(avg(los), 2) AS avg_length_of_stay_days,
       count(*) FILTER (WHERE outcome_code = 'Recovered') AS outcome_recovered,
       count(*) FILTER (WHERE outcome_code = 'Improved') AS outcome_improved,
       count(*) FILTER (WHERE outcome_code = 'Transferred') AS outcome_transferred,
       count(*) FILTER (WHERE outcome_code = 'Deceased') AS outcome_deceased,
       count(*) FILTER (WHERE admission_type = 'Emergency') AS emergency_cases,
       count(*) FILTER (WHERE admission_type IN ('Scheduled', 'Transfer')) AS scheduled_cases
FROM stays WHERE admission_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'"""


def dashboard_branch_comparison(spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Branches by admissions, rounded mean stay and unrounded cost per billed admission."""
    start, end = default_window(date_from, date_to, 365, as_of)
    rows = branch_rows(tables_of(spark, source), start, end, with_readmissions=False, with_census=False)
    return rows.select(
        "branch_id", "branch_name", "city", F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
        round2("los").alias("avg_los_days"),
        (F.col("billed").cast("double") / F.nullif("billed_admissions", F.lit(0))).alias("cost_per_discharge_inr"),
    )


DASHBOARD_BRANCH_COMPARISON_SQL = "WITH" + STAYS_CTE + """,
ca AS (SELECT * FROM admissions
       WHERE admission_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
agg AS (SELECT ca.branch_id, count(*) AS n, avg(s.los) AS los FROM ca LEFT JOIN stays s USING (admission_id) GROUP BY 1),
bill AS (SELECT ca.branch_id, CAST(sum(bl.total_amount) AS DOUBLE) / count(DISTINCT bl.admission_id) AS v
         FROM billing bl JOIN ca USING (admission_id) GROUP BY 1)
SELECT b.branch_id, b.name AS branch_name, b.city, COALESCE(agg.n, 0) AS admissions, round(agg.los, 2) AS avg_los_days,
       bill.v AS cost_per_discharge_inr
FROM hospital_branches b LEFT JOIN agg USING (branch_id) LEFT JOIN bill USING (branch_id)"""


def dashboard_department_comparison(
    spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """Departments by admissions, rounded mean stay and emergencies; departments without admissions too."""
    start, end = default_window(date_from, date_to, 365, as_of)
    rows = department_rows(tables_of(spark, source), None, start, end, with_procedures=False)
    return rows.select(
        "department_id", "department_code", "department_name", "branch_name",
        F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"), round2("los").alias("avg_los_days"),
        F.coalesce("emergency_count", F.lit(0)).cast("bigint").alias("emergency_count"),
    )


DASHBOARD_DEPARTMENT_COMPARISON_SQL = "WITH" + STAYS_CTE + """,
ca AS (SELECT * FROM admissions
       WHERE admission_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
agg AS (SELECT ca.department_id, count(*) AS n, avg(s.los) AS los, count(*) FILTER (WHERE ca.admission_type = 'Emergency') AS em
        FROM ca LEFT JOIN stays s USING (admission_id) GROUP BY 1)
SELECT d.department_id, d.code AS department_code, d.name AS department_name, b.name AS branch_name,
       COALESCE(agg.n, 0) AS admissions, round(agg.los, 2) AS avg_los_days, COALESCE(agg.em, 0) AS emergency_count
FROM departments d JOIN hospital_branches b ON b.branch_id = d.branch_id LEFT JOIN agg ON agg.department_id = d.department_id"""


def outcomes_pie(spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Stays per outcome code exactly as stored, for admissions in the window (default: last 90 days)."""
    t = tables_of(spark, source)
    start, end = default_window(date_from, date_to, 90, as_of)
    stays = stays_of(filtered_admissions(t, None, None, start, end), t.discharges, with_los=False)
    return stays.groupBy(F.col("outcome_code").alias("outcome")).agg(F.count("*").alias("count"))


OUTCOMES_PIE_SQL = "WITH" + STAYS_CTE + """
SELECT outcome_code AS outcome, count(*) AS count FROM stays
WHERE admission_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY 1"""


def trends_monthly_dataset(spark: SparkSession, source, date_from=None, date_to=None, as_of=AS_OF) -> DataFrame:
    """Stays and rounded mean stay per admission month (default: last 365 days)."""
    t = tables_of(spark, source)
    start, end = default_window(date_from, date_to, 365, as_of)
    stays = stays_of(filtered_admissions(t, None, None, start, end), t.discharges)
    return stays.groupBy(F.trunc(F.to_date("admission_at"), "month").alias("period")).agg(
        F.count("*").alias("admissions"), round2(F.avg("los_days")).alias("avg_los_days")
    )


TRENDS_MONTHLY_DATASET_SQL = "WITH" + STAYS_CTE + """
SELECT CAST(date_trunc('month', timezone('UTC', admission_at)) AS DATE) AS period, count(*) AS admissions,
       round(avg(los), 2) AS avg_los_days
FROM stays WHERE admission_at >= TIMESTAMPTZ '2025-06-30 00:00:00+00' AND admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY 1"""


def headline_cards(spark: SparkSession, source) -> DataFrame:
    """Big-number cards for the latest month with admissions that were discharged.

    The month is found first; its plain date bounds then cut census rows, admissions and discharges in their scans.
    """
    t = tables_of(spark, source)
    newest = of_admissions(t.admissions, t.discharges).agg(F.to_date(F.max("admission_at"))).first()[0] or AS_OF
    start, end = reporting_period(newest.year, newest.month)
    admissions = filtered_admissions(t, None, None, start, end)
    latest = views.executive_snapshot(spark, t.with_frames(admissions=admissions, discharges=of_admissions(t.discharges, admissions)))
    occupancy = where_date_between(views.bed_occupancy_view(spark, t), "record_date", start, end).agg(
        round2(F.avg("occupancy_pct")).alias("bed_occupancy_pct")
    )
    discharged = where_admitted_between(t.discharges, start, end, "discharge_at")
    month_stays = stored_stays(
        of_admissions(t.admissions, discharged).join(t.hospital_branches.select("branch_id"), "branch_id"), t
    )
    month_stays = where_admitted_between(month_stays, start, end, "discharge_at")  # a correction may have moved it
    flags = readmission_pairs(t, stays=month_stays).select(
        F.col("previous_admission_id").alias("admission_id"), F.lit(1).alias("readm")
    )
    readmission = month_stays.join(flags, "admission_id", "left").agg(
        F.when(F.count("*") > 0, round2(pct(F.count("readm"), F.count("*")))).alias("readmission_rate_pct")
    )
    return latest.select(
        "period_month", "total_admissions", "total_discharges", "alos_days",
        occupancy.scalar().alias("bed_occupancy_pct"), readmission.scalar().alias("readmission_rate_pct"),
    )


# ---------------------------------------------------------------- report rows
def alos_by_period(
    spark: SparkSession, source, branch_ids=None, department_ids=None, date_from=None, date_to=None, group_by: str = "month"
) -> DataFrame:
    """alos_view rows filtered and labelled by day or month, without re-aggregation."""
    if group_by not in ("month", "day"):
        raise ValueError("group_by must be 'month' or 'day'")
    rows = where_in(where_in(views.alos_view(spark, source), "branch_id", branch_ids), "department_id", department_ids)
    rows = where_date_between(rows, "period_date", date_from, date_to)
    period = F.col("period_month") if group_by == "month" else F.col("period_date")
    return rows.select(
        "branch_id", "branch_name", "department_id", "department_name", "period_date", period.alias("period"),
        "discharge_count", null_to_zero("alos_days").alias("alos_days"),
    )


ALOS_BY_PERIOD_SQL = f"""
WITH v AS ({views.ALOS_VIEW_SQL})
SELECT branch_id, branch_name, department_id, department_name, period_date, period_month AS period, discharge_count,
       COALESCE(alos_days, 0) AS alos_days FROM v"""


def outcome_distribution_report(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None) -> DataFrame:
    """Outcome rows whose month start lies within the range (a mid-month start drops that month)."""
    rows = where_in(views.outcome_distribution_view(spark, source), "branch_id", branch_ids)
    return where_date_between(rows, "period_month", date_from, date_to)


OUTCOME_DISTRIBUTION_REPORT_SQL = views.OUTCOME_DISTRIBUTION_VIEW_SQL


def bed_occupancy_report(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None) -> DataFrame:
    """Hourly occupancy rows for dates and branches; a null percentage is reported as 0."""
    rows = where_date_between(
        where_in(views.bed_occupancy_view(spark, source), "branch_id", branch_ids), "record_date", date_from, date_to
    )
    return rows.select(
        "allocation_id", "branch_name", "record_date", "record_hour", "beds_occupied", "total_beds",
        null_to_zero("occupancy_pct").alias("occupancy_pct"),
    )


def icu_utilization_report(spark: SparkSession, source, branch_ids=None, date_from=None, date_to=None) -> DataFrame:
    """ICU and ventilator rows for dates and branches; null percentages are reported as 0."""
    rows = where_date_between(
        where_in(views.icu_utilization_view(spark, source), "branch_id", branch_ids), "record_date", date_from, date_to
    )
    return rows.select(
        "allocation_id", "branch_name", "record_date", "record_hour", "icu_occupied", "icu_beds", "ventilators_used",
        "ventilator_count", null_to_zero("icu_occupancy_pct").alias("icu_occupancy_pct"),
        null_to_zero("ventilator_utilization_pct").alias("ventilator_utilization_pct"),
    )


