"""Approximate distinct counts and quantiles, top procedures and the department scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date, month_start, pct, round2, ts_lit, utc_date
from carepulse.operators.stays import admissions_with_discharge, stays as stays_of
from carepulse.plans.readmissions import readmission_pairs
from carepulse.plans.sql_parts import READMISSIONS_CTE
from carepulse.plans.views import bills_per_admission, branch_names, department_names, procedure_records
from carepulse.sources.tables import tables_of


def approx_distinct_patients(spark: SparkSession, source, relative_error: float = 0.01) -> DataFrame:
    """Admissions and a HyperLogLog++ estimate of distinct patients per branch and admission month.

    The sketch merges map-side, so no group ever holds its patient ids in one place. A 1% standard
    error keeps every group well inside a 5% bound (five standard deviations), even over many groups.
    """
    t = tables_of(spark, source)
    return (
        t.admissions.withColumn("period_month", month_start(utc_date("admission_at")))
        .groupBy("branch_id", "period_month")
        .agg(F.count("*").alias("admissions"), F.approx_count_distinct("patient_id", relative_error).alias("approx_patients"))
    )


APPROX_DISTINCT_PATIENTS_EXACT_SQL = """
SELECT branch_id, CAST(date_trunc('month', timezone('UTC', admission_at)) AS DATE) AS period_month, count(*) AS admissions,
       count(DISTINCT patient_id) AS exact_patients
FROM admissions GROUP BY 1, 2"""


def approx_los_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Stays and approximate median / 90th-percentile stay per admission department.

    ``percentile_approx`` keeps a mergeable quantile summary per group with rank error ≤ 1/accuracy.
    """
    t = tables_of(spark, source)
    return stays_of(t.admissions, t.discharges).groupBy("department_id").agg(
        F.count("*").alias("stays"),
        F.percentile_approx("los_days", 0.5, accuracy).alias("median_los_days"),
        F.percentile_approx("los_days", 0.9, accuracy).alias("p90_los_days"),
    )


def top_procedures_by_branch(spark: SparkSession, source, top: int = 5) -> DataFrame:
    """The ``top`` most frequent procedure codes (as stored) of each admission branch.

    Counting per (branch, code) happens before the ranking window, so the window only sees one row per
    code; the rank filter becomes a per-partition group limit ahead of the sort.
    """
    t = tables_of(spark, source)
    records = t.procedures.select("admission_id", "procedure_record_id", "procedure_code")
    counts = (
        procedure_records(records, t.admissions.select("admission_id", "branch_id"))
        .groupBy("branch_id", "procedure_code")
        .agg(F.count("*").alias("procedure_count"))
    )
    ranking = Window.partitionBy("branch_id").orderBy(F.col("procedure_count").desc(), F.col("procedure_code").asc())
    return (
        counts.withColumn("procedure_rank", F.row_number().over(ranking))
        .filter(F.col("procedure_rank") <= top)
        .select("branch_id", "procedure_rank", "procedure_code", "procedure_count")
    )


TOP_PROCEDURES_BY_BRANCH_SQL = """
WITH p AS (SELECT DISTINCT ON (procedure_record_id) * FROM procedures),
c AS (SELECT a.branch_id, p.procedure_code, count(*) AS procedure_count
      FROM p JOIN admissions a ON a.admission_id = p.admission_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY branch_id ORDER BY procedure_count DESC, procedure_code ASC) AS INTEGER) AS procedure_rank FROM c)
SELECT branch_id, procedure_rank, procedure_code, procedure_count FROM r WHERE procedure_rank <= 5"""


def department_monthly_scorecard(spark: SparkSession, source) -> DataFrame:
    """Per branch, department and discharge month: stays, mean stay, readmission %, cost per stay, deaths."""
    t = tables_of(spark, source)
    flags = readmission_pairs(t).select(F.col("previous_admission_id").alias("admission_id"), F.lit(1).alias("readm"))
    stays = (
        stays_of(t.admissions, t.discharges)
        .join(flags, "admission_id", "left")
        .join(bills_per_admission(t), "admission_id", "left")
        .withColumn("period_month", month_start(utc_date("discharge_at")))
    )
    agg = stays.groupBy("branch_id", "department_id", "period_month").agg(
        F.count("*").alias("discharges"),
        F.avg("los_days").alias("los"),
        F.count("readm").alias("readmitted"),
        F.coalesce(F.sum("billed_inr"), F.lit(0)).cast("decimal(22,2)").alias("total_billing_inr"),
        F.count_if(F.col("outcome_code") == "Deceased").alias("deceased_count"),
    )
    joined = agg.join(branch_names(t), "branch_id").join(department_names(t), "department_id")
    return joined.select(
        "branch_id", "department_id", "period_month", "discharges", round2("los").alias("alos_days"),
        round2(pct("readmitted", "discharges")).alias("readmission_rate_pct"), "total_billing_inr",
        F.round(F.col("total_billing_inr") / F.col("discharges"), 2).cast("decimal(22,2)").alias("cost_per_stay_inr"),
        "deceased_count",
    )


DEPARTMENT_MONTHLY_SCORECARD_SQL = "WITH" + READMISSIONS_CTE + """,
bl AS (SELECT admission_id, sum(total_amount) AS billed FROM billing GROUP BY 1)
SELECT s.branch_id, s.department_id, CAST(date_trunc('month', timezone('UTC', s.discharge_at)) AS DATE) AS period_month,
       count(*) AS discharges, round(avg(s.los), 2) AS alos_days,
       round(count(r.previous_admission_id) * 100.0 / count(*), 2) AS readmission_rate_pct,
       COALESCE(sum(bl.billed), 0) AS total_billing_inr, round(COALESCE(sum(bl.billed), 0) / count(*), 2) AS cost_per_stay_inr,
       count(*) FILTER (WHERE s.outcome_code = 'Deceased') AS deceased_count
FROM stays s JOIN hospital_branches b ON b.branch_id = s.branch_id JOIN departments d ON d.department_id = s.department_id
LEFT JOIN readm r ON r.previous_admission_id = s.admission_id LEFT JOIN bl ON bl.admission_id = s.admission_id
GROUP BY 1, 2, 3"""


def readmission_rate_by_department(spark: SparkSession, source) -> DataFrame:
    """Thirty-day readmission rate per branch, department and discharge month (wards, not branches)."""
    from carepulse.plans.views import stays_with_readmission_flag

    t = tables_of(spark, source)
    agg = (
        stays_with_readmission_flag(t)
        .withColumn("period_month", month_start(utc_date("discharge_at")))
        .groupBy("branch_id", "department_id", "period_month")
        .agg(F.count("*").alias("discharges"), F.count_if("readmitted").alias("readmissions_30d"))
    )
    return agg.join(branch_names(t), "branch_id").join(department_names(t), "department_id").select(
        "branch_id", "branch_name", "department_id", "department_name", "period_month", "discharges", "readmissions_30d",
        round2(pct("readmissions_30d", "discharges")).alias("readmission_rate_pct"),
    )


READMISSION_RATE_BY_DEPARTMENT_SQL = "WITH" + READMISSIONS_CTE + """
SELECT s.branch_id, b.name AS branch_name, s.department_id, d.name AS department_name,
       CAST(date_trunc('month', timezone('UTC', s.discharge_at)) AS DATE) AS period_month, count(*) AS discharges,
       count(r.previous_admission_id) AS readmissions_30d,
       round(count(r.previous_admission_id) * 100.0 / count(*), 2) AS readmission_rate_pct
FROM stays s JOIN hospital_branches b ON b.branch_id = s.branch_id JOIN departments d ON d.department_id = s.department_id
LEFT JOIN readm r ON r.previous_admission_id = s.admission_id
GROUP BY 1, 2, 3, 4, 5"""


def inpatient_census_reconciliation(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Per branch and census day: patients in hospital at 00:00 UTC by the stay records, against the
    mean beds_occupied of that day's whole-branch census readings.

    A stay counts at midnight D when admission_at <= D 00:00 < discharge_at (its current discharge);
    a stay without discharge counts until ``as_of``. Each stay is expanded into the midnights it spans
    (linear in length of stay, no stay-by-day pairing), counted per branch and day map-side, and joined
    to the census days. Only days with whole-branch census readings are listed.
    """
    t = tables_of(spark, source)
    stays = admissions_with_discharge(t.admissions, t.discharges)
    first = F.to_date(F.col("admission_at") + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59.999999)))
    end = F.coalesce(F.col("discharge_at"), ts_lit(as_date(as_of) + dt.timedelta(days=1)))
    last = F.to_date(end - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.000001)))
    nights = stays.select("branch_id", first.alias("first"), last.alias("last")).filter(F.col("first") <= F.col("last"))
    per_day = (
        nights.select("branch_id", F.explode(F.sequence("first", "last")).alias("record_date"))
        .groupBy("branch_id", "record_date")
        .agg(F.count("*").alias("inpatients"))
    )
    census = (
        t.resource_allocation.filter(F.col("department_id").isNull())
        .groupBy("branch_id", "record_date")
        .agg(F.avg("beds_occupied").alias("census_beds"))
    )
    return census.join(per_day, ["branch_id", "record_date"], "left").select(
        "branch_id", "record_date", F.coalesce("inpatients", F.lit(0)).alias("inpatients"),
        round2("census_beds").alias("census_beds"),
        round2(F.col("census_beds") - F.coalesce("inpatients", F.lit(0))).alias("difference"),
    )


INPATIENT_CENSUS_RECONCILIATION_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC, discharge_id DESC) AS rn
                            FROM discharges WHERE admission_id IS NOT NULL) WHERE rn = 1),
census AS (SELECT branch_id, record_date, avg(beds_occupied) AS census_beds FROM resource_allocation
           WHERE department_id IS NULL GROUP BY 1, 2),
inp AS (SELECT c.branch_id, c.record_date, count(a.admission_id) AS inpatients
        FROM census c LEFT JOIN admissions a ON a.branch_id = c.branch_id
        LEFT JOIN cur d ON d.admission_id = a.admission_id
        WHERE a.admission_id IS NULL OR (a.admission_at <= timezone('UTC', CAST(c.record_date AS TIMESTAMP))
              AND timezone('UTC', CAST(c.record_date AS TIMESTAMP)) < COALESCE(d.discharge_at, TIMESTAMPTZ '2026-07-01 00:00:00+00'))
        GROUP BY 1, 2)
SELECT c.branch_id, c.record_date, COALESCE(i.inpatients, 0) AS inpatients, round(c.census_beds, 2) AS census_beds,
       round(c.census_beds - COALESCE(i.inpatients, 0), 2) AS difference
FROM census c LEFT JOIN inp i USING (branch_id, record_date)"""
