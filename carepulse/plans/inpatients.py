"""Patients in hospital: who has been there long, and how many will leave each branch in the coming days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, MICROS_PER_DAY, age_years, as_date, utc_date, utc_midnight, where_in
from carepulse.operators.stays import current_discharges
from carepulse.plans.sql_parts import STAYS_CTE
from carepulse.plans.views import branch_names, department_names
from carepulse.session import job_dir
from carepulse.sources.tables import Tables, tables_of


def open_admissions(t: Tables, until: dt.datetime) -> DataFrame:
    """Admissions before ``until`` that neither a discharge nor a later admission of the patient has ended by then.

    The latest admission time of each patient is found with a map-side combine; the join back is keyed by patient
    and time, so a patient with very many admissions is spread over the tasks.
    """
    begun = t.admissions.filter(F.col("admission_at") < F.lit(until))
    ended = current_discharges(t.discharges).filter(F.col("discharge_at") < F.lit(until)).select("admission_id")
    latest = begun.groupBy("patient_id").agg(F.max("admission_at").alias("admission_at"))
    return begun.join(ended, "admission_id", "left_anti").join(latest, ["patient_id", "admission_at"], "left_semi")


def long_stay_patient_list(
    spark: SparkSession, source, branch_ids=None, as_of=AS_OF, min_days: int = 14, out_dir: str | None = None
) -> DataFrame:
    """Admissions older than ``min_days`` whose patients are still in hospital at the end of ``as_of``.

    The list is written with one folder per branch, so that access can be granted by branch. It names no patient:
    the admission id is the only handle, and the birth date is reduced to an age.
    """
    t = tables_of(spark, source)
    day = as_date(as_of)
    until = utc_midnight(day + dt.timedelta(days=1))
    days = F.floor((F.unix_micros(F.lit(until)) - F.unix_micros("admission_at")) / F.lit(MICROS_PER_DAY))
    long_stays = where_in(open_admissions(t, until), "branch_id", branch_ids).filter(
        F.col("admission_at") < F.lit(until - dt.timedelta(days=min_days))
    )
    ages = t.patients.select("patient_id", age_years("date_of_birth", day).alias("age_years"))
    rows = (
        long_stays.join(ages, "patient_id", "left")
        .join(branch_names(t), "branch_id", "left")
        .join(department_names(t), "department_id", "left")
        .select(
            "admission_id", "branch_id", "branch_name", "department_id", "department_name", "age_years",
            days.cast("int").alias("days_in_hospital"),
        )
    )
    path = f"{job_dir(spark, 'long_stay_patient_list', out_dir)}/long_stays"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("branch_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


LONG_STAY_PATIENT_LIST_SQL = "WITH" + STAYS_CTE + """
SELECT a.admission_id, a.branch_id, b.name AS branch_name, a.department_id, d.name AS department_name,
       CASE WHEN p.date_of_birth <= DATE '2026-06-30' THEN CAST(date_part('year', age(DATE '2026-06-30', p.date_of_birth)) AS INTEGER)
       END AS age_years,
       CAST(floor(date_diff('microsecond', a.admission_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') / 86400000000.0) AS INTEGER)
         AS days_in_hospital
FROM admissions a LEFT JOIN patients p USING (patient_id) LEFT JOIN hospital_branches b ON b.branch_id = a.branch_id
LEFT JOIN departments d ON d.department_id = a.department_id
WHERE a.admission_at < TIMESTAMPTZ '2026-06-17 00:00:00+00'
  AND a.admission_id NOT IN (SELECT admission_id FROM stays WHERE discharge_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
  AND NOT EXISTS (SELECT 1 FROM admissions n WHERE n.patient_id = a.patient_id AND n.admission_at > a.admission_at
                  AND n.admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')"""


def expected_discharges(spark: SparkSession, source, as_of=AS_OF, horizon: int = 7) -> DataFrame:
    """Expected discharges per branch for each of the ``horizon`` days after ``as_of``.

    Completed stays of the same kind of department give the chance that a stay which has lasted so many nights ends
    on a given day. Both sides are reduced to counts by department code and number of nights before they meet, so
    the forecast itself works on a few rows per day of history.
    """
    t = tables_of(spark, source)
    day = as_date(as_of)
    until = utc_midnight(day + dt.timedelta(days=1))
    # departments without a known code form one group of their own
    codes = t.departments.select("department_id", F.concat(F.lit("code "), "code").alias("ward"))

    def with_ward(admissions: DataFrame) -> DataFrame:
        return admissions.join(codes, "department_id", "left").withColumn("ward", F.coalesce("ward", F.lit("unknown")))

    completed = current_discharges(t.discharges).filter(F.col("discharge_at") < F.lit(until)).select("admission_id", "discharge_at")
    nights = F.date_diff(utc_date("discharge_at"), utc_date("admission_at"))
    ended = (
        with_ward(t.admissions.select("admission_id", "department_id", "admission_at").join(completed, "admission_id"))
        .groupBy("ward", nights.alias("nights"))
        .agg(F.count("*").alias("stays"))
    )
    waiting = (
        with_ward(open_admissions(t, until))
        .groupBy("branch_id", "ward", F.date_diff(F.lit(day), utc_date("admission_at")).alias("nights"))
        .agg(F.count("*").alias("patients"))
    )
    longer = Window.partitionBy("ward").orderBy(F.col("nights").desc()).rangeBetween(Window.unboundedPreceding, -1)
    outlasted = (
        ended.unionByName(waiting.select("ward", "nights", F.lit(0).cast("long").alias("stays")))
        .groupBy("ward", "nights")
        .agg(F.sum("stays").alias("stays"))
        .select("ward", "nights", F.sum("stays").over(longer).alias("longer_stays"))
    )
    ahead = (
        waiting.join(outlasted, ["ward", "nights"])
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("nights", F.col("nights") + F.col("ahead"))
    )
    chance = F.coalesce(F.col("stays") / F.col("longer_stays"), F.lit(0.0))
    return (
        ahead.join(ended, ["ward", "nights"], "left")
        .groupBy("branch_id", F.date_add(F.lit(day), F.col("ahead")).alias("forecast_date"))
        .agg(F.sum("patients").alias("patients_in_hospital"), F.sum(F.col("patients") * chance).alias("expected_discharges"))
    )


EXPECTED_DISCHARGES_SQL = "WITH" + STAYS_CTE + """,
ended AS (SELECT d.code, CAST(timezone('UTC', s.discharge_at) AS DATE) - CAST(timezone('UTC', s.admission_at) AS DATE) AS nights
          FROM stays s LEFT JOIN departments d USING (department_id) WHERE s.discharge_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
waiting AS (SELECT a.branch_id, d.code, DATE '2026-06-30' - CAST(timezone('UTC', a.admission_at) AS DATE) AS nights
            FROM admissions a LEFT JOIN departments d USING (department_id)
            WHERE a.admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
              AND a.admission_id NOT IN (SELECT admission_id FROM stays WHERE discharge_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
              AND NOT EXISTS (SELECT 1 FROM admissions n WHERE n.patient_id = a.patient_id AND n.admission_at > a.admission_at
                              AND n.admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')),
chances AS (SELECT w.code, w.nights, k.ahead, count(*) FILTER (WHERE e.nights = w.nights + k.ahead) / NULLIF(count(e.nights), 0) AS chance
            FROM (SELECT DISTINCT code, nights FROM waiting) w CROSS JOIN (SELECT unnest(range(1, 8)) AS ahead) k
            LEFT JOIN ended e ON e.code IS NOT DISTINCT FROM w.code AND e.nights > w.nights GROUP BY 1, 2, 3)
SELECT w.branch_id, CAST(DATE '2026-06-30' + CAST(c.ahead AS INTEGER) AS DATE) AS forecast_date, count(*) AS patients_in_hospital,
       sum(COALESCE(c.chance, 0.0)) AS expected_discharges
FROM waiting w JOIN chances c ON c.code IS NOT DISTINCT FROM w.code AND c.nights = w.nights GROUP BY 1, 2"""
